"""Session, question and test reports over the warehouse events (``landed_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DateType, StructField, StructType

from examflow.functions.time import MICROS_PER_HOUR, floor_div, hour_of_day
from examflow.functions.values import present
from examflow.operators import redelivery, sessions, views
from examflow.schemas import LANDED_EVENT
from examflow.session import run_folder
from examflow.sources.sinks import write_partitioned_by_day
from examflow.operators.dedup import dedup_landed_events as dedup
from examflow.sources.tables import LANDED_EVENTS, read_table


def landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANDED_EVENTS)


def events_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse events without redelivered copies."""
    return dedup(landed(spark, data_dir))


def dedup_landed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (student_id, event_id): the earliest load, ties by full row order."""
    return events_fact(spark, data_dir)


def session_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fact row per session_id as stored."""
    return sessions.session_facts(events_fact(spark, data_dir))


def session_facts_fallback_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session facts with events lacking a session id grouped by test and student."""
    return sessions.session_facts_fallback_key(events_fact(spark, data_dir))


def session_expiry_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest pause and pauses over the TTL per session."""
    return sessions.session_expiry_gaps(events_fact(spark, data_dir))


def resumed_session_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chains of sessions of one student and test that resume within the TTL."""
    return sessions.resumed_session_chains(session_facts(spark, data_dir))


def session_summary_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.session_summary(events_fact(spark, data_dir))


def completed_sessions_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.completed_sessions(session_summary_view(spark, data_dir))


def question_summary_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.question_summary(events_fact(spark, data_dir))


def test_summary_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.test_summary(events_fact(spark, data_dir))


def register_reporting_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the five reporting views; return each name with the row count that a
    SQL query over the view returns.

    The de-duplicated events are written to the shared checkpoint folder as Parquet
    first, so every view, and every later SQL query on them, reads only the columns
    and rows it needs of that one copy instead of repeating the de-duplication.
    """
    events = events_fact(spark, data_dir)
    path = f"{run_folder(spark, 'reporting-events')}/events"
    events.write.parquet(path)
    names = views.register_views(spark.read.schema(events.schema).parquet(path))
    counts = [spark.sql(f"SELECT '{n}' AS view_name, COUNT(*) AS row_count FROM {n}")
              for n in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def session_resume_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of the pauses between a student's sessions on one test."""
    return sessions.session_resume_gaps(session_facts(spark, data_dir))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest instant of each day, for capacity planning."""
    return sessions.peak_concurrent_sessions(session_facts(spark, data_dir))


def sessions_by_hour(sessions: DataFrame, ts: str, calendar: bool = False) -> DataFrame:
    """Sessions by the UTC hour of ``ts``: by hour of the day (``hour_of_day``, 0 to 23), or
    with ``calendar`` by each hour of each day (``hour_start``)."""
    hour = (F.timestamp_micros(floor_div(F.unix_micros(F.col(ts)), MICROS_PER_HOUR) * MICROS_PER_HOUR).alias("hour_start")
            if calendar else hour_of_day(F.col(ts)).alias("hour_of_day"))
    return sessions.where(F.col(ts).isNotNull()).groupBy(hour).agg(F.count(F.lit(1)).alias("sessions"))


def sessions_by_calendar_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions started and completed in each UTC hour of each day."""
    marks = session_summary_view(spark, data_dir).select(F.inline(F.array(
        F.struct(F.col("session_start_time").alias("at"), F.lit(1).alias("started"), F.lit(0).alias("completed")),
        F.struct(F.when(F.col("session_start_time").isNotNull(), F.col("session_end_time")).alias("at"),
                 F.lit(0).alias("started"), F.lit(1).alias("completed")))))
    hour = F.timestamp_micros(floor_div(F.unix_micros("at"), MICROS_PER_HOUR) * MICROS_PER_HOUR)
    return marks.where("at is not null").groupBy(hour.alias("hour_start")).agg(
        F.sum("started").alias("started"), F.sum("completed").alias("completed"))


def kpi_session_completions_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed sessions by UTC hour of their end marker."""
    return sessions_by_hour(completed_sessions_view(spark, data_dir), "session_end_time")


def kpi_session_starts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions with a start marker by UTC hour of the start."""
    return sessions_by_hour(session_summary_view(spark, data_dir), "session_start_time")


def kpi_wrong_answers_by_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrong first answers per question id, summed across tests."""
    return (question_summary_view(spark, data_dir).groupBy("question_id")
            .agg(F.sum("wrong_answers").cast("long").alias("wrong_answers")))


def expired_session_share_by_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test: sessions, expired sessions, their share and the median duration."""
    facts = session_facts(spark, data_dir)
    rows = facts.where(present(F.col("session_id")) & F.col("test_id").isNotNull())
    return rows.groupBy("test_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("expired") == 1).alias("expired"),
        (F.count_if(F.col("expired") == 1) / F.count(F.lit(1))).alias("expired_share"),
        F.median("duration_seconds").cast("double").alias("median_duration"))


def hardest_questions_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five questions per test with the highest wrong-answer rate."""
    from pyspark.sql import Window
    q = question_summary_view(spark, data_dir)
    rows = q.where(F.col("test_id").isNotNull() & present(F.col("question_id")))
    w = Window.partitionBy("test_id").orderBy(F.desc("wrong_answer_rate"),
                                              F.desc("wrong_answers"), F.asc("question_id"))
    return (rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 5)
            .select("test_id", "question_id", "rank", "wrong_answer_rate", "wrong_answers"))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day: rows, events, repeats and repeats with different values."""
    return redelivery.redelivery_report(landed(spark, data_dir))


def events_archive_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the de-duplicated events to the day-partitioned archive (a rewritten day
    replaces its partition) and report rows and students per archived day."""
    path = f"{run_folder(spark, 'events-archive')}/events"
    write_partitioned_by_day(events_fact(spark, data_dir), path)
    schema = StructType(LANDED_EVENT.fields + [StructField("event_day", DateType())])
    archived = spark.read.schema(schema).parquet(path)
    return archived.groupBy("event_day").agg(F.count(F.lit(1)).alias("rows"),
                                             F.count_distinct("student_id").alias("students"))
