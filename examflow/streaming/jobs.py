"""Streaming jobs. Each ``start_*`` function starts its queries and returns them;
each ``read_*`` function returns the current result from the job's outputs.

Layout under one output folder per job: sink folders and a ``_checkpoints``
folder with one checkpoint per query, so a stopped job resumes where it left off.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from examflow.functions.time import MICROS_PER_HOUR, MICROS_PER_MINUTE, floor_div, utc_date
from examflow.functions.values import present
from examflow.operators import views
from examflow.operators.dedup import DEDUP_KEY, delivery_order, landed_order
from examflow.operators.ingest import ACCEPTED, classify_lines, normalized_columns
from examflow.operators.lateness import DEFAULT_TTL_MINUTES, SUBMISSION_TYPES, late_flag_inline, late_inline
from examflow.schemas import LANDED_COLUMNS
from examflow.session import state_on_disk
from examflow.sources.sinks import path_exists, register_view
from examflow.streaming.dedup import first_within_horizon, new_copies
from examflow.streaming.sources import read_event_stream
from examflow.streaming.sinks import (BATCH, earlier_batches, latest_per_key, read_batches,
                                      write_batch, write_batch_by_day)

AVAILABLE_NOW = {"availableNow": True}
PUBLISH_DAY = "publish_day"
INGEST_COLUMNS = ("event_id", "event_type", "test_id", "student_id", "question_id", "session_id",
                  "answer", "is_correct_answer", "attempt_no", "event_time", "extras", "line_id",
                  "process_ts")


def _start(df_writer, name: str, checkpoint: str, trigger: dict | None):
    with state_on_disk(SparkSession.active()):
        return (df_writer.queryName(name).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or AVAILABLE_NOW)).start())


def _start_parts(rows: DataFrame, part: Callable[[DataFrame], DataFrame], name: str, out: str, folder: str,
                 trigger: dict | None) -> StreamingQuery:
    """Write ``part`` of each micro-batch under its batch id: a repeated micro-batch replaces its own
    part, and readers add all parts up. Nothing is kept between micro-batches, so no row is too late."""
    return _start(rows.writeStream.outputMode("append")
                  .foreachBatch(lambda batch, bid: write_batch(part(batch), f"{out}/{folder}", bid)),
                  name, f"{out}/_checkpoints/{folder}", trigger)


def _truncate(ts, width_micros: int):
    return F.timestamp_micros(floor_div(F.unix_micros(ts), width_micros) * F.lit(width_micros))


# ---- ingest of bus payloads -------------------------------------------------------------

def start_ingest(spark: SparkSession, lines: DataFrame, out_dir: str, trigger: dict | None = None,
                 table: str | None = None) -> list[StreamingQuery]:
    """Parse and normalise delivered lines, keep the first delivered copy of each
    (student_id, event_id), and deliver every event to the day archive and the
    warehouse; rejected lines go to the dead-letter folder.

    Two queries share the source: dead letters go to an exactly-once file sink;
    events pass a ``foreachBatch`` that leaves out what the warehouse holds from earlier
    batches and writes both sinks under the batch id, so a replayed batch replaces its own output.
    ``table`` names a catalog view through which the warehouse events are queried.
    """
    out = out_dir.rstrip("/")
    classified = classify_lines(lines)
    rejects = (classified.where(F.col("reason") != ACCEPTED)
               .select("line_id", "source_file", "publish_ts", F.col("value").alias("raw"), "reason"))
    q_rejects = _start(rejects.writeStream.format("parquet").option("path", f"{out}/dead_letters")
                       .outputMode("append"), "ingest_dead_letters",
                       f"{out}/_checkpoints/dead_letters", trigger)
    accepted = (classified.where(F.col("reason") == ACCEPTED)
                .select("line_id", "publish_ts", *normalized_columns()))

    def deliver(batch: DataFrame, batch_id: int) -> None:
        passed = earlier_batches(spark, f"{out}/warehouse", batch_id, batch.schema)
        stamped = (new_copies(batch, passed, DEDUP_KEY, delivery_order()).withColumn("process_ts",
                                    F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp"))
                   .select(*INGEST_COLUMNS))
        stamped.persist()
        try:
            write_batch_by_day(stamped, f"{out}/archive", batch_id)
            write_batch_by_day(stamped, f"{out}/warehouse", batch_id)
            if table and not stamped.isEmpty():
                register_view(spark, table, f"{out}/warehouse", leave_out=BATCH)
        finally:
            stamped.unpersist()

    q_events = _start(accepted.writeStream.foreachBatch(deliver).outputMode("append"),
                      "ingest_events", f"{out}/_checkpoints/events", trigger)
    return [q_rejects, q_events]


def read_ingest_warehouse(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir.rstrip('/')}/warehouse").select(*INGEST_COLUMNS)


def read_ingest_archive(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir.rstrip('/')}/archive")


def read_dead_letters(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/dead_letters")


# ---- bounded de-duplication -------------------------------------------------------------

def start_dedup_horizon(spark: SparkSession, lines: DataFrame, out_dir: str,
                        horizon_hours: int = 24, trigger: dict | None = None) -> StreamingQuery:
    """Drop a repeat of (student_id, event_id) published at most ``horizon_hours``
    after the kept copy, however late the lines arrive.

    The kept lines are stored by the day they were published, and are all that is remembered:
    a micro-batch reads those that its earliest line can still repeat."""
    out = out_dir.rstrip("/")
    classified = classify_lines(lines)
    accepted = (classified.where(F.col("reason") == ACCEPTED)
                .select("line_id", "publish_ts", *normalized_columns())
                .select("line_id", "event_id", "student_id", "event_type", "session_id",
                        "event_time", "publish_ts"))

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            earliest = batch.agg(F.min("publish_ts") - F.make_dt_interval(hours=F.lit(horizon_hours))).first()[0]
            held = batch.limit(0)
            if batch_id and path_exists(spark, f"{out}/kept"):
                held = read_batches(spark, f"{out}/kept").where(F.col(BATCH) < batch_id)
                if earliest is not None:
                    held = held.where((F.col(PUBLISH_DAY) >= utc_date(F.lit(earliest))) | F.col(PUBLISH_DAY).isNull())
            kept = first_within_horizon(batch, held, list(DEDUP_KEY), ["publish_ts", "line_id"],
                                        arrival_col="publish_ts", horizon_seconds=horizon_hours * 3600)
            by_day = kept.withColumn(PUBLISH_DAY, utc_date(F.col("publish_ts"))).hint("rebalance", PUBLISH_DAY)
            write_batch(by_day, f"{out}/kept", batch_id, partition_by=(PUBLISH_DAY,))
        finally:
            batch.unpersist()

    return _start(accepted.writeStream.foreachBatch(keep).outputMode("append"), "dedup_horizon",
                  f"{out}/_checkpoints/kept", trigger)


def read_dedup_horizon(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir.rstrip('/')}/kept").drop(PUBLISH_DAY, BATCH)


# ---- monitor of rejected lines ----------------------------------------------------------

def start_reject_monitor(spark: SparkSession, lines: DataFrame, out_dir: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Running count of rejected lines per UTC publish hour and reason. Each micro-batch
    writes its own counts, so late lines still add to their hour and a restart never double counts."""
    out = out_dir.rstrip("/")
    rejects = (classify_lines(lines).where(F.col("reason") != ACCEPTED)
               .select(_truncate(F.col("publish_ts"), MICROS_PER_HOUR).alias("publish_hour"), "reason"))
    return _start_parts(rejects, lambda batch: batch.groupBy("publish_hour", "reason").agg(F.count(F.lit(1)).alias("rejected")),
                        "reject_monitor", out, "counts", trigger)


def read_reject_monitor(spark: SparkSession, out_dir: str) -> DataFrame:
    return (read_batches(spark, f"{out_dir.rstrip('/')}/counts").groupBy("publish_hour", "reason")
            .agg(F.sum("rejected").alias("rejected")))


# ---- warehouse event streams ------------------------------------------------------------

def start_event_dedup(spark: SparkSession, events: DataFrame, out_dir: str,
                      trigger: dict | None = None) -> list[StreamingQuery]:
    """De-duplicated warehouse events: the first copy of each (student_id, event_id)
    in load order, stored per micro-batch for later jobs to stream from.

    The keys that were passed on are stored beside the events, and are all that a micro-batch
    reads of the past. A micro-batch's events appear all at once and are never written again,
    so one that is repeated after a failure passes nothing on twice.
    """
    out = out_dir.rstrip("/")

    def keep(batch: DataFrame, batch_id: int) -> None:
        if not path_exists(spark, f"{out}/events/{BATCH}={batch_id}"):
            passed = earlier_batches(spark, f"{out}/first_copies", batch_id, batch.schema)
            write_batch(new_copies(batch, passed, DEDUP_KEY, landed_order()), f"{out}/events", batch_id)
        stored = read_batches(spark, f"{out}/events").where(F.col(BATCH) == batch_id)
        write_batch(stored.select(*DEDUP_KEY), f"{out}/first_copies", batch_id)

    return [_start(events.select(*LANDED_COLUMNS).writeStream.foreachBatch(keep).outputMode("append"),
                   "event_dedup", f"{out}/_checkpoints/first_copies", trigger)]


def deduped_events_path(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/events/{BATCH}=*"


def start_late_flags(spark: SparkSession, deduped: DataFrame, out_dir: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Flag each de-duplicated event as it arrives, from the payload alone."""
    out = out_dir.rstrip("/")
    return _start(late_flag_inline(deduped).writeStream.format("parquet")
                  .option("path", f"{out}/late_flags").outputMode("append"),
                  "late_flags", f"{out}/_checkpoints/late_flags", trigger)


def read_late_flags(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/late_flags")


def start_late_alerts(spark: SparkSession, deduped: DataFrame, out_dir: str,
                      ttl_minutes: int = DEFAULT_TTL_MINUTES, trigger: dict | None = None) -> list[StreamingQuery]:
    """Late submissions per test and hour, judged by the session's earliest stored start or,
    where none is stored, by the payload.

    Each micro-batch writes its sessions' earliest starts and, of each submission, only what judges
    it. A start may arrive after its submissions: readers judge by all starts so far, so counts
    that were already shown are corrected, and no row is too late. Submissions without a session
    id are judged alone and only counted.
    """
    out = out_dir.rstrip("/")
    has_session = F.coalesce(present(F.col("session_id")), F.lit(False))
    timed = deduped.where(F.col("event_time").isNotNull())
    submitted = timed.where(F.col("event_type").isin(*SUBMISSION_TYPES)).select(
        "session_id", "test_id", _truncate(F.col("event_time"), MICROS_PER_HOUR).alias("hour_start"),
        (F.col("event_time") - F.make_dt_interval(mins=F.lit(ttl_minutes))).alias("latest_start"), late_inline(ttl_minutes).alias("late"))
    starts = timed.where(has_session & (F.col("event_type") == "session_start")).select("session_id", "event_time")
    return [
        _start_parts(starts, lambda batch: batch.groupBy("session_id").agg(F.min("event_time").alias("start")),
                     "late_starts", out, "late_starts", trigger),
        _start_parts(submitted.where(has_session),
                     lambda batch: batch, "late_by_session", out, "late_by_session", trigger),
        _start_parts(submitted.where(~has_session & F.col("late")).select("test_id", "hour_start"),
                     lambda batch: batch.groupBy("test_id", "hour_start").agg(F.count(F.lit(1)).alias("n")),
                     "late_alone", out, "late_alone", trigger)]


def read_late_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """(test_id, hour_start, late_submissions, by_stored_start) as of the latest micro-batch."""
    out = out_dir.rstrip("/")
    starts = read_batches(spark, f"{out}/late_starts").groupBy("session_id").agg(F.min("start").alias("start"))
    by_session = (read_batches(spark, f"{out}/late_by_session").join(starts, "session_id", "left")
                  .where(F.coalesce(F.col("start") < F.col("latest_start"), F.col("late")))
                  .groupBy("test_id", "hour_start").agg(F.count(F.lit(1)).alias("n"), F.count("start").alias("by_start")))
    alone = read_batches(spark, f"{out}/late_alone").select("test_id", "hour_start", "n", F.lit(0).cast("long").alias("by_start"))
    return by_session.unionByName(alone).groupBy("test_id", "hour_start").agg(
        F.sum("n").alias("late_submissions"), F.sum("by_start").alias("by_stored_start"))


def start_store_error_counts(spark: SparkSession, deduped: DataFrame, out_dir: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Store failures per test in five-minute event-time windows. Each micro-batch writes its
    own counts, so a late row, however late, still adds to its window."""
    out = out_dir.rstrip("/")
    width = 5 * MICROS_PER_MINUTE
    rows = (deduped.where((F.col("event_type") == "store_error") & F.col("event_time").isNotNull())
            .select("test_id", _truncate(F.col("event_time"), width).alias("window_start")))
    return _start_parts(rows, lambda batch: batch.groupBy("test_id", "window_start").agg(F.count(F.lit(1)).alias("store_errors")),
                        "store_error_counts", out, "store_errors", trigger)


def read_store_error_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    counts = (read_batches(spark, f"{out_dir.rstrip('/')}/store_errors").groupBy("test_id", "window_start")
              .agg(F.sum("store_errors").alias("store_errors")))
    return counts.select("test_id", "window_start", (F.col("window_start") + F.expr("INTERVAL 5 MINUTES")).alias("window_end"),
                         "store_errors")


def start_active_sessions(spark: SparkSession, deduped: DataFrame, out_dir: str,
                          trigger: dict | None = None) -> list[StreamingQuery]:
    """Distinct sessions and students and event counts per ten-minute window.

    Streaming aggregations keep the counts in the state store: events per window,
    and distinct sessions and students as counts of de-duplicated (window, id)
    pairs. No watermark is set, so late rows still count in their window. Each
    micro-batch writes the updated windows under its batch id.
    """
    out = out_dir.rstrip("/")
    width = 10 * MICROS_PER_MINUTE
    timed = (deduped.where(F.col("event_time").isNotNull())
             .withColumn("window_start", _truncate(F.col("event_time"), width)))
    sid = F.col("session_id")

    def sink(df: DataFrame, name: str) -> StreamingQuery:
        return _start(df.writeStream.outputMode("update")
                      .foreachBatch(lambda batch, bid: write_batch(batch, f"{out}/active_{name}", bid)),
                      f"active_{name}", f"{out}/_checkpoints/active_{name}", trigger)

    events = timed.groupBy("window_start").agg(F.count(F.lit(1)).alias("events"))
    sessions = (timed.where(present(sid)).dropDuplicates(["window_start", "session_id"])
                .groupBy("window_start").agg(F.count(F.lit(1)).alias("sessions")))
    students = (timed.where(F.col("student_id").isNotNull())
                .dropDuplicates(["window_start", "student_id"])
                .groupBy("window_start").agg(F.count(F.lit(1)).alias("students")))
    return [sink(events, "events"), sink(sessions, "sessions"), sink(students, "students")]


def read_active_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    out = out_dir.rstrip("/")
    parts = [latest_per_key(read_batches(spark, f"{out}/active_{name}"), ["window_start"])
             for name in ("events", "sessions", "students")]
    joined = parts[0].join(parts[1], "window_start", "left").join(parts[2], "window_start", "left")
    zero = F.lit(0).cast("long")
    return joined.select("window_start",
                         (F.col("window_start") + F.expr("INTERVAL 10 MINUTES")).alias("window_end"),
                         F.coalesce("sessions", zero).alias("sessions"),
                         F.coalesce("students", zero).alias("students"), "events")


def bursts_from_buckets(buckets: DataFrame, pairs: DataFrame, ttl_minutes: int = 30) -> DataFrame:
    """Bursts per student from per-(student, TTL-wide bucket) rows (_b, _lo, _hi, _n)
    and distinct (student, _b, session_id) pairs. Two events in one bucket are less
    than the TTL apart, so a burst boundary can only fall between buckets."""
    ttl = ttl_minutes * MICROS_PER_MINUTE
    w = Window.partitionBy("student_id").orderBy("_b")
    gap = F.unix_micros(F.col("_lo")) - F.unix_micros(F.lag("_hi").over(w))
    marked = (buckets.withColumn("_new", F.coalesce(gap > ttl, F.lit(True)).cast("int"))
              .withColumn("_burst", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    spans = marked.groupBy("student_id", "_burst").agg(
        F.min("_lo").alias("burst_start"), F.max("_hi").alias("burst_end"),
        F.sum("_n").alias("events"))
    sessions = (pairs.join(marked.select("student_id", "_b", "_burst"), ["student_id", "_b"])
                .groupBy("student_id", "_burst").agg(F.count_distinct("session_id").alias("sessions")))
    return (spans.join(sessions, ["student_id", "_burst"], "left")
            .select("student_id", "burst_start", "burst_end", F.col("events").cast("long"),
                    F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("sessions")))


def _student_rows(events: DataFrame, ttl_minutes: int) -> DataFrame:
    return (events.where(F.col("student_id").isNotNull() & F.col("event_time").isNotNull())
            .select("student_id", "event_time", "session_id",
                    floor_div(F.unix_micros(F.col("event_time")), ttl_minutes * MICROS_PER_MINUTE).alias("_b")))


def _student_buckets(rows: DataFrame) -> DataFrame:
    return rows.groupBy("student_id", "_b").agg(
        F.min("event_time").alias("_lo"), F.max("event_time").alias("_hi"),
        F.count(F.lit(1)).alias("_n"))


def _student_sessions(rows: DataFrame) -> DataFrame:
    return rows.where(present(F.col("session_id"))).select("student_id", "_b", "session_id").distinct()


def student_bursts(events: DataFrame, ttl_minutes: int = 30) -> DataFrame:
    """Split each student's events into bursts separated by pauses over the TTL
    (batch form of the streaming job)."""
    rows = _student_rows(events, ttl_minutes)
    return bursts_from_buckets(_student_buckets(rows), _student_sessions(rows), ttl_minutes)


def start_gap_sessions(spark: SparkSession, deduped: DataFrame, out_dir: str,
                       ttl_minutes: int = 30, trigger: dict | None = None) -> list[StreamingQuery]:
    """Activity bursts per student. Each micro-batch writes, per (student, TTL-wide
    bucket), the first and last event time and the event count, plus the distinct
    (student, bucket, session) pairs; bursts are assembled from all bucket rows
    when read, so a late event that bridges two bursts merges them."""
    out = out_dir.rstrip("/")
    rows = _student_rows(deduped, ttl_minutes)
    return [_start_parts(rows.select("student_id", "_b", "event_time"), _student_buckets, "gap_buckets", out, "buckets", trigger),
            _start_parts(rows.select("student_id", "_b", "session_id"), _student_sessions, "gap_pairs", out, "pairs", trigger)]


def read_gap_sessions(spark: SparkSession, out_dir: str, ttl_minutes: int = 30) -> DataFrame:
    out = out_dir.rstrip("/")
    buckets = read_batches(spark, f"{out}/buckets").groupBy("student_id", "_b").agg(
        F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"), F.sum("_n").alias("_n"))
    return bursts_from_buckets(buckets, read_batches(spark, f"{out}/pairs").drop(BATCH), ttl_minutes)


# ---- refresh of the reporting views -----------------------------------------------------

VIEW_KEYS = {"session_summary": ["session_id"], "question_summary": ["test_id", "question_id"],
             "test_summary": ["test_id"]}
EARLIEST = ("test_id", "student_id", "session_start_time", "first_seen_ts")
LATEST = ("session_end_time", "effective_session_end_time", "last_seen_ts")


def _test_measures(deduped: DataFrame) -> DataFrame:
    typ = F.col("event_type")
    return deduped.groupBy("test_id").agg(
        *views.engagement_measures(),
        F.count_if(typ == "test_submit").alias("test_submits"),
        F.count_if(typ == "store_error").alias("store_errors"),
        F.min("event_time").alias("first_seen_ts"),
        F.max("event_time").alias("last_seen_ts"))


def _merged(stored: DataFrame, fresh: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``fresh`` with what ``stored`` holds of their keys: times and ids are
    narrowed or widened, counts added up."""
    def both(name: str) -> Column:
        total = F.min(name) if name in EARLIEST else F.max(name) if name in LATEST else F.sum(name)
        if name == "effective_session_end_time":  # an end marker counts before any later event
            total = F.coalesce(F.max("session_end_time"), total)
        return total.alias(name)

    rows = stored.withColumn("_fresh", F.lit(False)).unionByName(fresh.withColumn("_fresh", F.lit(True)))
    return (rows.groupBy(*keys).agg(*[both(c) for c in fresh.columns if c not in keys], F.max("_fresh").alias("_fresh"))
            .where("_fresh").select(*fresh.columns))


def start_view_refresh(spark: SparkSession, deduped: DataFrame, out_dir: str,
                       trigger: dict | None = None) -> list[StreamingQuery]:
    """Keep the session, question and test summaries current from the stream of
    de-duplicated events (see ``start_event_dedup``).

    Each micro-batch summarises its own events, merges them with the stored rows of the keys it
    touches, and writes the result under its batch id; earlier events are never read again.
    Readers take the latest row per key. Distinct sessions and students per test are counted
    from the (test, session) and (test, student) pairs of each micro-batch.
    """
    out = out_dir.rstrip("/")

    def refresh(summary: Callable[[DataFrame], DataFrame], name: str, keys: list[str]) -> StreamingQuery:
        def write(batch: DataFrame, batch_id: int) -> None:
            fresh = summary(batch)
            stored = earlier_batches(spark, f"{out}/{name}", batch_id, fresh.withColumn(BATCH, F.lit(0)).schema)
            write_batch(_merged(latest_per_key(stored, keys), fresh, keys), f"{out}/{name}", batch_id)
        return _start(deduped.writeStream.foreachBatch(write).outputMode("append"),
                      f"refresh_{name}", f"{out}/_checkpoints/{name}", trigger)

    return [refresh(views.session_summary, "session_summary", VIEW_KEYS["session_summary"]),
            refresh(views.question_measures, "question_summary", VIEW_KEYS["question_summary"]),
            refresh(_test_measures, "test_measures", VIEW_KEYS["test_summary"]),
            _start_parts(deduped.where(present(F.col("session_id"))).select("test_id", "session_id"), DataFrame.distinct,
                         "refresh_test_sessions", out, "test_sessions", trigger),
            _start_parts(deduped.where(F.col("student_id").isNotNull()).select("test_id", "student_id"), DataFrame.distinct,
                         "refresh_test_students", out, "test_students", trigger)]


def start_refresh_views(spark: SparkSession, events: DataFrame, out_dir: str,
                        trigger: dict | None = None) -> list[StreamingQuery]:
    """De-duplicate the warehouse event stream and keep the three summaries current.

    With an available-now trigger (the default) the de-duplication ends before the
    summaries start, so that they cover everything available.
    """
    dedup = start_event_dedup(spark, events, out_dir, trigger)
    if "availableNow" in (trigger or AVAILABLE_NOW):
        dedup[-1].awaitTermination()
    deduped = read_event_stream(spark, deduped_events_path(out_dir))
    return dedup + start_view_refresh(spark, deduped, out_dir, trigger)


def read_refreshed_view(spark: SparkSession, out_dir: str, view: str) -> DataFrame:
    """The current rows of one refreshed summary."""
    out = out_dir.rstrip("/")
    if view == "session_summary":
        return latest_per_key(read_batches(spark, f"{out}/{view}"), VIEW_KEYS[view])
    if view == "question_summary":
        return views.question_rates(latest_per_key(read_batches(spark, f"{out}/{view}"), VIEW_KEYS[view]))
    base = latest_per_key(read_batches(spark, f"{out}/test_measures"), ["test_id"])
    sessions, students = (read_batches(spark, f"{out}/test_{name}").groupBy(F.col("test_id").alias(key))
                          .agg(F.count_distinct(counted).alias(name))
                          for name, counted, key in (("sessions", "session_id", "_ts"), ("students", "student_id", "_tt")))
    joined = (base.join(sessions, base["test_id"].eqNullSafe(F.col("_ts")), "left")
              .join(students, base["test_id"].eqNullSafe(F.col("_tt")), "left"))
    zero = F.lit(0).cast("long")
    rate = F.when(F.col("_attempt_rows") > 0, F.col("wrong_answers") / F.col("_attempt_rows")) \
        .otherwise(F.lit(0.0))
    return joined.select(
        "test_id", F.coalesce("sessions", zero).alias("sessions"),
        F.coalesce("students", zero).alias("students"), "total_page_views", "total_attempts",
        "total_resubmits", "correct_answers", "wrong_answers", rate.alias("wrong_answer_rate"),
        "test_submits", "store_errors", "first_seen_ts", "last_seen_ts")
