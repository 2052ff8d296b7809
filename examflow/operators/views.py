"""Reporting views over the de-duplicated events: session, completed-session,
question and test grain.

All are single aggregations with partial (map-side) aggregation, so a hot group
such as the null session or a national exam test is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from examflow.functions.time import whole_seconds_between
from examflow.functions.values import present

SESSION_START = "session_start"
SESSION_END = "session_end"
PAGE_VIEW = "page_view"
ANSWER_SUBMIT = "answer_submit"
ANSWER_RESUBMIT = "answer_resubmit"
TEST_SUBMIT = "test_submit"
STORE_ERROR = "store_error"
ANSWER_TYPES = (ANSWER_SUBMIT, ANSWER_RESUBMIT)


def _type(*names: str) -> Column:
    return F.col("event_type").isin(*names)


def _correct(value: bool) -> Column:
    return _type(ANSWER_SUBMIT) & F.col("is_correct_answer").eqNullSafe(F.lit(value))


def engagement_measures() -> list[Column]:
    """Counts shared by the question and test views."""
    return [
        F.count_if(_type(PAGE_VIEW)).alias("total_page_views"),
        F.count_if(_type(*ANSWER_TYPES)).alias("total_attempts"),
        F.count_if(_type(ANSWER_RESUBMIT)).alias("total_resubmits"),
        F.count_if(_correct(True)).alias("correct_answers"),
        F.count_if(_correct(False)).alias("wrong_answers"),
        F.count("attempt_no").alias("_attempt_rows"),
    ]


def _wrong_rate() -> Column:
    return F.when(F.col("_attempt_rows") > 0,
                  F.col("wrong_answers") / F.col("_attempt_rows")).otherwise(F.lit(0.0))


def session_summary(events: DataFrame) -> DataFrame:
    """One row per session_id: start and end markers, effective end and counts."""
    t = F.col("event_time")
    out = events.groupBy("session_id").agg(
        F.min("test_id").alias("test_id"),
        F.min("student_id").alias("student_id"),
        F.min(F.when(_type(SESSION_START), t)).alias("session_start_time"),
        F.max(F.when(_type(SESSION_END), t)).alias("session_end_time"),
        F.max(t).alias("_last"),
        F.count_if(_type(PAGE_VIEW)).alias("total_page_views"),
        F.count_if(_type(*ANSWER_TYPES)).alias("total_answers_submitted"),
        F.count_if(_type(ANSWER_RESUBMIT)).alias("total_resubmits"),
        F.count_if(_type(STORE_ERROR)).alias("total_store_errors"),
        F.count_if(_type(TEST_SUBMIT)).alias("test_submit_flag"),
        F.count_if(_correct(True)).alias("correct_answers"),
        F.count_if(_correct(False)).alias("wrong_answers"))
    return out.select(
        "session_id", "test_id", "student_id", "session_start_time", "session_end_time",
        F.coalesce("session_end_time", "_last").alias("effective_session_end_time"),
        "total_page_views", "total_answers_submitted", "total_resubmits", "total_store_errors",
        "test_submit_flag", "correct_answers", "wrong_answers")


def completed_sessions(summary: DataFrame) -> DataFrame:
    """Sessions with both markers, with the signed whole seconds between them."""
    return (summary.where(F.col("session_start_time").isNotNull()
                          & F.col("session_end_time").isNotNull())
            .withColumn("duration", whole_seconds_between(F.col("session_start_time"),
                                                          F.col("session_end_time"))))


def question_measures(events: DataFrame) -> DataFrame:
    """Counts and activity span per (test_id, question_id) with a non-null question id."""
    return (events.where(F.col("question_id").isNotNull())
            .groupBy("test_id", "question_id")
            .agg(*engagement_measures(),
                 F.min("event_time").alias("first_seen_ts"),
                 F.max("event_time").alias("last_seen_ts")))


def question_rates(measures: DataFrame) -> DataFrame:
    """The question view from its counts."""
    return measures.select("test_id", "question_id", "total_page_views", "total_attempts",
                           "total_resubmits", "correct_answers", "wrong_answers",
                           _wrong_rate().alias("wrong_answer_rate"), "first_seen_ts", "last_seen_ts")


def question_summary(events: DataFrame) -> DataFrame:
    """One row per (test_id, question_id) with a non-null question id."""
    return question_rates(question_measures(events))


def test_summary(events: DataFrame) -> DataFrame:
    """One row per test_id: distinct sessions and students, engagement, correctness,
    submits, store errors and the activity span."""
    sid = F.col("session_id")
    out = events.groupBy("test_id").agg(
        F.count_distinct(F.when(present(sid), sid)).alias("sessions"),
        F.count_distinct("student_id").alias("students"),
        *engagement_measures(),
        F.count_if(_type(TEST_SUBMIT)).alias("test_submits"),
        F.count_if(_type(STORE_ERROR)).alias("store_errors"),
        F.min("event_time").alias("first_seen_ts"),
        F.max("event_time").alias("last_seen_ts"))
    return out.select("test_id", "sessions", "students", "total_page_views", "total_attempts",
                      "total_resubmits", "correct_answers", "wrong_answers",
                      _wrong_rate().alias("wrong_answer_rate"), "test_submits", "store_errors",
                      "first_seen_ts", "last_seen_ts")


REPORTING_VIEWS = ("events_fact", "session_summary", "completed_sessions", "question_summary",
                   "test_summary")


def register_views(events: DataFrame) -> dict[str, DataFrame]:
    """Register the de-duplicated events and the four summaries as temporary views
    under fixed names, for SQL and dashboard clients of this session."""
    summary = session_summary(events)
    views = {
        "events_fact": events,
        "session_summary": summary,
        "completed_sessions": completed_sessions(summary),
        "question_summary": question_summary(events),
        "test_summary": test_summary(events),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views
