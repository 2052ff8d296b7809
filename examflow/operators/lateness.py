"""Late submissions: answers and test submissions after their session had expired."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from examflow.functions.time import MICROS_PER_MINUTE, micros_between, utc_date, whole_seconds_between
from examflow.functions.values import present, spread_key

SUBMISSION_TYPES = ("answer_submit", "answer_resubmit", "test_submit")
DEFAULT_TTL_MINUTES = 30
DEFAULT_TOLERANCE_MINUTES = 15


def _is_submission():
    return F.coalesce(F.col("event_type").isin(*SUBMISSION_TYPES), F.lit(False))


def with_expiry(events: DataFrame, ttl_minutes: int = DEFAULT_TTL_MINUTES) -> DataFrame:
    """Each submission with ``expires_at``, its session's expiry time, and ``is_late``.

    The session start comes from a window over the session id in the same pass as
    the events (no second read, no join). Events without a session id are keyed by
    their own event id instead, so they never pile up in the partition of the null
    key and see no session start.
    """
    key, unusable = spread_key(F.col("session_id"), present(F.col("session_id")), F.col("event_id"))
    keyed = events.withColumn("_k", key).withColumn("_n", unusable)
    session = Window.partitionBy(F.xxhash64("_k", "_n"), "_k", "_n")
    is_start = ((F.col("event_type") == "session_start") & present(F.col("session_id"))
                & F.col("event_time").isNotNull())
    joined = (keyed.withColumn("_start", F.min(F.when(is_start, F.col("event_time"))).over(session))
              .where(_is_submission()))
    expires = F.col("_start") + F.expr(f"INTERVAL {ttl_minutes} MINUTES")
    return (joined.withColumn("expires_at", expires)
            .withColumn("is_late", F.col("event_time") > F.col("expires_at")).drop("_k", "_n", "_start"))


def late_submission_audit(events: DataFrame, ttl_minutes: int = DEFAULT_TTL_MINUTES,
                          tolerance_minutes: int = DEFAULT_TOLERANCE_MINUTES) -> DataFrame:
    """Each submission with its session's expiry time, whether it came later, how many
    whole seconds late and whether that is within the tolerance."""
    late = with_expiry(events, ttl_minutes)
    seconds = F.when(F.col("is_late"), whole_seconds_between(F.col("expires_at"),
                                                             F.col("event_time")))
    out = late.withColumn("seconds_late", seconds).withColumn(
        "within_tolerance", F.when(F.col("is_late"),
                                   F.col("seconds_late") <= tolerance_minutes * 60))
    return out.select("event_id", "student_id", "session_id", "test_id", "event_type",
                      "event_time", "expires_at", "is_late", "seconds_late", "within_tolerance")


def late_inline(ttl_minutes: int = DEFAULT_TTL_MINUTES) -> Column:
    """Whether a row is a late submission, judged by its payload alone; null where it can't say."""
    ttl = ttl_minutes * MICROS_PER_MINUTE
    return (F.when(~_is_submission(), F.lit(False))
            .when(F.col("session_start_time").isNotNull(),
                  micros_between(F.col("session_start_time"), F.col("event_time")) > ttl)
            .otherwise(F.col("is_late_submission_flag")))


def late_flag_inline(events: DataFrame, ttl_minutes: int = DEFAULT_TTL_MINUTES) -> DataFrame:
    """Judge each row alone: a submission is late when its time is after the payload's
    session start plus the TTL; without a payload start the client's flag is used."""
    has_start = F.col("session_start_time").isNotNull()
    basis = (F.when(~_is_submission(), F.lit(None).cast("string"))
             .when(has_start, F.lit("payload_start"))
             .when(F.col("is_late_submission_flag").isNotNull(), F.lit("client_flag")))
    return events.select("event_id", "student_id", "event_type", "event_time",
                         late_inline(ttl_minutes).alias("late"), basis.alias("basis"))


def late_submissions_by_test_day(audit: DataFrame) -> DataFrame:
    """Daily submission counts per test: judged, late, within and beyond tolerance."""
    rows = audit.where(F.col("event_time").isNotNull())
    return rows.groupBy("test_id", utc_date(F.col("event_time")).alias("event_day")).agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count("is_late").alias("judged"),
        F.count_if(F.col("is_late")).alias("late"),
        F.count_if(F.col("within_tolerance")).alias("within_tolerance"),
        F.count_if(~F.col("within_tolerance")).alias("beyond_tolerance"))
