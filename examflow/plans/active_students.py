"""Exact rolling counts of active students from a stored table of active days.

The table holds one row per day, subject and active student, partitioned by day. A load adds
its own days and rewrites only the partitions where students are new, so no event is read
again. Counts over any range of days come from these rows alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from examflow.functions.time import utc_date
from examflow.operators.dimensions import join_tests
from examflow.plans.warehouse import add_rows, stored_rows

ROW = ("subject", "student_id")
SCHEMA = "subject string, student_id string, event_day date"
GROUP = ("by_subject", "subject")
DEFAULT_RANGES = (1, 7, 28)


def active_days(events: DataFrame, tests: DataFrame) -> DataFrame:
    """The distinct students of each subject on each UTC day."""
    rows = events.where(F.col("event_time").isNotNull() & F.col("student_id").isNotNull())
    days = rows.select("test_id", "student_id", utc_date(F.col("event_time")).alias("event_day")).distinct()
    return join_tests(days, tests).select(*ROW, "event_day").distinct()


def add_active_days(spark: SparkSession, path: str, events: DataFrame, tests: DataFrame) -> None:
    """Add newly loaded events, on whatever day they happened. Adding them again changes nothing."""
    add_rows(spark, path, active_days(events, tests), SCHEMA, "event_day")


def read_active_days(spark: SparkSession, path: str) -> DataFrame:
    return stored_rows(spark, path, SCHEMA)


def rolling_active_students(days: DataFrame, ranges: tuple[int, ...] = DEFAULT_RANGES) -> DataFrame:
    """Per subject and overall, the distinct students of the last 1, 7 and 28 days on each day
    that has any in the longest range, up to the latest day of ``days``.

    A student enters a range on an active day and leaves it after the range's length, unless
    active again before. Adding up entries and leaves over the days counts each student once,
    so no row is repeated for the days that it counts on.
    """
    everyone = F.array(F.struct(F.lit(True).alias("by_subject"), F.col("subject").alias("subject")),
                       F.struct(F.lit(False).alias("by_subject"), F.lit(None).cast("string").alias("subject")))
    rows = days.select("student_id", F.col("event_day").alias("day"), F.inline(everyone)).distinct()
    again = F.lead("day").over(Window.partitionBy(*GROUP, "student_id").orderBy("day"))

    def step(day, change: int, of: tuple[int, ...]):
        return F.struct(day.alias("day"), *[F.lit(change if r in of else 0).alias(f"students_{r}d") for r in ranges])

    steps = F.array(step(F.col("day"), 1, ranges),
                    *[step(F.least("again", F.date_add("day", r)), -1, (r,)) for r in ranges])
    counts = [f"students_{r}d" for r in ranges]
    changes = (rows.withColumn("again", again).select(*GROUP, F.inline(steps)).groupBy(*GROUP, "day")
               .agg(*[F.sum(c).alias(c) for c in counts]))
    in_order = Window.partitionBy(*GROUP).orderBy("day")
    last = days.agg(F.max("event_day")).first()[0]
    until = F.least(F.date_sub(F.lead("day").over(in_order), 1), F.lit(last).cast("date"))
    return (changes.select(*GROUP, "day", until.alias("until"), *[
                F.sum(c).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in counts])
            .where((F.col(counts[-1]) > 0) & (F.col("day") <= F.col("until")))
            .select(*GROUP, F.explode(F.sequence("day", "until")).alias("day"), *counts))
