"""Student history that takes changes in any order, with the events that carry its attributes.

Three tables lie under one root: ``changes`` keeps the change that counts of each student and
day, even where it altered nothing, because a change that arrives later may turn it into a real
one; ``students`` is the type-2 dimension built from them; ``events`` holds each event with the
student version valid on its day. A merge rewrites the buckets of students with new changes and
the days on which an event's attributes changed. It compares with what is stored, so one that was
cut short can be repeated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from examflow.functions.time import utc_date
from examflow.operators.dimensions import TRACKED, join_students_asof, latest_changes_per_day, students_scd2
from examflow.plans.warehouse import (DAY, DEFAULT_BUCKETS, STUDENT_BUCKET, distinct_values, key_bucket, matching,
                                      overwrite_partitions, partitions, path_exists, read_students, stored_rows)

CHANGE = "change_id long, student_id string, name string, class string, email string, changed_at timestamp"
CHANGE_COLUMNS = [c.split()[0] for c in CHANGE.split(", ")]
ATTRIBUTES = (*TRACKED, "version_start_date")
EVENT = "event_id string, student_id string, event_time timestamp, name string, class string, email string, version_start_date date"
EVENT_COLUMNS = [c.split()[0] for c in EVENT.split(", ")]


def store_history(spark: SparkSession, root: str, changes: DataFrame, events: DataFrame) -> None:
    """Build the three tables from the changes so far and the de-duplicated events."""
    _merge_dimension(spark, root, changes)
    joined = join_students_asof(events.select("event_id", "student_id", "event_time"), read_dimension(spark, root))
    overwrite_partitions(joined.select(*EVENT_COLUMNS).withColumn(DAY, utc_date(F.col("event_time"))), f"{root}/events", DAY)


def read_dimension(spark: SparkSession, root: str) -> DataFrame:
    return read_students(spark, f"{root}/students")


def read_student_events(spark: SparkSession, root: str) -> DataFrame:
    return stored_rows(spark, f"{root}/events", f"{EVENT}, {DAY} date").select(*EVENT_COLUMNS)


def _merge_dimension(spark: SparkSession, root: str, changes: DataFrame) -> None:
    bucket = key_bucket("student_id", DEFAULT_BUCKETS)
    rows = changes.select(*CHANGE_COLUMNS)
    touched = distinct_values(rows.select(bucket))
    if path_exists(spark, f"{root}/changes"):
        stored = stored_rows(spark, f"{root}/changes", f"{CHANGE}, {STUDENT_BUCKET} int")
        rows = partitions(stored, STUDENT_BUCKET, touched).select(*CHANGE_COLUMNS).unionByName(rows)
    overwrite_partitions(latest_changes_per_day(rows).withColumn(STUDENT_BUCKET, bucket), f"{root}/changes", STUDENT_BUCKET)
    kept = partitions(stored_rows(spark, f"{root}/changes", f"{CHANGE}, {STUDENT_BUCKET} int"), STUDENT_BUCKET, touched)
    overwrite_partitions(students_scd2(kept).withColumn(STUDENT_BUCKET, bucket), f"{root}/students", STUDENT_BUCKET)


def merge_late_changes(spark: SparkSession, root: str, changes: DataFrame) -> DataFrame:
    """Merge changes from anywhere in the students' past, and correct the stored events.

    Returns the corrected events with their attributes before (``old_*``) and after. Afterwards
    the tables equal a rebuild over all changes, whatever the order and size of the loads.
    """
    _merge_dimension(spark, root, changes)
    stored = stored_rows(spark, f"{root}/events", f"{EVENT}, {DAY} date")
    theirs = matching(stored, changes.select("student_id").distinct(), ("student_id",))
    before = theirs.withColumnsRenamed({c: f"old_{c}" for c in ATTRIBUTES})
    differs = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in ATTRIBUTES])
    corrected = join_students_asof(before, read_dimension(spark, root)).where(differs).checkpoint()
    days = distinct_values(corrected.select(DAY))
    if days:
        others = matching(partitions(stored, DAY, days), corrected, ("student_id", "event_id"), "left_anti")
        overwrite_partitions(others.unionByName(corrected.select(*EVENT_COLUMNS, DAY)), f"{root}/events", DAY)
    return corrected.drop(DAY)
