"""Ready-made aggregates for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from examflow.functions.time import utc_date
from examflow.functions.values import present
from examflow.operators.dimensions import join_students_asof, join_tests

CUBE_DIMENSIONS = ("subject", "class", "week")


def activity_cube(events: DataFrame, dimension: DataFrame, tests: DataFrame) -> DataFrame:
    """Activity and correctness by subject, class and week, at all eight levels from the full
    detail to the grand total. A student or session counts once in every total.

    Events are first reduced to one row per student, session, test and day. Only those rows
    meet the dimensions and are repeated for the levels; distinct counts are two-phase, so
    no level collects its ids in one task. ``by_*`` tells a kept null value from a total.
    """
    right = F.col("is_correct_answer")
    answer = F.col("event_type") == "answer_submit"
    cells = (events.where(F.col("event_time").isNotNull())
             .groupBy("test_id", "student_id", "session_id", utc_date(F.col("event_time")).alias("day"))
             .agg(F.min("event_time").alias("event_time"), F.min("event_id").alias("event_id"),
                  F.count(F.lit(1)).alias("n"), F.count_if(answer & right).alias("right"),
                  F.count_if(answer & ~right).alias("wrong_answers")))
    placed = join_tests(join_students_asof(cells, dimension), tests).withColumn("week", F.trunc("day", "week"))
    correct, wrong = F.sum("right"), F.sum("wrong_answers")
    return placed.cube(*CUBE_DIMENSIONS).agg(
        *[(F.grouping(d) == 0).alias(f"by_{d}") for d in CUBE_DIMENSIONS],
        F.count_distinct("student_id").alias("students"),
        F.count_distinct(F.when(present(F.col("session_id")), F.col("session_id"))).alias("sessions"),
        F.sum("n").alias("events"), correct.alias("correct"), wrong.alias("wrong"),
        F.try_divide(correct, correct + wrong).alias("correct_rate")).select(
            *[f"by_{d}" for d in CUBE_DIMENSIONS], *CUBE_DIMENSIONS,
            "students", "sessions", "events", "correct", "wrong", "correct_rate")
