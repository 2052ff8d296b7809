"""Final results from the answer key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from examflow.operators.activity import ANSWER_TYPES, TRIPLE
from examflow.operators.lateness import with_expiry


def plain_answer(text: Column) -> Column:
    """Upper case, without surrounding white space."""
    return F.upper(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def test_regrade(events: DataFrame, questions: DataFrame) -> DataFrame:
    """Each student's result on each test, graded by the answer key from the last answer to
    each question, with and without answers given after the session had expired.

    One aggregation per student and question keeps both last answers; the client's own
    correctness flag is not read.
    """
    key = questions.select("test_id", "question_id", plain_answer(F.col("correct_answer")).alias("_key")).dropDuplicates(
        ["test_id", "question_id"])
    sizes = key.groupBy("test_id").agg(F.count(F.lit(1)).alias("questions"))
    answers = (with_expiry(events).where(F.col("event_type").isin(*ANSWER_TYPES) & F.col("student_id").isNotNull()
                                         & F.col("answer").isNotNull())
               .join(key, ["test_id", "question_id"]))
    last = F.struct(F.col("event_time").isNotNull().alias("timed"), "event_time", "event_id",
                    (plain_answer(F.col("answer")) == F.col("_key")).alias("right"))
    in_time = ~F.coalesce("is_late", F.lit(False))
    finals = answers.groupBy(*TRIPLE).agg(F.max(F.when(in_time, last)).alias("final"), F.max(last).alias("any"))
    results = finals.groupBy("student_id", "test_id").agg(
        F.count("final").alias("answered"), F.count_if("final.right").alias("correct"),
        F.count_if("any.right").alias("correct_with_late"))
    return results.join(sizes, "test_id").select(
        "student_id", "test_id", "questions", "answered", "correct",
        (F.col("correct") / F.col("questions")).alias("score"), "correct_with_late")
