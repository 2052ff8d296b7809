"""Exam integrity screens over the de-duplicated events."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from examflow.functions.time import MICROS_PER_SECOND, floor_div
from examflow.operators.activity import TRIPLE, first_answers
from examflow.operators.grading import plain_answer
from examflow.session import checkpoint_root

DEFAULT_SECONDS = 120
DEFAULT_ANSWERS = 3


def wrong_first_answers(events: DataFrame) -> DataFrame:
    """First answers marked wrong, with their time and the answer given: upper case, without
    surrounding white space."""
    return (first_answers(events).where(~F.col("first_correct") & F.col("first_time").isNotNull())
            .select(*TRIPLE, plain_answer(F.col("first_answer")).alias("letter"), F.unix_micros("first_time").alias("us"))
            .where(F.col("letter") != ""))


def copied_answer_pairs(events: DataFrame, seconds: int = DEFAULT_SECONDS,
                        answers: int = DEFAULT_ANSWERS) -> DataFrame:
    """Pairs of students with at least ``answers`` equal wrong answers on one test, each given
    at most ``seconds`` apart.

    Each student's wrong answers to a test are sorted from the rarest answer to the most
    popular one. Two students who share n answers share one outside the last n - 1 of either,
    so only the others are looked up: popular wrong answers pair up nobody who has rarer ones,
    and students with too few wrong answers go at once. The look-up is an equi-join on answer
    and time slot; an exam's many equal answers spread over its slots, and adaptive execution
    splits a slot that is still too large. A pair is kept where its first shared answer meets,
    so it comes once, with all that is needed to judge it.
    """
    checkpoint_root(events.sparkSession)
    wrong = wrong_first_answers(events).checkpoint()  # read twice: to rank the answers, and to pair them
    answer = ["test_id", "question_id", "letter"]
    ranked = wrong.join(wrong.groupBy(*answer).agg(F.count(F.lit(1)).alias("n")), answer)
    sheets = (ranked.groupBy("test_id", "student_id")
              .agg(F.sort_array(F.collect_list(F.struct("n", "question_id", "letter", "us"))).alias("sheet"))
              .where(F.size("sheet") >= answers))
    width = seconds * MICROS_PER_SECOND
    looked_up = sheets.select("*", F.inline(F.expr(f"slice(sheet, 1, size(sheet) - {answers - 1})"))).withColumn(
        "slot", floor_div(F.col("us"), max(width, 1)))
    # The earlier answer looks for later ones in its own time slot and the next.
    earlier = looked_up.withColumn("slot", F.explode(F.array("slot", F.col("slot") + 1))).alias("a")
    pairs = earlier.join(looked_up.alias("b"), [*answer, "slot"]).where(
        f"b.us - a.us <= {width} and (a.us < b.us or (a.us = b.us and a.student_id < b.student_id))")
    shared = F.expr(f"""
        flatten(transform(a.sheet, x -> transform(
          filter(b.sheet, y -> y.question_id = x.question_id and y.letter = x.letter and abs(y.us - x.us) <= {width}),
          y -> struct(x.question_id as question_id, least(x.us, y.us) as low, greatest(x.us, y.us) as high))))""")
    judged = pairs.select(
        "test_id", "question_id", F.least("a.student_id", "b.student_id").alias("student_a"),
        F.greatest("a.student_id", "b.student_id").alias("student_b"),
        F.size(F.array_intersect("a.sheet.question_id", "b.sheet.question_id")).cast("long").alias("both_wrong"),
        F.explode(F.array(shared)).alias("shared"))
    return (judged.where((F.size("shared") >= answers) & (F.col("question_id") == F.col("shared")[0]["question_id"]))
            .select("test_id", "student_a", "student_b", F.size("shared").cast("long").alias("shared_wrong"), "both_wrong",
                    F.timestamp_micros(F.array_min("shared.low")).alias("first_shared"),
                    F.timestamp_micros(F.array_max("shared.high")).alias("last_shared")))
