"""Data-quality checks over the events and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from examflow.functions.values import present


def dimension_reference_check(events: DataFrame, student_changes: DataFrame, tests: DataFrame,
                              questions: DataFrame, teachers: DataFrame) -> DataFrame:
    """Ids used by events or tests that their dimension does not know, with the
    number of referring rows.

    The events are read once: counted per (test_id, question_id, student_id), then
    each count emits its three references (test, test/question, student), which are
    summed per (kind, ref_value) and checked with one anti-join against the known
    ids of all three dimensions.
    """
    cells = events.groupBy("test_id", "question_id", "student_id").agg(F.count(F.lit(1)).alias("_n"))
    question_ref = F.when(F.col("test_id").isNotNull() & F.col("question_id").isNotNull(),
                          F.concat("test_id", F.lit("/"), "question_id"))
    refs = cells.select(F.explode(F.array(
        F.struct(F.lit("event_test").alias("kind"), F.col("test_id").alias("ref_value"), "_n"),
        F.struct(F.lit("event_question").alias("kind"), question_ref.alias("ref_value"), "_n"),
        F.struct(F.lit("event_student").alias("kind"), F.col("student_id").alias("ref_value"), "_n"),
    )).alias("r")).select("r.*").where(F.col("ref_value").isNotNull())
    counted = refs.groupBy("kind", "ref_value").agg(F.sum("_n").cast("long").alias("rows"))
    known = (tests.select(F.lit("event_test").alias("kind"), F.col("test_id").alias("ref_value"))
             .unionByName(questions.select(F.lit("event_question").alias("kind"),
                                           F.concat("test_id", F.lit("/"), "question_id")
                                           .alias("ref_value")))
             .unionByName(student_changes.select(F.lit("event_student").alias("kind"),
                                                 F.col("student_id").alias("ref_value")))
             .distinct())
    test_teachers = (tests.where(F.col("teacher_id").isNotNull()).groupBy("teacher_id")
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .join(teachers.select("teacher_id").distinct(), ["teacher_id"], "left_anti")
                     .select(F.lit("test_teacher").alias("kind"), F.col("teacher_id").alias("ref_value"),
                             "rows"))
    return counted.join(known, ["kind", "ref_value"], "left_anti").unionByName(test_teachers)


def answer_key_mismatch(events: DataFrame, questions: DataFrame) -> DataFrame:
    """Answer events whose correctness flag disagrees with the question bank's key."""
    rows = events.where(F.col("event_type").isin("answer_submit", "answer_resubmit")
                        & F.col("answer").isNotNull() & F.col("is_correct_answer").isNotNull())
    keys = questions.select("test_id", "question_id", "correct_answer").dropDuplicates(
        ["test_id", "question_id"])
    joined = rows.join(keys, ["test_id", "question_id"])
    key_says = F.lower(F.trim(F.col("answer"))) == F.lower(F.col("correct_answer"))
    return (joined.withColumn("key_says", key_says)
            .where(F.col("key_says") != F.col("is_correct_answer"))
            .select("event_id", "student_id", "test_id", "question_id", "answer",
                    "correct_answer", "is_correct_answer", "key_says"))


def duplicate_student_emails(dimension: DataFrame) -> DataFrame:
    """Current students sharing an email once case and surrounding white space are
    ignored."""
    key = F.lower(F.regexp_replace(F.col("email"), r"(?U)^\s+|\s+$", ""))
    rows = dimension.where(F.col("is_current") & F.col("email").isNotNull())
    grouped = rows.groupBy(key.alias("email_key")).agg(
        F.count_distinct("student_id").alias("students"),
        F.array_sort(F.collect_set("student_id")).alias("student_ids"))
    return grouped.where(F.col("students") >= 2)


def class_performance_asof(asof_events: DataFrame) -> DataFrame:
    """Correctness per as-of class and test."""
    rows = asof_events.where((F.col("event_type") == "answer_submit")
                             & F.col("test_id").isNotNull() & F.col("class").isNotNull())
    out = rows.groupBy("class", "test_id").agg(
        F.count_distinct("student_id").alias("students"),
        F.count_if(F.col("is_correct_answer").eqNullSafe(F.lit(True))).alias("correct"),
        F.count_if(F.col("is_correct_answer").eqNullSafe(F.lit(False))).alias("wrong"))
    total = F.col("correct") + F.col("wrong")
    return out.withColumn("correct_rate", F.when(total > 0, F.col("correct") / total))


def teacher_test_report(events: DataFrame, tests: DataFrame, teachers: DataFrame) -> DataFrame:
    """Per teacher: tests owned, tests with activity, sessions, students, correctness.
    The events are read once: joined to their test's owner and aggregated per teacher."""
    sid = F.col("session_id")
    owned = tests.select("test_id", "teacher_id")
    test_counts = owned.groupBy("teacher_id").agg(F.count(F.lit(1)).alias("tests"))
    answer = F.col("event_type") == "answer_submit"
    activity = events.join(owned, "test_id").groupBy("teacher_id").agg(
        F.count_distinct("test_id").alias("active_tests"),
        F.count_distinct(F.when(present(sid), sid)).alias("sessions"),
        F.count_distinct("student_id").alias("students"),
        F.count_if(answer & F.col("is_correct_answer").eqNullSafe(F.lit(True))).alias("correct"),
        F.count_if(answer & F.col("is_correct_answer").eqNullSafe(F.lit(False))).alias("wrong"))
    names = teachers.select("teacher_id", F.col("name").alias("teacher_name"))
    out = test_counts.join(activity, "teacher_id", "left").join(names, "teacher_id", "left")
    zero = F.lit(0).cast("long")
    correct = F.coalesce(F.col("correct"), zero)
    wrong = F.coalesce(F.col("wrong"), zero)
    return out.select("teacher_id", "teacher_name", "tests",
                      F.coalesce(F.col("active_tests"), zero).alias("active_tests"),
                      F.coalesce(F.col("sessions"), zero).alias("sessions"),
                      F.coalesce(F.col("students"), zero).alias("students"),
                      correct.alias("correct"), wrong.alias("wrong"),
                      F.when(correct + wrong > 0, correct / (correct + wrong)).alias("correct_rate"))


def subject_difficulty_report(events: DataFrame, tests: DataFrame, questions: DataFrame) -> DataFrame:
    """Per subject and difficulty tag: questions, and correct and wrong first
    submissions matched to them."""
    answers = (events.where(F.col("event_type") == "answer_submit")
               .groupBy("test_id", "question_id").agg(
                   F.count_if(F.col("is_correct_answer").eqNullSafe(F.lit(True))).alias("_c"),
                   F.count_if(F.col("is_correct_answer").eqNullSafe(F.lit(False))).alias("_w")))
    bank = questions.select("test_id", "question_id", "difficulty_tag").join(
        tests.select("test_id", "subject"), "test_id", "left")
    joined = bank.join(answers, ["test_id", "question_id"], "left")
    out = joined.groupBy("subject", "difficulty_tag").agg(
        F.count(F.lit(1)).alias("questions"),
        F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("correct"),
        F.coalesce(F.sum("_w"), F.lit(0)).cast("long").alias("wrong"))
    total = F.col("correct") + F.col("wrong")
    return out.withColumn("wrong_rate", F.when(total > 0, F.col("wrong") / total))


def questions_never_answered(events: DataFrame, questions: DataFrame) -> DataFrame:
    """Bank questions without any answer_submit, answer_resubmit or question_submit."""
    answered = (events.where(F.col("event_type").isin("answer_submit", "answer_resubmit",
                                                      "question_submit"))
                .select("test_id", "question_id").distinct())
    return (questions.join(answered, ["test_id", "question_id"], "left_anti")
            .select("test_id", "question_id", "question_order"))
