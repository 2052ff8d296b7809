"""Student, question and test activity reports over the de-duplicated events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from examflow.functions.time import seconds_between, utc_date, hour_of_day
from examflow.functions.values import present, text_error_kind
from examflow.operators.stats import rank_statistics

ANSWER_TYPES = ("answer_submit", "answer_resubmit")
STORED_SUBMIT_TYPES = ("answer_submit", "answer_resubmit", "question_submit")
RATE_SUBMIT_TYPES = ("answer_submit", "answer_resubmit", "question_submit", "test_submit")
TRIPLE = ("student_id", "test_id", "question_id")


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den)


def first_answers(events: DataFrame) -> DataFrame:
    """Per (student_id, test_id, question_id), all present: the first answer_submit by
    event_time (nulls last, ties to the smallest event_id), with its time, flag and answer."""
    rows = events.where((F.col("event_type") == "answer_submit") & F.col("student_id").isNotNull()
                        & F.col("test_id").isNotNull() & present(F.col("question_id")))
    order = F.struct(F.col("event_time").isNull(), F.col("event_time"), F.col("event_id"))
    return rows.groupBy(*TRIPLE).agg(
        F.min_by(F.struct(F.col("event_time").alias("first_time"),
                          F.col("is_correct_answer").alias("first_correct"),
                          F.col("answer").alias("first_answer")), order).alias("_f")
    ).select(*TRIPLE, "_f.first_time", "_f.first_correct", "_f.first_answer")


def student_test_scores(events: DataFrame, tests: DataFrame) -> DataFrame:
    """Score of each student on each test from first answers.

    One pass: events are aggregated per (student, test, question) into the first
    answer, a test-submit flag and the (small) set of session ids, then per
    (student, test); the catalog is joined last.
    """
    rows = events.where(F.col("student_id").isNotNull() & F.col("test_id").isNotNull())
    answer = (F.col("event_type") == "answer_submit") & present(F.col("question_id"))
    first = F.struct(F.col("event_time").isNull().alias("tn"), F.col("event_time").alias("t"),
                     F.col("event_id").alias("id"), F.col("is_correct_answer").alias("correct"))
    sid = F.col("session_id")
    cells = rows.groupBy("student_id", "test_id", "question_id").agg(
        F.min(F.when(answer, first)).alias("_first"),
        F.max(F.col("event_type") == "test_submit").alias("_submitted"),
        F.collect_set(F.when(present(sid), sid)).alias("_sessions"))
    pairs = cells.groupBy("student_id", "test_id").agg(
        F.count("_first").alias("answered"),
        F.count_if(F.col("_first.correct")).alias("correct"),
        F.max("_submitted").alias("submitted"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_sessions")))).alias("sessions"))
    catalog = tests.select("test_id", "total_questions")
    out = pairs.join(catalog, "test_id", "left")
    score = F.when(F.col("total_questions") > 0, F.col("correct") / F.col("total_questions"))
    return out.select("student_id", "test_id", "answered", "correct", "total_questions",
                      score.alias("score"), F.coalesce(F.col("submitted"), F.lit(False)).alias("submitted"),
                      F.col("sessions").cast("long"))


def test_leaderboard(scores: DataFrame, top: int = 10) -> DataFrame:
    """Students ranked by correct first answers within each test; ties share a rank."""
    w = Window.partitionBy("test_id").orderBy(F.desc("correct"))
    return (scores.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= top)
            .select("test_id", "student_id", "correct", F.col("rank").cast("int")))


def question_answer_distribution(events: DataFrame, questions: DataFrame) -> DataFrame:
    """Spread of submitted answers over the options of each question, with the key."""
    rows = events.where((F.col("event_type") == "answer_submit") & F.col("answer").isNotNull()
                        & present(F.col("question_id")))
    letter = F.upper(F.regexp_replace(F.col("answer"), r"(?U)^\s+|\s+$", ""))
    counts = (rows.groupBy("test_id", "question_id", letter.alias("answer_letter"))
              .agg(F.count(F.lit(1)).alias("submits")))
    per_q = Window.partitionBy("test_id", "question_id")
    keys = questions.select("test_id", "question_id", "correct_answer").dropDuplicates(
        ["test_id", "question_id"])
    out = (counts.withColumn("share", F.col("submits") / F.sum("submits").over(per_q))
           .join(keys, ["test_id", "question_id"], "left"))
    return out.select("test_id", "question_id", "answer_letter", "submits", "share",
                      F.when(F.col("correct_answer").isNotNull(),
                             F.col("answer_letter") == F.col("correct_answer")).alias("is_key"))


def resubmit_improvement(events: DataFrame) -> DataFrame:
    """Per question: students whose first answer was wrong and who later resubmitted
    a correct answer. A fix exists exactly when the latest correct resubmission of
    the triple is after the first answer, so one aggregation per triple gives both."""
    rows = events.where(F.col("student_id").isNotNull() & F.col("test_id").isNotNull()
                        & present(F.col("question_id")))
    first = F.struct(F.col("event_time").isNull().alias("tn"), F.col("event_time").alias("t"),
                     F.col("event_id").alias("id"), F.col("is_correct_answer").alias("correct"))
    fix = ((F.col("event_type") == "answer_resubmit")
           & F.col("is_correct_answer").eqNullSafe(F.lit(True)))
    triples = (rows.groupBy(*TRIPLE).agg(
        F.min(F.when(F.col("event_type") == "answer_submit", first)).alias("_first"),
        F.max(F.when(fix, F.col("event_time"))).alias("_last_fix"))
        .where(F.col("_first").isNotNull()))
    wrong = F.col("_first.correct").eqNullSafe(F.lit(False))
    fixed = wrong & F.coalesce(F.col("_last_fix") > F.col("_first.t"), F.lit(False))
    out = triples.groupBy("test_id", "question_id").agg(
        F.count(F.lit(1)).alias("first_answers"),
        F.count_if(wrong).alias("wrong_first"),
        F.count_if(fixed).alias("fixed_later"))
    return out.withColumn("fix_rate", _ratio(F.col("fixed_later"), F.col("wrong_first")))


def session_funnel_by_test(summary: DataFrame) -> DataFrame:
    """Per test: sessions, started, answered, submitted, completed and submitted share."""
    rows = summary.where(present(F.col("session_id")) & F.col("test_id").isNotNull())
    started = F.col("session_start_time").isNotNull()
    out = rows.groupBy("test_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(started).alias("started"),
        F.count_if(F.col("total_answers_submitted") > 0).alias("answered"),
        F.count_if(F.col("test_submit_flag") > 0).alias("submitted"),
        F.count_if(started & F.col("session_end_time").isNotNull()).alias("completed"))
    return out.withColumn("submitted_share", F.col("submitted") / F.col("sessions"))


def daily_active_students(events: DataFrame) -> DataFrame:
    """Per UTC day: distinct students and sessions, events and answers."""
    rows = events.where(F.col("event_time").isNotNull())
    sid = F.col("session_id")
    return rows.groupBy(utc_date(F.col("event_time")).alias("day")).agg(
        F.count_distinct("student_id").alias("students"),
        F.count_distinct(F.when(present(sid), sid)).alias("sessions"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type").isin(*ANSWER_TYPES)).alias("answers"))


def student_activity_streaks(events: DataFrame) -> DataFrame:
    """Per student: active days and the longest run of consecutive active days.

    Consecutive days share ``day - row_number``; runs are grouped by that offset.
    """
    days = (events.where(F.col("student_id").isNotNull() & F.col("event_time").isNotNull())
            .select("student_id", utc_date(F.col("event_time")).alias("day")).distinct())
    w = Window.partitionBy("student_id").orderBy("day")
    runs = (days.withColumn("_run", F.date_sub(F.col("day"), F.row_number().over(w)))
            .groupBy("student_id", "_run")
            .agg(F.count(F.lit(1)).alias("_len"), F.min("day").alias("_start")))
    return runs.groupBy("student_id").agg(
        F.sum("_len").alias("active_days"),
        F.max("_len").alias("longest_streak"),
        F.min_by("_start", F.struct(-F.col("_len"), F.col("_start"))).alias("streak_start"))


def time_to_answer_by_question(events: DataFrame) -> DataFrame:
    """Median and 90th percentile seconds from first view to first answer."""
    rows = events.where(F.col("event_time").isNotNull() & present(F.col("session_id"))
                        & F.col("test_id").isNotNull() & present(F.col("question_id")))
    t = F.col("event_time")
    pairs = rows.groupBy("session_id", "test_id", "question_id").agg(
        F.min(F.when(F.col("event_type") == "page_view", t)).alias("_view"),
        F.min(F.when(F.col("event_type") == "answer_submit", t)).alias("_answer"))
    values = (pairs.where(F.col("_view").isNotNull() & F.col("_answer").isNotNull()
                          & (F.col("_answer") >= F.col("_view")))
              .withColumn("_seconds", seconds_between(F.col("_view"), F.col("_answer"))))
    stats = rank_statistics(values, ("test_id", "question_id"), "_seconds",
                            nearest_rank={"p90_seconds": 90}, median="median_seconds")
    return stats.select("test_id", "question_id", F.col("_n").alias("pairs"),
                        "median_seconds", "p90_seconds")


def lost_answers_after_store_error(events: DataFrame) -> DataFrame:
    """Store errors not followed by a stored submission of the same question in the
    same session. A later submission exists exactly when the latest submission time
    is at or after the error, so a window over (session, question) gives the answer
    in the same pass as the events."""
    rows = events.where(present(F.col("session_id")) & present(F.col("question_id")))
    w = Window.partitionBy(F.xxhash64("session_id", "question_id"), "session_id", "question_id")
    last = F.max(F.when(F.col("event_type").isin(*STORED_SUBMIT_TYPES), F.col("event_time"))).over(w)
    errors = (rows.withColumn("_last", last)
              .where((F.col("event_type") == "store_error") & F.col("event_time").isNotNull()))
    lost = errors.where(F.col("_last").isNull() | (F.col("_last") < F.col("event_time")))
    return lost.select("event_id", "student_id", "session_id", "test_id", "question_id",
                       "event_time", F.col("_last").alias("last_submit_time"))


def student_answer_timeline(events: DataFrame) -> DataFrame:
    """Per student and question: the answers and correctness flags in time order."""
    rows = events.where(F.col("event_type").isin(*ANSWER_TYPES) & F.col("student_id").isNotNull()
                        & F.col("test_id").isNotNull() & F.col("event_time").isNotNull()
                        & present(F.col("question_id")))
    item = F.struct(F.col("event_time"), F.col("attempt_no").isNull().alias("_na"),
                    F.col("attempt_no"), F.col("event_id"), F.col("answer"),
                    F.col("is_correct_answer"))
    grouped = rows.groupBy(*TRIPLE).agg(F.array_sort(F.collect_list(item)).alias("_items"))
    return grouped.select(
        *TRIPLE, F.size("_items").cast("long").alias("attempts"),
        F.transform("_items", lambda x: x["answer"]).alias("answers"),
        F.transform("_items", lambda x: x["is_correct_answer"]).alias("corrects"),
        F.element_at("_items", -1)["is_correct_answer"].alias("final_correct"))


def store_error_feed(events: DataFrame) -> DataFrame:
    """Failed-store events with a short error kind and the whole payload."""
    return (events.where(F.col("event_type") == "store_error")
            .select("event_id", "student_id", "session_id", "test_id", "question_id",
                    "event_time", text_error_kind(F.col("error_payload")).alias("error_kind"),
                    "error_payload"))


def store_error_rate_by_hour(events: DataFrame) -> DataFrame:
    """Share of store failures among submissions per UTC hour of day."""
    rows = events.where(F.col("event_time").isNotNull())
    out = rows.groupBy(hour_of_day(F.col("event_time")).alias("hour_of_day")).agg(
        F.count_if(F.col("event_type").isin(*RATE_SUBMIT_TYPES)).alias("submits"),
        F.count_if(F.col("event_type") == "store_error").alias("store_errors"))
    total = F.col("submits") + F.col("store_errors")
    return out.withColumn("error_rate", F.when(total > 0, F.col("store_errors") / total)
                          .otherwise(F.lit(0.0)))


def event_arrival_lag(landed: DataFrame) -> DataFrame:
    """Per UTC load day: how long events took from the client clock to the warehouse."""
    rows = (landed.where(F.col("event_time").isNotNull())
            .select(utc_date(F.col("process_ts")).alias("load_day"),
                    seconds_between(F.col("event_time"), F.col("process_ts")).alias("lag")))
    counts = rows.groupBy("load_day").agg(
        F.count(F.lit(1)).alias("rows"), F.max("lag").alias("max_lag"),
        F.count_if(F.col("lag") > 3600).alias("late_rows"),
        F.count_if(F.col("lag") < 0).alias("negative_rows"))
    ranks = rank_statistics(rows, ("load_day",), "lag",
                            nearest_rank={"p50_lag": 50, "p95_lag": 95})
    return counts.join(ranks, "load_day").select(
        "load_day", "rows", "p50_lag", "p95_lag", "max_lag", "late_rows", "negative_rows")


def deadline_overrun_submissions(events: DataFrame, tests: DataFrame) -> DataFrame:
    """Test submissions on a UTC date after the test's deadline date."""
    subs = events.where((F.col("event_type") == "test_submit") & F.col("event_time").isNotNull())
    joined = subs.join(tests.select("test_id", "deadline_date"), "test_id")
    day = utc_date(F.col("event_time"))
    return (joined.where(F.col("deadline_date").isNotNull() & (F.col("deadline_date") < day))
            .select("event_id", "student_id", "test_id", "session_id", "event_time",
                    "deadline_date", F.datediff(day, F.col("deadline_date")).alias("days_over")))


def question_discrimination(events: DataFrame) -> DataFrame:
    """Per question: how well first-answer correctness separates strong from weak
    students of the test, as the point-biserial correlation between being right on
    the question and the share of the student's other first answers on that test
    that are right (the rest score, so the question is not correlated with itself).

    Two aggregations (per student and test, then per question) and one join; no
    group's rows are collected.
    """
    firsts = first_answers(events).where(F.col("first_correct").isNotNull()).select(
        *TRIPLE, F.col("first_correct").cast("double").alias("_y"))
    totals = firsts.groupBy("student_id", "test_id").agg(F.sum("_y").alias("_right"),
                                                         F.count(F.lit(1)).alias("_answered"))
    rest = (firsts.join(totals, ["student_id", "test_id"])
            .where(F.col("_answered") > 1)
            .withColumn("_rest", F.try_divide(F.col("_right") - F.col("_y"), F.col("_answered") - 1)))
    out = rest.groupBy("test_id", "question_id").agg(
        F.count(F.lit(1)).alias("students"), F.avg("_y").alias("correct_share"),
        F.covar_pop("_y", "_rest").alias("_cov"), F.var_pop("_y").alias("_vy"),
        F.var_pop("_rest").alias("_vr"))
    spread = (F.col("_vy") > 0) & (F.col("_vr") > 0)
    corr = F.when(spread, F.col("_cov") / F.sqrt(F.col("_vy") * F.col("_vr")))
    return out.select("test_id", "question_id", "students", "correct_share",
                      corr.alias("discrimination"))
