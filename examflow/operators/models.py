"""Models fitted on answer behaviour: item-response difficulty and difficulty tags.

Both use first answers only (the first answer_submit of a student on a question),
so resubmissions never count.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, functions as F

from examflow.functions.values import present
from examflow.operators.activity import first_answers

QUESTION = ("test_id", "question_id")
TAGS = ("easy", "medium", "hard")


def first_answer_outcomes(events: DataFrame) -> DataFrame:
    """(student_id, test_id, question_id, y) with y = 1 for a correct first answer."""
    return (first_answers(events).where(F.col("first_correct").isNotNull())
            .select("student_id", *QUESTION, F.col("first_correct").cast("double").alias("y")))


def _sigmoid(x):
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def calibrate_difficulty(events: DataFrame, questions: DataFrame | None = None, tolerance: float = 0.001,
                         max_iterations: int = 200, ability_prior: float = 1.0, difficulty_prior: float = 2.0,
                         max_step: float = 1.0, check_every: int = 2) -> tuple[DataFrame, DataFrame]:
    """Fit a Rasch model P(correct) = sigmoid(ability - difficulty) by alternating
    Newton steps with Gaussian priors, as joins and aggregations on Spark.

    Each half-iteration joins the outcomes with the current parameters and sums
    gradients and curvatures per question or per student (partial aggregation).
    The outcomes are hash-partitioned by student once and checkpointed; the
    abilities come out of an aggregation by student with the same partitioning, so
    the large outcome table is not shuffled again in any iteration.

    Every ``check_every`` iterations the parameters are checkpointed to the shared
    folder, so a lost executor recomputes little, and all are moved by the common amount
    that suits the priors best, which single steps approach only slowly. The fit ends when
    no difficulty changed by more than ``tolerance``; ``converged`` is false if
    ``max_iterations`` came first.

    Returns (questions, students), the students with their number of first answers and the share
    answered correctly. With ``questions``, a bank table, its questions without a
    first answer are added with 0 answers and no difficulty.
    """
    partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    y = first_answer_outcomes(events).repartition(partitions, "student_id").checkpoint()
    b = y.select(*QUESTION).distinct().withColumn("difficulty", F.lit(0.0))
    theta = y.select("student_id").distinct().withColumn("ability", F.lit(0.0))
    inv_a, inv_d = 1.0 / ability_prior ** 2, 1.0 / difficulty_prior ** 2
    p = _sigmoid(F.col("ability") - F.col("difficulty"))

    def bounded(step):
        return F.greatest(F.lit(-max_step), F.least(F.lit(max_step), step))

    iterations, converged = 0, False
    while not converged and iterations < max_iterations:
        for _ in range(check_every):
            q_stats = (y.join(theta, "student_id").join(b.select(*QUESTION, "difficulty"), list(QUESTION))
                       .groupBy(*QUESTION, "difficulty")
                       .agg(F.sum(p - F.col("y")).alias("_g"), F.sum(p * (1 - p)).alias("_h")))
            step = bounded((F.col("_g") - F.col("difficulty") * inv_d) / (F.col("_h") + inv_d))
            b = q_stats.select(*QUESTION, (F.col("difficulty") + step).alias("difficulty"),
                               (F.lit(1.0) / F.sqrt(F.col("_h") + inv_d)).alias("se"), F.abs(step).alias("change"))
            s_stats = (y.join(theta, "student_id").join(b.select(*QUESTION, "difficulty"), list(QUESTION))
                       .groupBy("student_id", "ability")
                       .agg(F.sum(F.col("y") - p).alias("_g"), F.sum(p * (1 - p)).alias("_h")))
            step = bounded((F.col("_g") - F.col("ability") * inv_a) / (F.col("_h") + inv_a))
            theta = s_stats.select("student_id", (F.col("ability") + step).alias("ability"))
            iterations += 1
        b, theta = b.checkpoint(), theta.checkpoint()
        of_b = b.agg(F.max("change").alias("change"), F.sum("difficulty").alias("sum"), F.count(F.lit(1)).alias("n")).first()
        of_theta = theta.agg(F.sum("ability").alias("sum"), F.count(F.lit(1)).alias("n")).first()
        if not of_b["n"]:
            converged = True
            break
        common = ((of_theta["sum"] * inv_a + of_b["sum"] * inv_d) / (of_theta["n"] * inv_a + of_b["n"] * inv_d))
        b = b.withColumn("difficulty", F.col("difficulty") - common)
        theta = theta.withColumn("ability", F.col("ability") - common)
        converged = max(of_b["change"], abs(common)) <= tolerance
    counts = y.groupBy(*QUESTION).agg(F.count(F.lit(1)).alias("answers"),
                                      (1 - F.avg("y")).alias("wrong_rate"))
    answered = y.groupBy("student_id").agg(F.count(F.lit(1)).alias("answers"), F.avg("y").alias("correct_share"))
    fitted = b.join(counts, list(QUESTION))
    if questions is not None:
        bank = questions.select(*QUESTION).where(F.col("test_id").isNotNull() & present(F.col("question_id"))).distinct()
        fitted = fitted.join(bank, list(QUESTION), "full")
    return fitted.select(
        *QUESTION, F.coalesce("answers", F.lit(0).cast("long")).alias("answers"), "wrong_rate", "difficulty",
        F.col("se").alias("difficulty_se"), F.lit(iterations).alias("iterations"),
        F.lit(converged).alias("converged")), theta.join(answered, "student_id")


def question_features(events: DataFrame, questions: DataFrame) -> DataFrame:
    """Per bank question: its own bank columns (order, option count, text length) and
    answer behaviour from its matched events (first-answer wrong rate, answer and
    resubmit counts, page views), with neutral values when it has no answers."""
    outcomes = first_answer_outcomes(events).groupBy(*QUESTION).agg(
        F.count(F.lit(1)).alias("first_answers"), (1 - F.avg("y")).alias("first_wrong_rate"))
    activity = (events.where(F.col("test_id").isNotNull() & present(F.col("question_id")))
                .groupBy(*QUESTION).agg(
                    F.count_if(F.col("event_type") == "answer_submit").alias("answer_submits"),
                    F.count_if(F.col("event_type") == "answer_resubmit").alias("resubmits"),
                    F.count_if(F.col("event_type") == "page_view").alias("page_views"),
                    F.count_if((F.col("event_type") == "answer_submit")
                               & F.col("is_correct_answer").eqNullSafe(F.lit(False))).alias("wrong")))
    bank = questions.dropDuplicates(list(QUESTION)).select(
        *QUESTION, "difficulty_tag", F.col("question_order").cast("double").alias("question_order"),
        F.size("answer_options").cast("double").alias("options"),
        F.length("question_text").cast("double").alias("text_length"))
    joined = bank.join(outcomes, list(QUESTION), "left").join(activity, list(QUESTION), "left")
    n = F.coalesce(F.col("answer_submits"), F.lit(0)).cast("double")
    return joined.select(
        *QUESTION, "difficulty_tag", "question_order", "options", "text_length",
        n.alias("answer_submits"),
        F.coalesce(F.col("first_wrong_rate"), F.lit(0.45)).alias("first_wrong_rate"),
        F.when(n > 0, F.col("wrong") / n).otherwise(F.lit(0.45)).alias("submit_wrong_rate"),
        F.when(n > 0, F.col("resubmits") / n).otherwise(F.lit(0.0)).alias("resubmit_share"),
        F.when(n > 0, F.col("page_views") / n).otherwise(F.lit(1.0)).alias("views_per_answer"))


FEATURES = ("first_wrong_rate", "submit_wrong_rate", "resubmit_share", "views_per_answer",
            "answer_submits", "question_order", "options", "text_length")


def difficulty_tag_model(events: DataFrame, questions: DataFrame, seed: int = 7,
                         min_answers: int = 20) -> DataFrame:
    """Train a random forest on tagged questions with a random fifth held out,
    predict the tag of every untagged question, and report the held-out accuracy
    (over held-out questions with at least ``min_answers`` answer_submit rows) and
    the share of the most common tag among them next to each prediction. Only the
    two summary numbers reach the driver."""
    feats = question_features(events, questions).checkpoint()  # one row per question, read in every pass below
    tagged = feats.where(F.col("difficulty_tag").isin(*TAGS))
    held = F.pmod(F.xxhash64(*QUESTION, F.lit(seed)), F.lit(5)) == 0
    train, test = tagged.where(~held), tagged.where(held)
    indexer = StringIndexer(inputCol="difficulty_tag", outputCol="label",
                            stringOrderType="alphabetAsc").fit(train)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(numTrees=60, maxDepth=5, seed=seed, labelCol="label")
    model = Pipeline(stages=[assembler, forest]).fit(indexer.transform(train))
    to_tag = IndexToString(inputCol="prediction", outputCol="predicted_tag", labels=indexer.labels)

    def predict(df: DataFrame) -> DataFrame:
        return to_tag.transform(model.transform(df))

    judged = predict(test).where(F.col("answer_submits") >= min_answers)
    hits = (F.col("predicted_tag") == F.col("difficulty_tag")).cast("double")
    per_tag = judged.groupBy("difficulty_tag").agg(F.count(F.lit(1)).alias("n"),
                                                   F.sum(hits).alias("hits"))
    summary = per_tag.agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"),
                          F.max("n").alias("top")).first()
    total = summary["n"] or 0
    accuracy = summary["hits"] / total if total else None
    baseline = summary["top"] / total if total else None
    untagged = feats.where(F.col("difficulty_tag").isNull())
    return predict(untagged).select(
        *QUESTION, "predicted_tag",
        F.lit(accuracy).cast("double").alias("heldout_accuracy"),
        F.lit(baseline).cast("double").alias("heldout_baseline"),
        F.lit(total).cast("long").alias("heldout_questions"))
