"""Quality rules: plain counts, then a log-likelihood ratio of hashed n-grams.

Words and word pairs are hashed into buckets, as many for every corpus. One multinomial is counted
over trusted documents, one over the whole corpus; a text's score is its mean log-ratio of the two.
Every document is judged by the same threshold, without a random draw: the one that best separates
labelled documents that the trusted counts leave out. Half of those stay aside, to measure it by.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from examflow.llm.text import SPACE_CHARS, documents, stored, text_of, words
from examflow.llm.toxicity import held_out

BUCKETS = 1 << 18
#: The threshold is a multiple of one in so many.
SCORE_STEPS = 1_000
#: Most labelled documents whose ids are sent to every executor, so that no text is shuffled to meet its label.
MAX_SENT_IDS = 4_000_000
#: Used when no good or no bad document is left to set it on.
THRESHOLD = -0.1


def kept_aside(doc_id: Column) -> Column:
    """True for the half of the labelled documents that the threshold is not set on."""
    return F.pmod(F.xxhash64(F.lit("aside"), doc_id), F.lit(2)) == 1


def joined_neighbours(left: Column, right: Column, skip: int, n: Column) -> Column:
    """The hash of each of the first ``n`` items of ``left`` with the one of ``right`` that is ``skip`` further on."""
    n = F.greatest(n, F.lit(0))
    return F.zip_with(F.slice(left, 1, n), F.slice(right, 1 + skip, n), lambda a, b: F.xxhash64(a, b))


def with_ngrams(docs: DataFrame) -> DataFrame:
    """Adds ``_words``, their hashes ``_ones`` and those of neighbouring words ``_twos``: every word is hashed once."""
    return (docs.withColumn("_words", words(text_of()))
            .withColumn("_ones", F.transform("_words", lambda w: F.xxhash64(w)))
            .withColumn("_twos", joined_neighbours(F.col("_ones"), F.col("_ones"), 1, F.size("_ones") - 1)))


def bucket_of(ngram: Column, buckets: int) -> Column:
    """The bucket of a hash; ``buckets`` is a power of two."""
    return ngram.bitwiseAND(F.lit(buckets - 1)).cast("int")


def trusted_ids(labels: DataFrame) -> DataFrame:
    """doc_id of every document labelled good and not held out."""
    return labels.filter("quality = 1 and doc_id is not null").filter(~held_out(F.col("doc_id"))).select("doc_id").distinct()


def sent(labelled: DataFrame) -> DataFrame:
    """``labelled``, one row per document, to join with texts: broadcast up to ``MAX_SENT_IDS`` rows."""
    return F.broadcast(labelled) if labelled.count() <= MAX_SENT_IDS else labelled


def bucket_weights(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """log(p_trusted / p_corpus) per bucket, with one added to each count; zeros without trusted text."""
    flagged = docs.join(sent(trusted.withColumn("trusted", F.lit(1))), "doc_id", "left")
    counts = (with_ngrams(flagged).select("trusted", F.explode(F.concat("_ones", "_twos")).alias("ngram"))
              .select("trusted", bucket_of(F.col("ngram"), buckets).alias("bucket"))
              .groupBy("bucket").agg(F.count(F.lit(1)).alias("corpus"), F.count("trusted").alias("trusted")))
    sums = [[1.0] * buckets, [1.0] * buckets]
    for row in counts.collect():  # at most one row per bucket
        sums[0][row["bucket"]] += row["trusted"]
        sums[1][row["bucket"]] += row["corpus"]
    return log_ratios(*sums)


def log_ratios(trusted: list[float], corpus: list[float]) -> list[float]:
    if sum(trusted) == len(trusted):
        return [0.0] * len(trusted)
    t, c = log(sum(trusted)), log(sum(corpus))
    return [(log(a) - t) - (log(b) - c) for a, b in zip(trusted, corpus)]


def with_plain_counts(docs: DataFrame) -> DataFrame:
    """Adds the columns of :func:`with_ngrams` and the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    and ``n_repeat_words`` (words in a five-word window that the text holds twice or more).

    Texts without a repeated window are told by their number of distinct windows. Only the
    others sort their windows, keep the positions of equal neighbours, and add up the words
    that those windows cover.
    """
    lines = F.filter(F.split(text_of(), "\n", -1), lambda x: F.btrim(x, F.lit(SPACE_CHARS)) != "")
    fours = joined_neighbours(F.col("_twos"), F.col("_twos"), 2, F.size("_ones") - 3)
    in_order = """case when size(array_distinct(_windows)) < size(_windows)
        then sort_array(transform(_windows, (h, i) -> struct(h as h, i as i))) end"""
    repeated = """sort_array(transform(filter(_sorted, (x, i) ->
        x.h = get(_sorted, i - 1).h or x.h = get(_sorted, i + 1).h), x -> x.i))"""
    covered = """coalesce(aggregate(_repeated, struct(0L as n, 0 as upto),
        (a, i) -> struct(a.n + i + 5 - greatest(i, a.upto) as n, i + 5 as upto), a -> a.n), 0L)"""
    return (with_ngrams(docs)
            .withColumn("_lines", lines)
            .withColumn("_windows", joined_neighbours(fours, F.col("_ones"), 4, F.size("_ones") - 4))
            .withColumn("_sorted", F.expr(in_order))
            .withColumn("_repeated", F.expr(repeated))
            .withColumns({
                "n_words": F.size("_words").cast("bigint"),
                "word_chars": F.length(F.array_join("_words", "")).cast("bigint"),
                "n_symbols": F.regexp_count(text_of(), F.lit(r"[#*$%&|<>]")).cast("bigint"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
                "n_repeat_words": F.expr(covered)})
            .drop("_lines", "_windows", "_sorted", "_repeated"))


def quality_verdicts(docs: DataFrame, weights: list[float], threshold: float = THRESHOLD) -> DataFrame:
    """Adds the plain counts, ``base_failed``, ``score`` and ``kept`` to ``docs``.

    A text of under 10 words, or with over 20% of its words in repeated windows, fails the
    plain rules. The others stay when their mean log-ratio is at least ``threshold``. A null
    text has no words, scores 0 and fails. Columns of ``docs`` with the added names are replaced.
    """
    table = F.split(F.lit(",".join(f"{w:.6g}" for w in weights)), ",").cast("array<double>")
    total = F.aggregate(F.concat("_ones", "_twos"), F.lit(0.0), lambda s, x: s + F.get(table, bucket_of(x, len(weights))))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (with_plain_counts(docs).withColumns({
        "base_failed": failed,
        "score": F.when(F.col("n_words") > 0, total / (2 * F.col("n_words") - 1)).otherwise(F.lit(0.0))})
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold)).drop("_words", "_ones", "_twos"))


def fitted_threshold(docs: DataFrame, labels: DataFrame, weights: list[float]) -> float:
    """The score that best separates bad from held-out good documents that pass the plain rules:
    the share of bad ones kept and the share of good ones dropped are smallest together. All
    labelled documents that are not kept aside count, added up by score."""
    judged = labels.filter("doc_id is not null").filter(~kept_aside(F.col("doc_id"))).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = judged.filter((F.col("quality") == 0) | ((F.col("quality") == 1) & held_out(F.col("doc_id"))))
    scores = stored(quality_verdicts(docs.select("doc_id", "text").join(sent(chosen), "doc_id"), weights)
                    .select("base_failed", "score", "quality"), "label-scores")
    steps = (scores.filter(~F.col("base_failed")).groupBy(F.floor(F.col("score") * SCORE_STEPS).alias("step"))
             .agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad"))
             .orderBy("step").collect())  # scores are mean log-ratios, so there are few steps
    n_good, n_bad = sum(row["good"] for row in steps), sum(row["bad"] for row in steps)
    if not n_good or not n_bad or not any(weights):
        return THRESHOLD
    best, threshold, errors = 1.0, steps[0]["step"], 1.0
    for row, following in zip(steps, steps[1:]):
        errors += row["good"] / n_good - row["bad"] / n_bad
        if errors < best:
            best, threshold = errors, (row["step"] + 1 + following["step"]) / 2
    return threshold / SCORE_STEPS


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain quality counts of every document and whether it is kept for training."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    weights = bucket_weights(docs, trusted_ids(labels))
    return quality_verdicts(docs, weights, fitted_threshold(docs, labels, weights)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "score")
