"""Mixing of sources to target weights by capped water-filling.

The mix has a size in words. Each source asks for its share by weight; a source that would
be repeated more than ``max_epochs`` times is held at that cap, and its excess goes to the
others by weight until none is above. Every document is then taken a whole number of times,
and a seeded share of each source once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from examflow.llm.text import WORD, documents, stored, text_of

#: Ranges of the seeded order in which a source's documents are drawn.
DRAW_RANGES = 4096


def source_targets(sizes: DataFrame, mix_share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """(source, source_size, target) from one row per source with ``source_size`` and ``weight``.

    With sources in the order in which they reach their cap as the level rises, the level
    that remains after holding the first ones at their caps grows until the first source
    that stays below its cap, and falls after it; so the final level is the largest.
    """
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source"))
    rest = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    everything = by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.col("total") * mix_share - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    return (sizes.withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
            .withColumn("total", F.sum("source_size").over(everything))
            .withColumn("level", level)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size",
                    F.least(F.col("cap"), F.col("weight") * F.col("level")).alias("target")))


def ranked_weights(sizes: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Adds ``weight``: the given weights in turn over the sources in code-point order, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), rank % len(weights)))


def draw(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Adds to (doc_id, source, size) rows ``source_size``, ``target`` and ``taken``, the words taken.

    A source's documents are drawn in a seeded order until its words are reached; the last
    one drawn is taken in part. Running sums use ranges of that order first, so no source is
    summed in one task.
    """
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    ranged = docs.withColumns({"_order": order, "_range": F.pmod(order, F.lit(DRAW_RANGES))})
    within = Window.partitionBy("source", "_range").orderBy("_order", "doc_id", "size")
    before = (ranged.groupBy("source", "_range").agg(F.sum("size").alias("words"))
              .withColumn("_start", F.coalesce(F.sum("words").over(
                  Window.partitionBy("source").orderBy("_range")
                  .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    before = before.alias("b").join(targets.alias("t"), F.expr("b.source <=> t.source")).select(
        F.col("b.source").alias("_source"), F.col("b._range").alias("_r"), "_start",
        "source_size", "target")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    whole = F.floor(ratio)
    more = F.round(F.col("target") - whole * F.col("source_size")) - F.col("_start") - F.col("_before")
    return (ranged.withColumn("_before", F.sum("size").over(within) - F.col("size"))
            .join(before, F.expr("source <=> _source and _range = _r"))
            .withColumn("taken", (whole * F.col("size") + F.greatest(
                F.lit(0), F.least(F.col("size"), more.cast("bigint")))).cast("bigint"))
            .select(*docs.columns, "source_size", "target", "taken"))


def _sized(docs: DataFrame) -> DataFrame:
    return docs.withColumn("size", F.regexp_count(text_of(), F.lit(WORD)).cast("bigint"))


def mix_plan(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), mix_share: float = 1.5,
             max_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """Per document, the words that the mix takes of it (repeats counted).

    A null text has size 0 and takes nothing; a null source is a source of its own, last in
    order. Repeated rows are separate documents. An empty table gives an empty plan.
    """
    sized = stored(_sized(docs).select("doc_id", "source", "size"), "mix-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return draw(sized, source_targets(ranked_weights(sizes, weights), mix_share, max_epochs), seed)


def mix_documents(docs: DataFrame, **options: object) -> DataFrame:
    """The mixed corpus: each document as often as the plan takes it, the last one of a source
    cut after its share of words. Columns as in ``docs``."""
    plan = mix_plan(docs, **options).groupBy("doc_id", "source", "size").agg(
        F.sum("taken").alias("_taken"), F.count(F.lit(1)).alias("_rows"))
    sized = _sized(docs.withColumnRenamed("size", "_own_size")) if "size" in docs.columns else _sized(docs)
    joined = sized.alias("d").join(
        plan.alias("p"), F.expr("d.doc_id <=> p.doc_id and d.source <=> p.source and d.size = p.size"))
    share = F.expr("_taken div _rows")
    taken = joined.select("d.*", share.alias("_take")).filter("_take > 0")
    head = F.array_join(F.slice(F.regexp_extract_all(
        F.col("text"), F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0)), 1, F.col("_words").cast("int")), "")
    copies = taken.withColumn("_copy", F.explode(F.expr("sequence(0L, (_take - 1) div size)")))
    cut = copies.withColumn("_words", F.expr("least(size, _take - _copy * size)")).withColumn(
        "text", F.when(F.expr("_words < size"), head).otherwise(F.col("text"))).drop("size", "_words", "_take", "_copy")
    return (cut.withColumnRenamed("_own_size", "size") if "size" in docs.columns else cut).select(*docs.columns)


def mixed_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of 150% of the corpus takes."""
    return mix_plan(documents(spark, data_dir)).select("doc_id", "size", "source_size", "target", "taken")
