"""Removal of lines that many documents share.

Line hashes are range-partitioned once and sorted by hash, falling doc_id and position, so
each partition is read as a stream in which the first document of a line comes first and stays.
A line that a large share of all documents holds is cut into cells that the ranges can
separate; one small row per cell then tells which document comes first over all of them. What
travels back to the documents is a bitmap of the dropped lines (64 lines a word, words without
a dropped line left out), never text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from examflow.llm.text import NO_ID, SPACE_CHARS, ascii_lower, documents, stored, text_of

MIN_CHARS = 40
MIN_DOCUMENTS = 5
#: Lines with more than this share of all occurrences are cut into cells; at most 1 / share are.
HOT_SHARE = 0.001


def _lines() -> Column:
    return F.split(text_of(), "\n", -1)


def _with_keys(docs: DataFrame) -> DataFrame:
    return docs.withColumns({"_doc": F.coalesce("doc_id", F.lit(NO_ID)), "_text": F.xxhash64(text_of())})


def dropped_line_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS,
                         min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(_doc, _text, _dropped): for each document that loses lines, a map from the word number
    to the 64 bits of that word; a set bit is a dropped line."""
    stripped = F.btrim("line", F.lit(SPACE_CHARS))
    keys = (_with_keys(docs).select("_doc", "_text", F.posexplode(_lines()).alias("pos", "line"))
            .select("_doc", "_text", "pos", stripped.alias("line"))
            .filter(F.length("line") >= min_chars)
            .select("_doc", "_text", "pos", ascii_lower(F.col("line")).alias("key"))
            .select("_doc", "_text", "pos", F.xxhash64("key").alias("h1"),
                    F.xxhash64(F.lit(1), "key").alias("h2")))
    keys = stored(keys, "line-keys")  # read three times: for the hot lines, the ranges and the stream
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = F.col("h1").isin(keys.stat.freqItems(["h1"], HOT_SHARE).first()[0] or [])
    cell = F.when(hot, F.pmod(F.xxhash64("_doc"), F.lit(parts))).otherwise(F.lit(-1).cast("bigint"))
    order = [F.desc("_doc"), "_text", "pos"]
    ranged = (keys.withColumn("cell", cell).repartitionByRange(parts, "h1", "h2", "cell")
              .sortWithinPartitions("h1", "h2", "cell", *order))
    line = Window.partitionBy("h1", "h2", "cell")
    streamed = (ranged.withColumn("nth", F.dense_rank().over(line.orderBy(F.desc("_doc"))))
                .withColumn("n", F.max("nth").over(line)))
    common = stored(streamed.filter((F.col("cell") >= 0) | (F.col("n") >= min_documents) & (F.col("nth") > 1)),
                    "common-lines")
    over_cells = (common.filter((F.col("cell") >= 0) & (F.col("nth") == 1))
                  .groupBy("h1", "h2", "cell").agg(F.max("n").alias("n"), F.max("_doc").alias("first"))
                  .groupBy("h1", "h2").agg(F.sum("n").alias("holders"), F.max("first").alias("first")))
    return (common.join(F.broadcast(over_cells), ["h1", "h2"], "left")  # one row per hot line
            .filter((F.col("cell") < 0) | (F.col("holders") >= min_documents) & (F.col("_doc") < F.col("first")))
            .groupBy("_doc", "_text", F.expr("pos div 64").alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, pos % 64))").alias("bits"))
            .groupBy("_doc", "_text")
            .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("_dropped")))


def drop_common_lines(docs: DataFrame, min_chars: int = MIN_CHARS,
                      min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with ``text`` less its common lines, plus ``n_lines`` and ``n_dropped``.

    A line counts by its key: ASCII white space stripped at both ends, A-Z in lower case.
    Keys of at least ``min_chars`` characters found in at least ``min_documents`` documents
    lose their lines except in the largest doc_id that holds them. A null text counts as one
    empty line and comes back empty. Rows with a null doc_id count as one document that sorts
    before all others. Other columns pass through; ``n_lines`` and ``n_dropped`` are replaced.
    """
    bitmaps = dropped_line_bitmaps(docs, min_chars, min_documents)
    joined = _with_keys(docs).join(bitmaps, ["_doc", "_text"], "left")
    lines = _lines()
    bits = F.expr("transform(sequence(0L, (size(split(coalesce(text, ''), '\\n', -1)) - 1) div 64), "
                  "w -> coalesce(_dropped[w], 0L))")
    with_bits = joined.withColumn("_bits", F.when(F.col("_dropped").isNotNull(), bits))
    kept = F.expr("filter(split(coalesce(text, ''), '\\n', -1), (line, i) -> "
                  "(_bits[i div 64] & shiftleft(1L, i % 64)) = 0)")
    n_dropped = F.aggregate("_bits", F.lit(0).cast("bigint"), lambda n, w: n + F.bit_count(w))
    new_text = F.when(F.col("_bits").isNull(), text_of()).otherwise(F.array_join(kept, "\n"))
    out = with_bits.withColumns({"n_lines": F.size(lines).cast("bigint"),
                                 "n_dropped": F.coalesce(n_dropped, F.lit(0).cast("bigint")),
                                 "_new": new_text})
    return out.withColumn("text", F.col("_new")).select(
        *docs.drop("n_lines", "n_dropped").columns, "n_lines", "n_dropped")


def common_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped, and the digest of what stays."""
    return drop_common_lines(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
