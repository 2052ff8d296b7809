"""Shards of bounded size by extendible hashing.

A directory is indexed by the leading bits of each document's hash. It starts as one bucket;
only a bucket over the byte limit is split, on its next bit. Adding documents later therefore
moves only those of buckets that outgrow the limit.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from examflow.llm.text import documents, stored, text_of

SHARD_BYTES = 32 * 2 ** 20
#: Bits looked at beyond those that evenly spread documents would need, per pass.
MORE_BITS = 4


def _prefix(depth: Column | int) -> Column:
    depth = F.lit(depth) if isinstance(depth, int) else depth
    return F.when(depth == 0, F.lit(0).cast("bigint")).otherwise(
        F.call_function("shiftrightunsigned", F.col("hash"), (64 - depth).cast("int")))


def place_in_shards(sized: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """Adds ``depth``, ``prefix`` and ``shard_bytes`` to rows with ``hash`` and ``bytes``.

    Each pass sums the bytes of fine hash cells, adds them up for every shorter prefix, and
    gives a cell the shortest prefix that fits. Cells that are still too large go deeper in
    the next pass. A bucket with a single hash value cannot be split and stays as it is.
    """
    total = sized.agg(F.sum("bytes")).first()[0] or 0
    low, high = 0, min(64, max(0, ceil(log2(max(total / limit, 1)))) + MORE_BITS)
    done, rest = [], sized
    while True:
        cells = rest.groupBy(_prefix(high).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.min("hash").alias("hash"), F.max("hash").alias("last"))
        above = cells.withColumn("depth", F.explode(F.sequence(F.lit(low), F.lit(high)))).withColumn(
            "prefix", _prefix(F.col("depth")))
        fits = (above.groupBy("depth", "prefix").agg(
            F.sum("bytes").alias("shard_bytes"), F.min("hash").alias("a"), F.max("last").alias("b"))
            .filter((F.col("shard_bytes") <= limit) | (F.col("a") == F.col("b"))))
        leaf = above.join(fits, ["depth", "prefix"]).groupBy("cell").agg(
            F.min(F.struct("depth", "prefix", "shard_bytes")).alias("leaf"))
        placed = stored(rest.withColumn("cell", _prefix(high)).join(leaf, "cell", "left").drop("cell"), "shards")
        done.append(placed.filter("leaf is not null").select(*sized.columns, "leaf.*"))
        rest = placed.filter("leaf is null").drop("leaf")
        if rest.isEmpty():
            return reduce(DataFrame.unionByName, done)
        low, high = high + 1, min(64, high + 2 * MORE_BITS)


def document_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """(doc_id, bytes, shard, depth, shard_bytes): the shard of every document.

    ``shard`` is the bucket's hash prefix as a string of bits (empty: one shard holds all).
    Sizes are UTF-8 bytes of the text, 0 for a null one. Rows with the same doc_id, a null one
    included, share a shard, which is over the limit only where they alone are. Other columns
    of ``docs`` are not read.
    """
    sized = stored(docs.select("doc_id", F.octet_length(text_of()).cast("bigint").alias("bytes"),
                               F.xxhash64("doc_id").alias("hash")), "shard-sizes")
    bits = F.when(F.col("depth") == 0, F.lit("")).otherwise(F.expr("lpad(bin(prefix), depth, '0')"))
    return place_in_shards(sized, limit).select("doc_id", "bytes", bits.alias("shard"), "depth", "shard_bytes")


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES) -> None:
    """Writes ``docs`` as Parquet, one folder ``shard=b<bits>`` per shard; each is one task's work."""
    shards = document_shards(docs, limit).select(
        F.col("doc_id").alias("_id"), F.concat(F.lit("b"), "shard").alias("shard")).distinct()
    (docs.drop("shard").join(shards, F.expr("doc_id <=> _id")).drop("_id").repartition("shard")
     .write.partitionBy("shard").parquet(path))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, none above 32 MiB."""
    return document_shards(documents(spark, data_dir))
