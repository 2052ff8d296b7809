"""Exact de-duplication by content-defined chunk recipes.

Each text is cut where its content says so (after a line or sentence end), so a long text
becomes a short ordered list of chunk fingerprints. Only fingerprints are shuffled. The
chunks are de-duplicated into a dictionary that verifies each 64-bit fingerprint against
the SHA-256 digests of all its chunks; where two different chunks share a fingerprint, the
digest joins the identifier. Documents are equal when their ordered identifier lists are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from examflow.llm.text import documents, text_of

#: At least 1,024 characters up to a line or sentence end; 8,192 where there is none.
CHUNK = r"(?s).{1024,8192}?(?:\n|[.!?]\s|\z)|.{1,8192}"


def chunk_recipes(docs: DataFrame) -> DataFrame:
    """(doc_id, text_sha256, recipe): the verified chunk identifiers of each text in order."""
    text = text_of()
    chunks = docs.select(
        "doc_id", F.unhex(F.sha2(text, 256)).alias("digest"),
        F.posexplode_outer(F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))).alias("pos", "chunk"),
    ).select("doc_id", "digest", "pos", F.xxhash64("chunk").alias("print"),
             F.unhex(F.sha2("chunk", 256)).alias("chunk_digest"))
    ambiguous = (chunks.groupBy("print")
                 .agg(F.min("chunk_digest").alias("low"), F.max("chunk_digest").alias("high"))
                 .filter("low <> high").select("print", F.lit(True).alias("ambiguous")))
    part = F.struct("pos", "print", F.when(F.col("ambiguous"), F.col("chunk_digest")).alias("digest"))
    return (chunks.join(ambiguous, "print", "left")
            .groupBy("doc_id", "digest")
            .agg(F.sort_array(F.collect_set(part)).alias("recipe"))
            .select("doc_id", F.lower(F.hex("digest")).alias("text_sha256"), "recipe"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: the group of equal texts it belongs to and whether it stays.

    The largest doc_id of a group stays. A null text counts as empty, and all empty texts
    are equal. Rows that repeat both doc_id and text count once; a null doc_id stays only
    where its whole group has none. Other columns of ``docs`` are not read.
    """
    recipes = chunk_recipes(docs).withColumn("recipe_print", F.xxhash64("recipe"))
    groups = (recipes.groupBy("recipe_print", "recipe")
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    return recipes.join(groups, ["recipe_print", "recipe"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256", F.size("recipe").alias("n_chunks"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with identical text."""
    return exact_duplicates(documents(spark, data_dir))
