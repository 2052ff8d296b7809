"""From raw documents to packed training windows, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``run`` writes it to the
shared checkpoint folder and reads it back for the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from examflow.llm import line_dedup, mixing, near_dedup, packing, toxicity
from examflow.llm.text import documents, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are likelier toxic than not go."""
    scored = toxicity.toxicity_scores(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return scored.filter("toxicity < 0.5").drop("toxicity")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lines that many documents share stay in one of them."""
    return with_length(line_dedup.drop_common_lines(docs).select(*docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id stays of each near-duplicate group."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents are repeated or left out so that the sources meet their target weights."""
    return with_length(mixing.mix_documents(docs))


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents in windows of 2,048 tokens."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])


def with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date."""
    return docs.selectExpr(*["length(text) as n_chars" if c == "n_chars" else f"`{c}`" for c in docs.columns])


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; returns the packed pieces."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
