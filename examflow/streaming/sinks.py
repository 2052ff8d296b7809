"""Idempotent micro-batch sinks and their readers.

A ``foreachBatch`` function may run again for the same batch id after a failure.
Every write here goes to partitions that include the batch id, with dynamic
partition overwrite, so a re-run replaces what the first attempt wrote instead of
adding to it. Readers fold the batch partitions: the latest version of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StructType

from examflow.functions.time import utc_date
from examflow.sources.sinks import path_exists

BATCH = "batch_id"
#: Spark's folder name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows under ``batch_id`` (replacing an earlier attempt).

    A partitioned write of no rows leaves no file, so the first batch then leaves an empty one:
    readers find the columns even where nothing was ever reported.
    """
    (df.withColumn(BATCH, F.lit(batch_id).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by, BATCH).parquet(path))
    first = "/".join([path, *(f"{c}={NULL_PARTITION}" for c in partition_by), f"{BATCH}=0"])
    if batch_id == 0 and not path_exists(df.sparkSession, first):
        df.sparkSession.createDataFrame([], df.drop(*partition_by).schema).write.parquet(first)


def write_batch_by_day(df: DataFrame, path: str, batch_id: int, time_col: str = "event_time") -> None:
    """Write one micro-batch partitioned by UTC event day, then batch id."""
    write_batch(df.withColumn("event_day", utc_date(F.col(time_col))), path, batch_id,
                partition_by=("event_day",))


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def earlier_batches(spark: SparkSession, path: str, batch_id: int, schema: StructType) -> DataFrame:
    """What the micro-batches before ``batch_id`` wrote; no rows of ``schema`` before the first."""
    if batch_id and path_exists(spark, path):
        return read_batches(spark, path).where(F.col(BATCH) < batch_id)
    return spark.createDataFrame([], schema)


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the highest batch id per key (null key parts equal)."""
    w = Window.partitionBy(*keys).orderBy(F.desc(BATCH))
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", BATCH)
