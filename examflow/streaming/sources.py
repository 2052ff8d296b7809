"""Streaming sources with fixed schemas: delivered event lines and warehouse events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from examflow.schemas import EVENT_LINE, LANDED_EVENT


def read_line_stream(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                     max_files_per_trigger: int | None = None,
                     kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Delivered event lines as a stream: (line_id, source_file, line_no, publish_ts, value).

    ``fmt='parquet'`` reads files of delivered lines from a folder. ``fmt='kafka'``
    reads a topic: the record value is the line, its timestamp the publish time,
    topic and partition name the source, and the offset the position.
    """
    if fmt == "kafka":
        raw = spark.readStream.format("kafka").options(**(kafka_options or {})).load()
        return raw.select(
            (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("line_id"),
            F.concat_ws("/", F.col("topic"), F.col("partition").cast("string")).alias("source_file"),
            F.col("offset").alias("line_no"),
            F.col("timestamp").alias("publish_ts"),
            F.col("value").cast("string").alias("value"))
    reader = spark.readStream.schema(EVENT_LINE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.format(fmt).load(path)


def read_event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                      schema=LANDED_EVENT) -> DataFrame:
    """Warehouse events (the landed_events columns) arriving as Parquet files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
