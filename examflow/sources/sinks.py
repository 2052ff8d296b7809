"""Writers for the facts, dead letters, archive and warehouse tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import TimestampType

from examflow.functions.time import MICROS_PER_SECOND, utc_date

ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ssXXX"
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store the path names."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop)


def iso_text(ts: Column) -> Column:
    """ISO 8601 text of an instant with its zone offset ('Z' in UTC), showing
    microseconds only when they are not zero."""
    whole = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_SECOND)) == 0
    return F.when(whole, F.date_format(ts, ISO_SECONDS)).otherwise(F.date_format(ts, ISO_MICROS))


def to_json_lines(df: DataFrame) -> DataFrame:
    """One JSON object per row, with nulls kept and times as ISO text."""
    cols = [iso_text(F.col(f.name)).alias(f.name) if isinstance(f.dataType, TimestampType)
            else F.col(f.name) for f in df.schema.fields]
    return df.select(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("value"))


def write_json_lines(df: DataFrame, path: str, num_files: int | None = None,
                     skip_if_empty: bool = False) -> bool:
    """Write rows as JSON lines; ``num_files`` fixes the number of output files.

    With ``skip_if_empty`` nothing is written for an empty input. Returns whether
    the folder was written.
    """
    if skip_if_empty and df.isEmpty():
        return False
    out = to_json_lines(df)
    if num_files:
        out = out.repartition(num_files)  # coalescing would also run the steps before in few tasks
    out.write.mode("overwrite").text(path)
    return True


def read_json_lines(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back JSON lines written by :func:`write_json_lines`."""
    return spark.read.schema(schema).json(path)


def write_partitioned_by_day(df: DataFrame, path: str, time_col: str = "event_time",
                             day_col: str = "event_day", extra_partitions: tuple[str, ...] = ()) -> None:
    """Write Parquet partitioned by the UTC day of ``time_col`` (null times in the
    default partition). Existing day partitions present in ``df`` are replaced,
    other days are left as they are (dynamic partition overwrite). Rows are brought
    together by day first, large days in several tasks, so few files arise."""
    out = df.withColumn(day_col, utc_date(F.col(time_col)))
    (out.hint("rebalance", day_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_col, *extra_partitions).parquet(path))


def save_table(df: DataFrame, name: str, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write a persistent table at ``path`` and register it in the catalog as ``name``."""
    writer = df.write.mode("overwrite").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format("parquet").saveAsTable(name)


def register_view(spark: SparkSession, name: str, path: str, where: str = "true",
                  leave_out: str | None = None) -> None:
    """Make the Parquet folder ``path`` a catalog view, replacing one of the same name.
    Each query lists the folder anew, so it sees every finished write."""
    columns = f"* EXCEPT (`{leave_out}`)" if leave_out else "*"
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.`{path}` WHERE {where}")


def load_warehouse_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Empty an external warehouse table and fill it with ``df`` over JDBC."""
    df.write.mode("overwrite").option("truncate", "true").jdbc(url, table, properties=properties)


def write_events_fact(events: DataFrame, path: str, num_files: int | None = None) -> None:
    """The events fact as JSON lines; ``num_files=1`` gives a single file."""
    write_json_lines(events, path, num_files=num_files)


def write_sessions_fact(sessions: DataFrame, path: str, num_files: int | None = None) -> bool:
    """The sessions fact as JSON lines; nothing is written when there are no sessions."""
    return write_json_lines(sessions, path, num_files=num_files, skip_if_empty=True)


def write_archive(events: DataFrame, path: str) -> None:
    """The object-store archive: Parquet partitioned by UTC event day."""
    write_partitioned_by_day(events, path)


def load_warehouse(df: DataFrame, table: str, path: str | None = None,
                   jdbc: dict[str, str] | None = None) -> None:
    """Load a whole fact into the warehouse, replacing what ``table`` held; a repeated load
    leaves no duplicates.

    With ``path`` the rows go to a new folder below it, and the catalog view ``table`` then
    turns to that folder: readers see the old rows or the new ones, also when a load dies
    halfway. With ``jdbc`` options (url, dbtable and connection properties) an external
    table is emptied and filled.
    """
    if jdbc:
        options = dict(jdbc)
        load_warehouse_jdbc(df, options.pop("url"), options.pop("dbtable", table), options)
        return
    if not path:
        raise ValueError("name a path or jdbc options")
    folder = f"{path}/load-{uuid.uuid4().hex[:12]}"
    df.write.parquet(folder)
    register_view(df.sparkSession, table, folder)
