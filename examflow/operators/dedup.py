"""De-duplication of events by (student_id, event_id), a null student equal to another.

Both variants keep one row per key with ``row_number() == 1`` over the key. Spark
plans this with a partial per-key limit before the shuffle, so a key repeated in
many rows is cut down on the map side and never collects in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from examflow.schemas import LANDED_COLUMNS

DEDUP_KEY = ("student_id", "event_id")


def keep_first(df: DataFrame, key: tuple[str, ...], order: list[Column]) -> DataFrame:
    """One row per key: the first under ``order``.

    The window is partitioned by a 64-bit hash of the key ahead of the key itself.
    That does not change the groups, but it gives the sort a distinctive leading
    value: ids such as 'S000000123' share their first bytes, so sorting on them
    first leaves Spark's prefix comparison unable to decide.
    """
    w = Window.partitionBy(F.xxhash64(*key), *key).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def delivery_order() -> list[Column]:
    """First delivered first: earliest publish time, then smallest line id."""
    return [F.col("publish_ts").asc(), F.col("line_id").asc()]


def landed_order(columns: tuple[str, ...] = LANDED_COLUMNS) -> list[Column]:
    """Earliest process_ts, then all columns in table order, ascending, nulls last."""
    return [F.col("process_ts").asc()] + [F.col(c).asc_nulls_last() for c in columns]


def dedup_ingested(events: DataFrame, key: tuple[str, ...] = DEDUP_KEY) -> DataFrame:
    """Keep the first delivered copy of each event (needs publish_ts and line_id)."""
    return keep_first(events, key, delivery_order())


def dedup_landed_events(landed: DataFrame, key: tuple[str, ...] = DEDUP_KEY) -> DataFrame:
    """Remove redelivered warehouse rows: per key keep the earliest load, ties broken
    by the full row order, so the result depends neither on row order nor on
    partitioning, and applying it twice changes nothing."""
    return keep_first(landed, key, landed_order(tuple(landed.columns)))
