"""Redelivered warehouse rows: how many rows repeat an event already loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from examflow.functions.time import utc_date
from examflow.operators.dedup import DEDUP_KEY, dedup_landed_events


def redelivery_report(landed: DataFrame) -> DataFrame:
    """Per UTC load day: rows, distinct events, repeats of an already kept copy, and
    repeats whose values differ from the kept copy in any column but process_ts.

    The kept copy of each key comes from the de-duplication (reduced per key before
    its shuffle); every row is then joined to its key's kept copy. No window runs
    over all copies of a key, and adaptive execution splits a key with very many
    copies across tasks in the join.
    """
    cols = [c for c in landed.columns if c != "process_ts"]
    kept = dedup_landed_events(landed).select(
        *[F.col(c).alias(f"_k_{c}") for c in cols],
        utc_date(F.col("process_ts")).alias("_kept_day"))
    on = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in DEDUP_KEY])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in cols])
    rows = landed.join(kept, on, "inner").withColumn("load_day", utc_date(F.col("process_ts")))
    per_day = rows.groupBy("load_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*DEDUP_KEY)).alias("events"),
        F.count_if(~same).alias("differing_repeats"))
    kept_per_day = kept.groupBy(F.col("_kept_day").alias("load_day")).agg(
        F.count(F.lit(1)).alias("_kept"))
    out = per_day.join(kept_per_day, "load_day", "left")
    return out.select("load_day", "rows", "events",
                      (F.col("rows") - F.coalesce(F.col("_kept"), F.lit(0))).alias("repeats"),
                      "differing_repeats")
