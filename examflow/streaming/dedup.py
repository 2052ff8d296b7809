"""Keyed de-duplication of micro-batches by what was passed on before them.

``new_copies`` keeps, per key, the first copy of a micro-batch unless an earlier one passed the
key on. It reads the keys that were passed on, never their events, and needs no streaming state.

``first_within_horizon`` keeps a repeat again when it arrives later than the horizon after
the kept copy. It judges one micro-batch by the copies kept before it, of which only those
within the horizon are read: nothing else is remembered.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from examflow.operators.dedup import keep_first

#: Stands for a missing time: later than every timestamp, with room to add and subtract.
NO_TIME = 2 ** 62


def new_copies(batch: DataFrame, passed: DataFrame, key: tuple[str, ...], order: list[Column]) -> DataFrame:
    """Per key, null equal to null, the first row of ``batch`` under ``order``, without the keys of ``passed``.

    Keys and rows meet in one shuffle. The plan runs in the session of ``passed``, where adaptive
    execution sizes its tasks; a micro-batch's own session has it switched off.
    """
    held = passed.select(*key).withColumn("_new", F.lit(False))
    both = held.unionByName(batch.withColumn("_new", F.lit(True)), allowMissingColumns=True)
    return keep_first(both, key, [F.col("_new"), *order]).where("_new").select(*batch.columns)


def arrival_micros(arrival_col: str) -> Column:
    return F.coalesce(F.unix_micros(arrival_col), F.lit(NO_TIME))


def first_within_horizon(batch: DataFrame, held: DataFrame, key: list[str], order: list[str], arrival_col: str,
                         horizon_seconds: int) -> DataFrame:
    """Rows of ``batch`` to keep beside the copies ``held`` from before: the first copy of each key
    under ``order`` (columns ascending, nulls last), and again each copy whose ``arrival_col`` time
    lies more than ``horizon_seconds`` after the kept one's.

    Every round keeps one copy per key and goes on with the copies beyond its horizon, so there
    are as many rounds as one key has kept copies in the batch. Order by arrival first.
    """
    horizon = horizon_seconds * 1_000_000
    last = held.groupBy(*[F.col(k).alias(f"_{k}") for k in key]).agg(F.max(arrival_micros(arrival_col)).alias("_last"))
    same_key = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key])
    left = (batch.withColumn("_at", arrival_micros(arrival_col)).join(last, same_key, "left")
            .where(F.col("_last").isNull() | (F.col("_at") - F.col("_last") > horizon)))
    in_order = Window.partitionBy(F.xxhash64(*key), *key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    kept = []
    while not kept or not left.isEmpty():
        ranked = left.select(*batch.columns, "_at", F.row_number().over(in_order).alias("_n"),
                             F.first("_at").over(in_order).alias("_first")).where(
            (F.col("_n") == 1) | (F.col("_at") - F.col("_first") > horizon)).persist()
        kept.append(ranked.where("_n = 1").select(*batch.columns))
        left = ranked.where("_n > 1")
    return reduce(DataFrame.unionByName, kept)
