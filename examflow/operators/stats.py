"""Exact rank statistics per group without collecting or sorting a whole group.

Selection by bracketing: a quantile sketch per group (map-side mergeable) gives,
for every wanted rank, a value range that contains it. One pass over the values
(a join with the small per-group targets, then an aggregation) counts the values
below each range and keeps only those inside it; the exact rank is then read from
the per-value counts of those few candidates. A group whose range check fails
(possible only if the sketch misses its error bound) is recomputed from its full
per-value histogram, so results are always exact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from examflow.functions.time import floor_div


def _value_at(rank: Column, value: str = "_value") -> Column:
    return F.min(F.when(F.col("_cum") >= rank, F.col(value)))


def histogram_rank_statistics(df: DataFrame, group: tuple[str, ...], value: str,
                    nearest_rank: dict[str, int] | None = None,
                    median: str | None = None) -> DataFrame:
    """Per group: ``_n`` (count of non-null values), nearest-rank percentiles and the
    median.

    ``nearest_rank`` maps an output name to an integer percent p: the smallest value
    with at least p% of the group's values at or below it. ``median`` names the middle
    value, the mean of the two middle values for an even count.
    """
    hist = (df.where(F.col(value).isNotNull())
            .groupBy(*group, F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_k")))
    ordered = Window.partitionBy(*group).orderBy("_value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*group)
    cum = (hist.withColumn("_cum", F.sum("_k").over(ordered))
           .withColumn("_total", F.sum("_k").over(whole)))
    n = F.col("_total")
    aggs = [F.max("_total").alias("_n")]
    for name, pct in (nearest_rank or {}).items():
        rank = floor_div(n * pct + 99, 100)
        aggs.append(_value_at(rank).cast("double").alias(name))
    if median:
        low = floor_div(n + 1, 2)
        high = floor_div(n, 2) + 1
        aggs.append(((_value_at(low).cast("double") + _value_at(high).cast("double")) / 2)
                    .alias(median))
    return cum.groupBy(*group).agg(*aggs)


SKETCH_ACCURACY = 10_000


def _join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null equal to null, keeping one copy of the keys."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys])
    out = left.join(renamed, cond, how)
    return out if how in ("left_semi", "left_anti") else out.drop(*[f"_r_{k}" for k in keys])


def _targets(nearest_rank: dict[str, int], median: str | None) -> list[tuple[str, float, object]]:
    """(name, probability, rank as a function of the count n) for each wanted rank."""
    out = [(name, pct / 100, lambda n, pct=pct: floor_div(n * pct + 99, 100))
           for name, pct in nearest_rank.items()]
    if median:
        out += [(f"{median}__lo", 0.5, lambda n: floor_div(n + 1, 2)),
                (f"{median}__hi", 0.5, lambda n: floor_div(n, 2) + 1)]
    return out


def rank_statistics(df: DataFrame, group: tuple[str, ...], value: str,
                    nearest_rank: dict[str, int] | None = None, median: str | None = None,
                    accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Per group: ``_n`` (count of non-null values), nearest-rank percentiles and the
    median, exactly, by bracketing selection (see the module docstring).

    ``nearest_rank`` maps an output name to an integer percent p: the smallest value
    with at least p% of the group's values at or below it. ``median`` names the middle
    value, the mean of the two middle values for an even count.
    """
    targets = _targets(nearest_rank or {}, median)
    margin = 3.0 / accuracy
    vals = df.where(F.col(value).isNotNull()).select(*group, F.col(value).cast("double").alias("_v"))
    probs = []
    for _, p, _ in targets:
        probs += [max(p - margin, 0.0), min(p + margin, 1.0)]
    sketch = vals.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"),
                                      F.percentile_approx("_v", probs, accuracy).alias("_q"))
    wanted = sketch.select(*group, "_n", F.explode(F.array(*[
        F.struct(F.lit(name).alias("_t"), rank(F.col("_n")).alias("_r"),
                 F.col("_q")[2 * i].alias("_lo"), F.col("_q")[2 * i + 1].alias("_hi"))
        for i, (name, _, rank) in enumerate(targets)])).alias("w")).select(*group, "_n", "w.*")
    keys = list(group)
    joined = _join_on(vals, wanted, keys)
    inside = (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
    below = joined.groupBy(*keys, "_t").agg(F.count_if(F.col("_v") < F.col("_lo")).alias("_below"))
    hist = (joined.where(inside).groupBy(*keys, "_t", "_v").agg(F.count(F.lit(1)).alias("_k")))
    ordered = Window.partitionBy(*keys, "_t").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    picked = (hist.withColumn("_cum", F.sum("_k").over(ordered))
              .transform(lambda d: _join_on(d, below, keys + ["_t"]))
              .transform(lambda d: _join_on(d, wanted.select(*keys, "_t", "_r", "_n"), keys + ["_t"]))
              .groupBy(*keys, "_t", "_n", "_r", "_below")
              .agg(F.max("_cum").alias("_inside"),
                   F.min(F.when(F.col("_below") + F.col("_cum") >= F.col("_r"), F.col("_v"))).alias("_x")))
    ok = (F.col("_below") < F.col("_r")) & (F.col("_below") + F.col("_inside") >= F.col("_r"))
    good = picked.where(ok)
    per_group = good.groupBy(*keys, "_n").agg(
        F.count(F.lit(1)).alias("_found"),
        *[F.max(F.when(F.col("_t") == name, F.col("_x"))).alias(name) for name, _, _ in targets])
    complete = per_group.where(F.col("_found") == len(targets)).drop("_found")
    if median:
        complete = complete.withColumn(median, (F.col(f"{median}__lo") + F.col(f"{median}__hi")) / 2) \
            .drop(f"{median}__lo", f"{median}__hi")
    out_cols = keys + ["_n"] + list((nearest_rank or {}).keys()) + ([median] if median else [])
    missing = _join_on(sketch.select(*keys), complete.select(*keys), keys, "left_anti")
    fallback = histogram_rank_statistics(_join_on(df, missing, keys, "left_semi"), group, value,
                                         nearest_rank, median)
    return complete.select(*out_cols).unionByName(fallback.select(*out_cols))
