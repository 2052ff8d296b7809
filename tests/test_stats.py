"""Exact rank statistics against a direct computation on made-up values."""

from __future__ import annotations

import math
import random

import pytest

from examflow.operators.stats import histogram_rank_statistics, rank_statistics


def direct(values, pct):
    v = sorted(values)
    return float(v[math.ceil(len(v) * pct / 100) - 1])


def direct_median(values):
    v = sorted(values)
    n = len(v)
    return (v[(n + 1) // 2 - 1] + v[n // 2]) / 2


@pytest.mark.parametrize("fn", [rank_statistics, histogram_rank_statistics])
def test_ranks_match_direct_computation(spark, fn):
    rnd = random.Random(11)
    rows = []
    groups = {"big": 30_000, "ties": 5_000, "one": 1, "two": 2, None: 40, "odd": 7}
    for g, n in groups.items():
        for _ in range(n):
            if g == "ties":
                rows.append((g, float(rnd.choice([0, 0, 0, 1, 2]))))
            else:
                rows.append((g, rnd.random() * 1000))
    rows.append(("big", None))
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: r for r in fn(df, ("g",), "x", nearest_rank={"p50": 50, "p95": 95, "p1": 1},
                              median="med").collect()}
    assert set(got) == set(groups)
    for g in groups:
        vals = [x for k, x in rows if k == g and x is not None]
        r = got[g]
        assert r._n == len(vals)
        assert r.p50 == direct(vals, 50) and r.p95 == direct(vals, 95) and r.p1 == direct(vals, 1)
        assert r.med == pytest.approx(direct_median(vals))
