"""Ranked search against a plain restatement, on small made-up rows."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from examflow.llm import ranked_search
from examflow.llm.ranked_search import sharing_plan

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = [(i, " ".join(f"w{(i * j) % 23}" for j in range(i % 17 + 1)), "x") for i in range(300)] + [
    (900, None, "x"), (901, "", "x"), (902, " ;;\n", None), (903, "É É w1-W2_w3 中文 w1", "x"), (None, "w1 w2 w3", "x"),
    (5, "w1 w2 w3", "x"), (5, "w1 w2 w3", "x"), (904, "w4 " * 50_000, "x")]
ITEMS = [(1, "w1 w2, w3! w4"), (2, "W1 w2 w3 w5 É"), (3, "w1 w2 w3 w4 w5"), (4, None), (5, ";"), (6, "unknown"),
         (7, "w7"), (7, "w8 w7"), (None, "中文")]


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, top):
    bags = [(i, Counter(terms(t))) for i, t, *_ in docs]
    n_docs, length = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    queries = {}
    for item, text in items:
        queries.setdefault(item, set()).update(terms(text))
    out = set()
    for item, wanted in queries.items():
        scored = []
        for i, bag in bags:
            if bag:
                m = 50 + 50 * bag.total() * n_docs // length
                score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                            * (10 ** 9 * bag[t] // (1000 * bag[t] + 20 * m)) for t in wanted if bag[t])
                scored.append((-score, i is not None, i or 0, i))
        out |= {(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(s for s in scored if s[0] < 0)[:top], 1)}
    return out


@pytest.mark.parametrize("top, block", [(50, 1000), (7, 2)])
def test_matches_brute_force(spark, monkeypatch, top, block):
    monkeypatch.setattr(ranked_search, "BLOCK_QUERIES", block)
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, score string")
    items = spark.createDataFrame([(*r, 3) for r in ITEMS], "item_id int, text string, rank int")
    rows = ranked_search.ranked_search(docs, items, top).collect()
    assert len(rows) == len(set(rows)) and {tuple(r) for r in rows} == brute_force(DOCS, ITEMS, top)


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, score string")
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    assert ranked_search.ranked_search(docs.limit(0), items).count() == 0
    assert ranked_search.ranked_search(docs, items.limit(0)).count() == 0


def test_shared_term_sets_are_added_once():
    rng = np.random.default_rng(3)
    queries = [set(rng.choice(40, 12, replace=False).tolist()) | {40, 41, 42, 43} for _ in range(30)]
    plan = sharing_plan(queries, 44)
    parts = rng.integers(0, 10 ** 9, (44, 5))
    assert (plan.totals(parts) == [parts[sorted(q)].sum(axis=0) for q in queries]).all()
    additions = plan.n_nodes - plan.n_terms + len(plan.nodes) - len(queries)
    assert additions < 0.8 * sum(len(q) - 1 for q in queries)
