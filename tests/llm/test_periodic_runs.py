"""Periodic runs against a plain restatement, on small made-up texts with many repeats."""

from __future__ import annotations

import random

import pytest

from examflow.llm.periodic_runs import collapse_runs


def brute_force(words):
    """Every (start, length, period) by comparing the text with itself at each distance."""
    runs, n = [], len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            if length >= max(6, 4 * q) and not any(
                    q % d == 0 and words[start:start + q - d] == words[start + d:start + q] for d in range(1, q)):
                runs.append((start, length, q))
            i = max(i, start + 1)
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapse(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_text(rng):
    words = []
    while len(words) < rng.choice([5, 30, 200, 700]):
        passage = rng.choices("abcd" if rng.random() < 0.5 else "abcdefghijklmnopqrst", k=rng.randint(1, 60))
        words += passage * rng.choice([1, 1, 3, 4, 5, 9])
        words += passage[:rng.randint(0, len(passage))]
    return words


@pytest.mark.parametrize("first_octave", [2, 512])  # small tiles, so that runs lie in several, and large ones
def test_matches_brute_force(spark, first_octave):
    rng = random.Random(11)
    texts = [made_up_text(rng) for _ in range(150)]
    rows = [(i, " \n".join(t), 1) for i, t in enumerate(texts)]
    got = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int"), first_octave).collect()
    assert len(got) == len(rows)
    for row in got:
        want = brute_force(texts[row["doc_id"]])
        assert [tuple(r) for r in row["runs"]] == want
        assert row["text"] == collapse(texts[row["doc_id"]], want)


def test_odd_rows(spark):
    chant = "on and on we go " * 30_000
    rows = [(1, "ha ha ha ha ha ha no"), (1, "ha ha ha ha ha ha no"), (1, "ho " * 7), (None, "ha " * 6), (2, None), (3, ""),
            (4, " \t\n"), (5, "ha ha ha ha ha"), (6, chant)]
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id long, text string, start int, period int")
    got = sorted(((r["doc_id"], r["text"], [tuple(x) for x in r["runs"]]) for r in collapse_runs(docs).collect()), key=str)
    want = [(1, "ha no", [(0, 6, 1)]), (1, "ha no", [(0, 6, 1)]), (1, "ho", [(0, 7, 1)]), (None, "ha", [(0, 6, 1)]),
            (2, "", []), (3, "", []), (4, "", []), (5, "ha ha ha ha ha", []), (6, "on and on we go", [(0, 150_000, 5)])]
    assert got == sorted(want, key=str)
    assert collapse_runs(docs).columns == ["doc_id", "text", "start", "period", "runs"]
    assert collapse_runs(docs.limit(0)).count() == 0
