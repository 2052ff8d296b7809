"""Session facts and expiry gaps against a direct, row-by-row computation."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from examflow.operators.dedup import dedup_landed_events
from examflow.plans.session_reports import sessions_by_hour

BASE = dt.datetime(2026, 2, 2, 8, 0)
TTL = dt.timedelta(minutes=30)


def random_events(seed: int, n: int = 400):
    """Made-up events: a few sessions, a large null-session group, ties and gaps of
    exactly the TTL."""
    rnd = random.Random(seed)
    types = ["session_start", "page_view", "answer_submit", "answer_resubmit", "question_submit",
             "store_error", "session_end", "Page_View", None]
    rows = []
    for i in range(n):
        session = rnd.choice(["A", "B", "C", "", None, None, None])
        offset = rnd.choice([0, 30, 30, 60, 90, 1800, 1801, 3600, 7200]) * rnd.randint(0, 4)
        t = BASE + dt.timedelta(seconds=offset, microseconds=rnd.choice([0, 0, 500000]))
        rows.append((f"e{rnd.randint(0, n)}", rnd.choice(types), rnd.choice(["T1", "T2", None]),
                     rnd.choice(["S1", "S2", None]), rnd.choice(["Q1", "Q2", "", None]), session,
                     None, rnd.choice([True, False, None]), rnd.choice([1, 2, None]),
                     None if rnd.random() < 0.05 else t, BASE + dt.timedelta(days=3, seconds=i),
                     None, None, None, None))
    return rows


def brute_facts(rows, key_of):
    groups = {}
    for r in rows:
        if r[9] is not None:
            groups.setdefault(key_of(r), []).append(r)
    out = {}
    for k, evs in groups.items():
        evs.sort(key=lambda r: (r[9], r[0], r[3] is None, r[3] or "", r[2] is None, r[2] or ""))
        times = [r[9] for r in evs]
        gaps = [b - a for a, b in zip(times, times[1:])]
        out[k] = (evs[0][2], evs[0][3], times[0], times[-1],
                  int((times[-1] - times[0]).total_seconds()),
                  len({r[4] for r in evs if r[4]}),
                  sum(1 for r in evs if r[1] in ("answer_submit", "question_submit")),
                  int(any(g > TTL for g in gaps)), times[0].date())
    return out


def as_dict(df, key):
    return {r[key]: tuple(r)[1:] for r in df.collect()}


def test_sessions_by_hour_of_day_or_calendar_hour(spark):
    ends = spark.sql("""SELECT timestamp(t) AS t FROM VALUES ('2026-02-02 08:00:00'), ('2026-02-02 08:59:59'),
                        ('2026-02-03 08:30:00'), ('1969-12-31 23:30:00'), (null) AS ends(t)""")
    assert sorted(map(tuple, sessions_by_hour(ends, "t").collect())) == [(8, 3), (23, 1)]
    by_date = sessions_by_hour(ends, "t", calendar=True).selectExpr("cast(hour_start as string)", "sessions")
    assert sorted(map(tuple, by_date.collect())) == [
        ("1969-12-31 23:00:00", 1), ("2026-02-02 08:00:00", 2), ("2026-02-03 08:00:00", 1)]
