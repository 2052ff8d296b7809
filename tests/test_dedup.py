"""Laws of the de-duplication of warehouse events."""

from __future__ import annotations

import datetime as dt

from examflow.operators.dedup import dedup_landed_events
from examflow.schemas import LANDED_EVENT
from tests.compare import rows_of

T = dt.datetime(2026, 3, 1, 9, 0)
L1, L2 = dt.datetime(2026, 3, 1, 10), dt.datetime(2026, 3, 2, 10)


def row(eid, student, attempt, loaded, answer="A"):
    return (eid, "answer_submit", "T1", student, "Q1", "s1", answer, True, attempt, T, loaded,
            None, None, None, None)


def test_earliest_load_then_full_row_order(spark):
    rows = [row("e1", "S1", 2, L1), row("e1", "S1", 1, L2),     # earliest load wins
            row("e2", "S1", None, L1), row("e2", "S1", 3, L1),  # tie: nulls last
            row("e3", None, 1, L1), row("e3", None, 1, L1, "B"),  # null students are one key
            row("e3", "S2", 1, L2)]                               # another student: another event
    got = {(r.event_id, r.student_id): (r.attempt_no, r.answer, r.process_ts)
           for r in dedup_landed_events(spark.createDataFrame(rows, LANDED_EVENT)).collect()}
    assert got == {("e1", "S1"): (2, "A", L1), ("e2", "S1"): (3, "A", L1),
                   ("e3", None): (1, "A", L1), ("e3", "S2"): (1, "A", L2)}


def test_idempotent_and_order_free(spark):
    rows = [row(f"e{i % 5}", f"S{i % 2}", i % 3, L1 if i % 4 else L2, "ABCD"[i % 4]) for i in range(40)]
    df = spark.createDataFrame(rows, LANDED_EVENT)
    once = dedup_landed_events(df)
    assert rows_of(dedup_landed_events(once).collect()) == rows_of(once.collect())
    shuffled = spark.createDataFrame(list(reversed(rows)), LANDED_EVENT).repartition(5)
    assert rows_of(dedup_landed_events(shuffled).collect()) == rows_of(once.collect())
