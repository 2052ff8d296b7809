"""Streams pass results on in files per micro-batch, not in state. The events are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from examflow.schemas import EVENT_LINE, LANDED_EVENT
from examflow.streaming import jobs
from examflow.streaming.sources import read_event_stream, read_line_stream

NINE = dt.datetime(2026, 3, 2, 9)
LINES = [(i, "f", i, NINE, value) for i, value in enumerate(['{"event_id": "e", "student_id": "S1", "client_ts": null}', "{"])]
EVENTS = [(f"e{i}", kind, "T1", "S1", "Q1", "a", None, None, None, NINE, NINE, None, None, None, None)
          for i, kind in enumerate(["session_start", "answer_submit", "store_error"])]
JOBS = {
    "start_event_dedup": (LANDED_EVENT, EVENTS, read_event_stream),
    "start_ingest": (EVENT_LINE, LINES, read_line_stream),
    "start_reject_monitor": (EVENT_LINE, LINES, read_line_stream),
    "start_store_error_counts": (LANDED_EVENT, EVENTS, read_event_stream),
    "start_late_alerts": (LANDED_EVENT, EVENTS, read_event_stream),
    "start_gap_sessions": (LANDED_EVENT, EVENTS, read_event_stream),
    "start_view_refresh": (LANDED_EVENT, EVENTS, read_event_stream),
}


@pytest.mark.parametrize("name", JOBS)
def test_no_state_grows_with_the_stream(spark, tmp_path, name):
    schema, rows, read = JOBS[name]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/feed")
    queries = getattr(jobs, name)(spark, read(spark, f"{tmp_path}/feed"), f"{tmp_path}/out")
    for query in queries if isinstance(queries, list) else [queries]:
        query.awaitTermination()
        assert query.exception() is None
    assert list(tmp_path.glob("out/_checkpoints/*/commits/0"))
    assert not list(tmp_path.glob("out/_checkpoints/*/state"))
