"""Live counts of late submissions while starts arrive late. The events are made up for the test."""

from __future__ import annotations

import datetime as dt

from examflow.schemas import LANDED_EVENT
from examflow.streaming import jobs
from examflow.streaming.sources import read_event_stream, read_line_stream
from examflow.schemas import EVENT_LINE

NINE = dt.datetime(2026, 3, 2, 9)


def event(i, kind, minute, session="a", start=None, flag=None, test="T1"):
    at = NINE + dt.timedelta(minutes=minute)
    start = None if start is None else NINE + dt.timedelta(minutes=start)
    return (f"e{i}", kind, test, "S1", None, session, None, None, None, at, at, start, flag, None, None)


def test_late_start_corrects_shown_counts(spark, scratch_dir):
    def arrive(*rows):
        spark.createDataFrame(rows, LANDED_EVENT).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/feed")
        for query in jobs.start_late_alerts(spark, read_event_stream(spark, f"{scratch_dir}/feed"), f"{scratch_dir}/out"):
            query.awaitTermination()
        return {tuple(r) for r in jobs.read_late_alerts(spark, f"{scratch_dir}/out").collect()}

    assert arrive(event(1, "page_view", 0)) == set()
    # By the payload, the first is late and the second is not; the third has no session.
    shown = arrive(event(2, "answer_submit", 40, flag=True), event(3, "test_submit", 65, start=50),
                   event(4, "answer_submit", 50, session=None, start=0, test=None), event(5, "answer_submit", 50, session=""))
    assert shown == {("T1", NINE, 1, 0), (None, NINE, 1, 0)}
    # The stored start decides otherwise: the first was in time, the second late.
    assert arrive(event(6, "session_start", 20)) == {("T1", NINE + dt.timedelta(hours=1), 1, 1), (None, NINE, 1, 0)}
    # An even earlier start makes both late.
    assert arrive(event(7, "session_start", 5)) == {
        ("T1", NINE, 1, 1), ("T1", NINE + dt.timedelta(hours=1), 1, 1), (None, NINE, 1, 0)}
    assert arrive(event(8, "session_end", 70)) == {
        ("T1", NINE, 1, 1), ("T1", NINE + dt.timedelta(hours=1), 1, 1), (None, NINE, 1, 0)}


def test_monitors_are_readable_while_all_is_well(spark, scratch_dir):
    spark.createDataFrame([event(1, "page_view", 0)], LANDED_EVENT).write.parquet(f"{scratch_dir}/events")
    jobs.start_store_error_counts(spark, read_event_stream(spark, f"{scratch_dir}/events"), f"{scratch_dir}/out").awaitTermination()
    assert jobs.read_store_error_counts(spark, f"{scratch_dir}/out").columns == ["test_id", "window_start", "window_end", "store_errors"]
    good = [(1, "f", 1, NINE, '{"event_id": "e", "client_ts": null}')]
    spark.createDataFrame(good, EVENT_LINE).write.parquet(f"{scratch_dir}/lines")
    jobs.start_reject_monitor(spark, read_line_stream(spark, f"{scratch_dir}/lines"), f"{scratch_dir}/out").awaitTermination()
    assert jobs.read_reject_monitor(spark, f"{scratch_dir}/out").count() == 0
