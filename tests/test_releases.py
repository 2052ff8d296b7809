"""Warehouse loads that readers see whole or not at all. The events are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from examflow.operators import views
from examflow.operators.dedup import dedup_landed_events
from examflow.plans import releases
from examflow.schemas import LANDED_EVENT
from examflow.sources.sinks import load_warehouse
from tests.compare import rows_of

WEEKS = [dt.date(2026, 3, 2), dt.date(2026, 3, 9), dt.date(2026, 3, 16)]


def event(i, week, student="S1", question="Q1", right=True, attempt=1):
    at = dt.datetime.combine(WEEKS[week], dt.time(9))
    return (f"e{i}", "answer_submit", "T1", student, question, f"s{student}", "A", right, attempt, at, at, None, None, None, None)


LOADS = [[event(1, 0), event(2, 0, None)],
         [event(1, 1, attempt=2), event(3, 1, "S2", right=False)],  # a later copy of e1 changes nothing
         [event(4, 2, "S2", "Q2"), event(2, 2, None)]]


def dying(df):
    """Rows whose last one can't be written."""
    return df.selectExpr(*[c if c != "answer" else "if(event_id = 'e3', raise_error('lost'), answer) as answer" for c in df.columns])


def test_releases_are_whole_and_repeatable(spark, scratch_dir):
    frames = [spark.createDataFrame(load, LANDED_EVENT) for load in LOADS]
    releases.publish_load(spark, scratch_dir, WEEKS[0], frames[0])
    first = rows_of(releases.read_release(spark, scratch_dir)["events_fact"].collect())
    with pytest.raises(Exception, match="lost"):
        releases.publish_load(spark, scratch_dir, WEEKS[1], dying(frames[1]))
    assert rows_of(releases.read_release(spark, scratch_dir)["events_fact"].collect()) == first
    for week in (1, 2, 2):
        releases.publish_load(spark, scratch_dir, WEEKS[week], frames[week])
    assert releases.releases(spark, scratch_dir).count() == 3
    received = dedup_landed_events(frames[0].union(frames[1]).union(frames[2]))
    latest = releases.read_release(spark, scratch_dir)
    assert rows_of(latest["events_fact"].collect()) == rows_of(received.collect())
    assert rows_of(latest["test_summary"].collect()) == rows_of(views.test_summary(received).collect())
    assert rows_of(releases.read_release(spark, scratch_dir, release=WEEKS[0])["events_fact"].collect()) == first
    got = [{tuple(r)[1:] for r in releases.release_changes(spark, scratch_dir, week).collect()} for week in WEEKS]
    assert got == [{("events_fact", 2, 2, 0), ("session_summary", 2, 2, 0), ("question_summary", 1, 1, 0), ("test_summary", 1, 1, 0)},
                   {("events_fact", 3, 1, 0), ("session_summary", 3, 1, 0), ("question_summary", 1, 0, 1), ("test_summary", 1, 0, 1)},
                   {("events_fact", 4, 1, 0), ("session_summary", 3, 0, 1), ("question_summary", 2, 1, 0), ("test_summary", 1, 0, 1)}]


def test_release_stores_only_new_events_unless_one_is_replaced(spark, scratch_dir):
    earlier = event(3, 0, "S2", attempt=7)  # loaded last, but it came first: it replaces the stored copy
    loads = [LOADS[0], LOADS[1], [earlier]]
    for week, load in zip(WEEKS, loads):
        releases.publish_load(spark, scratch_dir, week, spark.createDataFrame(load, LANDED_EVENT))
    lines = {r.release: r for r in releases.releases(spark, scratch_dir).collect()}
    assert [spark.read.parquet(f"{lines[w].folder}/events_fact").count() for w in WEEKS] == [2, 1, 1]
    received = dedup_landed_events(spark.createDataFrame(sum(loads, []), LANDED_EVENT))
    assert rows_of(releases.read_release(spark, scratch_dir)["events_fact"].collect()) == rows_of(received.collect())
    facts = [[tuple(r)[2:] for r in releases.release_changes(spark, scratch_dir, w).collect() if r.table_name == "events_fact"]
             for w in WEEKS]
    assert facts == [[(2, 2, 0)], [(3, 1, 0)], [(3, 0, 1)]]


def test_warehouse_load_replaces_and_survives_a_failure(spark, scratch_dir):
    frame = spark.createDataFrame(LOADS[1], LANDED_EVENT)
    for _ in range(2):
        load_warehouse(frame, "loaded_events", scratch_dir)
        assert spark.table("loaded_events").count() == 2
    with pytest.raises(Exception, match="lost"):
        load_warehouse(dying(frame), "loaded_events", scratch_dir)
    assert rows_of(spark.table("loaded_events").collect()) == rows_of(frame.collect())
