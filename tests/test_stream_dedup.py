"""The streaming de-duplication keeps every first copy, whatever its times."""

from __future__ import annotations

import json

from examflow.schemas import EVENT_LINE, LANDED_EVENT
from examflow.streaming import jobs
from examflow.streaming.dedup import first_within_horizon
from examflow.streaming.sources import read_event_stream, read_line_stream

FIELDS = "line_id long, source_file string, line_no int, publish_ts string, value string"


def deliver(spark, feed, rows):
    """Adds made-up event lines (line_id, publish time, event id, client time) to the feed."""
    lines = [(i, "f", i, ts, json.dumps({"event_id": event, "student_id": "S1", "client_ts": client}))
             for i, ts, event, client in rows]
    df = spark.createDataFrame(lines, FIELDS).selectExpr(
        "line_id", "source_file", "line_no", "cast(publish_ts as timestamp) publish_ts", "value")
    df.select(*EVENT_LINE.names).write.mode("append").parquet(feed)


def test_late_lines_and_far_times_survive_a_restart(spark, scratch_dir):
    feed, out = f"{scratch_dir}/feed", f"{scratch_dir}/out"
    batches = [[(1, "2026-02-02 12:00:00", "a", "2026-02-02T12:00:00"), (2, "2026-02-02 12:00:01", "b", "9999-12-31T23:59:59.999999")],
               [(3, "2026-02-02 10:30:00", "c", None), (4, "2026-02-02 12:10:00", "a", "2026-02-02T12:00:00"),
                (5, "2026-02-03 12:30:00", "b", "9999-12-31T23:59:59.999999")]]
    for rows in batches:
        deliver(spark, feed, rows)
        query = jobs.start_dedup_horizon(spark, read_line_stream(spark, feed), out, trigger={"availableNow": True})
        query.awaitTermination()
    kept = jobs.read_dedup_horizon(spark, out).selectExpr("line_id", "cast(event_time as string) t").collect()
    assert {r.line_id: r.t for r in kept} == {
        1: "2026-02-02 12:00:00", 2: "9999-12-31 23:59:59.999999", 3: None, 5: "9999-12-31 23:59:59.999999"}


def test_ingest_delivers_the_first_copy_once(spark, scratch_dir):
    feed, out = f"{scratch_dir}/ingest-feed", f"{scratch_dir}/ingest-out"
    batches = [[(2, "2026-02-02 12:00:05", "a", "2026-02-02T12:00:00"), (1, "2026-02-02 12:00:00", "a", None),
                (3, "2026-02-02 12:00:01", "b", "9999-12-31T23:59:59.999999")],
               [(4, "2026-02-02 10:30:00", "c", None), (5, "2026-02-02 11:00:00", "a", None),
                (6, "2026-02-05 12:30:00", "b", None)],
               [(7, "2026-02-05 12:40:00", "c", None)]]
    for rows in batches:
        deliver(spark, feed, rows)
        for query in jobs.start_ingest(spark, read_line_stream(spark, feed), out):
            query.awaitTermination()
    got = jobs.read_ingest_warehouse(spark, out).selectExpr("event_id", "line_id", "cast(event_time as string) t").collect()
    assert sorted(map(tuple, got)) == [("a", 1, None), ("b", 3, "9999-12-31 23:59:59.999999"), ("c", 4, None)]


def test_warehouse_events_pass_once_even_if_a_micro_batch_is_written_again(spark, scratch_dir):
    feed, out = f"{scratch_dir}/events-feed", f"{scratch_dir}/events-out"
    empty = spark.createDataFrame([], LANDED_EVENT)
    for rows in ([("a", "S1", 5), ("a", "S1", 3), ("b", None, 4)], [("a", "S1", 9), ("b", None, 9), ("b", "S1", 9)]):
        made_up = spark.createDataFrame(rows, "event_id string, student_id string, s long").selectExpr(
            "event_id", "student_id", "timestamp_seconds(s) process_ts")
        empty.unionByName(made_up, allowMissingColumns=True).write.mode("append").parquet(feed)
        for query in jobs.start_event_dedup(spark, read_event_stream(spark, feed), out):
            query.awaitTermination()
        again = spark.read.schema(LANDED_EVENT).parquet(f"{out}/first_copies/batch_id=0")
        again.write.mode("append").parquet(f"{out}/first_copies/batch_id=0")
    got = spark.read.parquet(jobs.deduped_events_path(out)).selectExpr(
        "event_id", "student_id", "unix_seconds(process_ts) s").collect()
    assert sorted(map(tuple, got), key=str) == [("a", "S1", 3), ("b", "S1", 9), ("b", None, 4)]


def test_repeats_are_judged_by_the_last_kept_copy(spark):
    schema = "line_id long, k string, s long"
    held = [(1, "a", 0), (2, None, 50)]
    batch = [(3, "a", 10), (4, "a", 11), (5, "a", 20), (6, "a", 22), (7, "a", 40), (8, None, 55), (9, None, 61), (10, "b", 5), (11, "b", 5)]
    held, batch = (spark.createDataFrame(rows, schema).selectExpr("line_id", "k", "timestamp_seconds(s) at") for rows in (held, batch))
    kept = first_within_horizon(batch, held, ["k"], ["at", "line_id"], "at", 10)
    assert sorted(r.line_id for r in kept.collect()) == [4, 6, 7, 9, 10]


def test_state_lies_on_disk_and_the_session_keeps_its_settings(spark, scratch_dir):
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.createDataFrame([], LANDED_EVENT).write.parquet(f"{scratch_dir}/feed")
    for query in jobs.start_event_dedup(spark, read_event_stream(spark, f"{scratch_dir}/feed"), f"{scratch_dir}/out"):
        query.awaitTermination()
    offsets = spark.read.text(f"{scratch_dir}/out/_checkpoints/first_copies/offsets").collect()
    assert any("RocksDBStateStoreProvider" in r.value for r in offsets)
    assert spark.conf.get(provider) == before
