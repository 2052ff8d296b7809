"""Round trips of the written outputs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from examflow.plans import session_reports
from examflow.sources.sinks import write_archive
from tests.compare import rows_of


def test_archive_round_trip_and_day_rewrite(spark, sf0001, scratch_dir):
    events = session_reports.events_fact(spark, sf0001)
    path = os.path.join(scratch_dir, "archive")
    write_archive(events, path)
    day = events.where(F.col("event_time").isNotNull()).select(F.min("event_time")).first()[0]
    one_day = events.where(F.to_date("event_time") == F.lit(day.date()))
    write_archive(one_day, path)
    back = spark.read.parquet(path).drop("event_day")
    assert rows_of(back.select(*events.columns).collect()) == rows_of(events.collect())
    assert any(name.startswith("event_day=__HIVE_DEFAULT_PARTITION__") for name in os.listdir(path)) \
        == (events.where(F.col("event_time").isNull()).count() > 0)
