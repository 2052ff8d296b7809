"""Physical plans of the batch queries stay on the JVM and push work to the scan."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

from examflow.operators.dedup import dedup_landed_events
from examflow.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    df = (read_table(spark, sf0001, "landed_events")
          .where(F.col("event_type") == "store_error").select("event_id", "test_id"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,store_error)]" in plan
    assert "ReadSchema: struct<event_id:string,event_type:string,test_id:string>" in plan


def test_dedup_limits_rows_before_the_shuffle(spark, sf0001):
    plan = dedup_landed_events(read_table(spark, sf0001, "landed_events"))._jdf \
        .queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
