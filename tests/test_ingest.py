"""Parsing, validation and normalisation of event lines, and the batch job."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from examflow.functions.time import parse_client_time
from examflow.schemas import EVENT_LINE

T0 = dt.datetime(2026, 2, 2, 9, 0)


def lines_df(spark, values):
    rows = [(i + 1, "f1", i + 1, T0 + dt.timedelta(seconds=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, EVENT_LINE)


def test_client_time_forms(spark):
    cases = {
        "2026-02-02T11:16:21Z": dt.datetime(2026, 2, 2, 11, 16, 21),
        "2026-02-02 11:16:21": dt.datetime(2026, 2, 2, 11, 16, 21),
        "2026-02-02T11:16:21.123456": dt.datetime(2026, 2, 2, 11, 16, 21, 123456),
        "2026-02-02T16:46:21+05:30": dt.datetime(2026, 2, 2, 11, 16, 21),
        "2026-2-3": dt.datetime(2026, 2, 3),
        "2026-02-02T11:16": dt.datetime(2026, 2, 2, 11, 16),
        "2026-02-02T11:16+01:00": dt.datetime(2026, 2, 2, 10, 16),
        "2026-02-30T00:00:00": None, "2026-02-02T24:00:00": None, "2026-02-02T10:00:60": None,
        "20260202T111621": None, "yesterday": None, "": None, "2026-02-02T11:16:21.1234567": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.ts for r in df.select("t", parse_client_time(F.col("t")).alias("ts")).collect()}
    assert got == cases


def test_single_digit_clock_is_not_taken_for_an_offset(spark):
    df = spark.createDataFrame([("2026-1-1T1:1",), ("2026-01-01T10:00:00+05:30",), ("2026-01-01T10:00-01:00",)], "t string")
    got = [r[0] for r in df.select(F.date_format(parse_client_time(F.col("t")), "yyyy-MM-dd HH:mm")).collect()]
    assert got == ["2026-01-01 01:01", "2026-01-01 04:30", "2026-01-01 11:00"]
