"""Read the warehouse and reference tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EVENT_LOG = "event_log"
LANDED_EVENTS = "landed_events"
STUDENT_CHANGES = "student_changes"
TEST_CATALOG = "test_catalog"
QUESTION_BANK = "question_bank"
TEACHER_ROSTER = "teacher_roster"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of the folder, stored as ``{base_dir}/{name}.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))
