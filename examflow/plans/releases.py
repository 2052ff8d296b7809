"""Dated releases of the warehouse: the events fact and its summaries, published together.

Every release is written to a folder of its own. Of the events fact, which only grows, that
folder holds what the load added; the rest stays where earlier releases put it. A load that
replaces an event writes the whole fact anew. A release counts only once its line stands in the
``releases`` table, and that line is a single small file, so readers see all tables of a
release or none. A load that fails halfway leaves the release before in place; repeating it
writes a new folder, and the latest line of a release is the one that counts.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession, Window, functions as F

from examflow.operators import views
from examflow.operators.dedup import DEDUP_KEY, dedup_landed_events
from examflow.plans.warehouse import held_copies, matching, winning_rows
from examflow.schemas import LANDED_COLUMNS
from examflow.sources.sinks import path_exists

RELEASE_KEYS = {"events_fact": DEDUP_KEY, "session_summary": ("session_id",),
                "question_summary": ("test_id", "question_id"), "test_summary": ("test_id",)}
LINE = "release date, folder string, facts array<string>, published_at timestamp"


def releases(spark: SparkSession, root: str) -> DataFrame:
    """(release, folder, facts, published_at) of each published release; ``facts`` are the
    folders that together hold its events fact."""
    if not path_exists(spark, f"{root}/releases"):
        return spark.createDataFrame([], LINE)
    latest = Window.partitionBy("release").orderBy(F.desc("published_at"))
    return (spark.read.schema(LINE).parquet(f"{root}/releases")
            .withColumn("_n", F.row_number().over(latest)).where(F.col("_n") == 1).drop("_n"))


def _find(spark: SparkSession, root: str, before: dt.date | None = None, release: dt.date | None = None) -> Row | None:
    published = releases(spark, root)
    if before:
        published = published.where(F.col("release") < F.lit(before))
    if release:
        published = published.where(F.col("release") == F.lit(release))
    return published.orderBy(F.desc("release")).first()


def _tables(spark: SparkSession, found: Row | None) -> dict[str, DataFrame]:
    if not found:
        return {}
    return {name: spark.read.parquet(*(found.facts if name == "events_fact" else [f"{found.folder}/{name}"]))
            for name in RELEASE_KEYS}


def read_release(spark: SparkSession, root: str, before: dt.date | None = None,
                 release: dt.date | None = None) -> dict[str, DataFrame]:
    """The tables of one release: the latest one, the latest ``before`` a date, or the one named.
    Empty if there is none."""
    return _tables(spark, _find(spark, root, before, release))


def _write_facts(spark: SparkSession, folder: str, before: Row | None, load: DataFrame) -> list[str]:
    """Write what a load adds to the events fact; return the folders that hold the whole fact."""
    added, whole = f"{folder}/events_fact", f"{folder}/events_fact_whole"
    if not before:
        dedup_landed_events(load).write.parquet(added)
        return [added]
    stored = spark.read.parquet(*before.facts)
    winning_rows(stored, load).write.parquet(added)
    new = spark.read.parquet(added)
    if held_copies(stored.select(*DEDUP_KEY), new.select(*DEDUP_KEY), DEDUP_KEY).isEmpty():
        return [*before.facts, added]
    matching(stored, new.select(*DEDUP_KEY), DEDUP_KEY, "left_anti").unionByName(new).write.parquet(whole)
    return [whole]


def publish_load(spark: SparkSession, root: str, release: dt.date, load: DataFrame) -> None:
    """Publish a release: the one before it plus the rows of ``load``, which may hold copies."""
    folder = f"{root}/data/{release}-{uuid.uuid4().hex[:12]}"
    facts = _write_facts(spark, folder, _find(spark, root, before=release), load.select(*LANDED_COLUMNS))
    events = spark.read.parquet(*facts)
    for name, view in (("session_summary", views.session_summary), ("question_summary", views.question_summary),
                       ("test_summary", views.test_summary)):
        view(events).write.parquet(f"{folder}/{name}")
    line = [(release, folder, facts, dt.datetime.now(dt.timezone.utc))]
    spark.createDataFrame(line, LINE).coalesce(1).write.mode("append").parquet(f"{root}/releases")


def release_changes(spark: SparkSession, root: str, release: dt.date) -> DataFrame:
    """Per table of a release: its rows, and how many keys are new or differ from the release before.
    Folders of the events fact that both releases share are only counted."""
    found, earlier = _find(spark, root, release=release), _find(spark, root, before=release)
    now, before = _tables(spark, found), _tables(spark, earlier)
    counts = []
    for name, key in RELEASE_KEYS.items():
        new, shared = now[name], 0
        old = before[name] if before else new.limit(0)
        if before and name == "events_fact":
            both = set(found.facts) & set(earlier.facts)
            new, old = (spark.read.schema(new.schema).parquet(*rest) if (rest := [f for f in facts if f not in both])
                        else new.limit(0) for facts in (found.facts, earlier.facts))
            shared = spark.read.parquet(*both).count() if both else 0
        old = old.select(F.lit(True).alias("_held"), *[F.col(c).alias(f"_{c}") for c in new.columns])
        same_key, same_row = (reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])
                              for columns in (key, new.columns))
        counts.append(new.join(old, same_key, "left").agg(
            (F.count(F.lit(1)) + F.lit(shared)).alias("row_count"), F.count_if(F.col("_held").isNull()).alias("added"),
            F.count_if(F.col("_held") & ~same_row).alias("changed"))
            .select(F.lit(release).alias("release"), F.lit(name).alias("table_name"), "row_count", "added", "changed"))
    return reduce(DataFrame.unionByName, counts)
