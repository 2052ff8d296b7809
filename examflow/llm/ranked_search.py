"""Ranked lexical search of many queries at once, with shared work done once.

Queries share terms, often several together. Term sets that two or more queries hold are
mined ahead, pair by pair, into a graph: its first nodes are the terms, every further node adds
two earlier ones, and a query adds the few nodes that are left of it. Each document's score
parts are then added up once per node, not once per query. Parts are whole numbers, so the
order of adding does not change a score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from examflow.llm.text import NO_ID, documents, stored

TOP = 50
#: Queries that are searched in one pass over the documents.
BLOCK_QUERIES = 1000
#: Score parts held at a time, as a number of (node, document) cells.
CELLS = 4_000_000
#: Groups in which the best documents of all tasks are ranked first.
SPREAD = 64
#: Terms are runs of ASCII letters, digits and characters beyond ASCII; only A-Z are lower-cased.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

MATCHES = "doc_id long, n_terms long, terms array<int>, counts array<int>"


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


@dataclass
class SharingPlan:
    """Nodes are numbered: first the terms, then the pairs in the order in which they are added."""

    n_terms: int
    rounds: list[np.ndarray]
    nodes: np.ndarray
    starts: np.ndarray

    @property
    def n_nodes(self) -> int:
        return self.n_terms + sum(map(len, self.rounds))

    def totals(self, parts: np.ndarray) -> np.ndarray:
        """Per query and document, the sum over the query's terms of ``parts`` (term, document)."""
        sums = np.empty((self.n_nodes, parts.shape[1]), np.int64)
        sums[:self.n_terms], done = parts, self.n_terms
        for pairs in self.rounds:
            np.add(sums[pairs[:, 0]], sums[pairs[:, 1]], out=sums[done:done + len(pairs)])
            done += len(pairs)
        return np.add.reduceat(sums[self.nodes], self.starts, axis=0)


def sharing_plan(queries: list[set[int]], n_terms: int) -> SharingPlan:
    """Mines node pairs that at least two queries hold until none is left.

    A query's nodes are sorted by how many queries hold them, so shared ones stand side by
    side; only neighbours are paired, which keeps the work linear in the queries' length.
    """
    rounds, done, skip = [], n_terms, 0
    while skip < 2:
        held = Counter(chain.from_iterable(queries))
        ordered = [sorted(query, key=lambda node: (-held[node], node)) for query in queries]
        paired = [list(zip(nodes[skip::2], nodes[skip + 1::2])) for nodes in ordered]
        shared = [pair for pair, n in Counter(chain.from_iterable(paired)).items() if n > 1]
        if not shared:
            skip += 1
            continue
        number = {pair: done + i for i, pair in enumerate(shared)}
        queries = [query.difference(*(p for p in pairs if p in number)) | {number[p] for p in pairs if p in number}
                   for query, pairs in zip(queries, paired)]
        rounds.append(np.array(shared))
        done, skip = done + len(shared), 0
    sizes = np.array([len(query) for query in queries])
    return SharingPlan(n_terms, rounds, np.array(list(chain.from_iterable(map(sorted, queries)))),
                       np.cumsum(sizes) - sizes)


def matched_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document with any term: how many it has, and how often each of the numbered ones."""
    known = docs.sparkSession.sparkContext.broadcast(numbers)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                terms = terms_of(text.as_py())
                if terms:
                    found = Counter(map(number, terms))
                    found.pop(None, None)
                    rows.append((NO_ID if doc_id is None else doc_id, len(terms), list(found), list(found.values())))
            types = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())]
            columns = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(match, MATCHES)


@dataclass
class Scorer:
    """Scores documents for all queries of a plan and keeps each query's best."""

    plan: SharingPlan
    weights: np.ndarray
    n_docs: int
    all_terms: int
    top: int

    def scores(self, sizes: np.ndarray, docs: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        length = 50 + 50 * sizes * self.n_docs // self.all_terms
        parts = np.zeros((self.plan.n_terms, len(sizes)), np.int64)
        parts[terms, docs] = self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * length[docs]))
        return self.plan.totals(parts)

    def best(self, batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
        """The highest scores of each query over all batches, and their documents."""
        scores = np.zeros((len(self.plan.starts), 0), np.int64)
        ids = scores
        step = max(1, CELLS // self.plan.n_nodes)
        for batch in batches:
            for start in range(0, len(batch), step):
                part = batch.slice(start, step)
                docs = np.repeat(np.arange(len(part)), pc.list_value_length(part["terms"]).to_numpy())
                terms, counts = (part[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                found = self.scores(part["n_terms"].to_numpy(), docs, terms, counts)
                scores = np.hstack([scores, found])
                ids = np.hstack([ids, np.broadcast_to(part["doc_id"].to_numpy(), found.shape)])
                order = np.lexsort((ids, -scores), axis=-1)[:, :self.top]
                scores, ids = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)
        return scores, ids


def _search_block(docs: DataFrame, queries: list[set[bytes]], top: int) -> DataFrame:
    """(query, doc_id, score): the best documents of each task for the numbered queries."""
    spark = docs.sparkSession
    numbers = {term: i for i, term in enumerate(sorted(set().union(*queries)))}
    matches = stored(matched_terms(docs, numbers), "search-terms")
    n_docs, all_terms = matches.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holders = np.zeros(len(numbers), np.int64)
    for term, n in matches.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n  # one row per term of these queries
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()]
    plan = sharing_plan([{numbers[term] for term in query} for query in queries], len(numbers))
    shared = spark.sparkContext.broadcast(Scorer(plan, np.array(weights, np.int64), n_docs, all_terms, top))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, ids = shared.value.best(batches)
        query, place = np.nonzero(scores > 0)
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids[query, place]), pa.array(scores[query, place])],
                                         ["query", "doc_id", "score"])

    return matches.mapInArrow(search, "query long, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): for each item, the ``top`` documents that match its text best.

    Only documents with a score above 0 are ranked; equal scores go by ascending doc_id, null
    first. A null text has no terms, and an item without terms has no rows. Repeated rows of
    ``docs`` are documents of their own; texts of ``items`` under one item_id are one query.
    An empty table on either side gives an empty result. Other columns are not read.
    """
    spark = docs.sparkSession
    item_type = items.schema["item_id"].dataType.simpleString()
    rows = items.select("item_id", "text").orderBy("item_id").toLocalIterator()
    queries = ((item, set().union(*(terms_of(row["text"]) for row in texts)))
               for item, texts in groupby(rows, key=lambda row: row["item_id"]))
    found = spark.createDataFrame([], f"item_id {item_type}, doc_id long, score long")
    for block in batched(((item, terms) for item, terms in queries if terms), BLOCK_QUERIES):
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], f"query long, item_id {item_type}")
        best = _search_block(docs, [terms for _, terms in block], top)
        found = found.unionByName(best.join(names, "query").drop("query"))
    order = [F.desc("score"), F.asc("doc_id")]
    group = F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD))
    return (found.withColumn("_place", F.row_number().over(Window.partitionBy("item_id", group).orderBy(*order)))
            .filter(F.col("_place") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
            .filter(F.col("rank") <= top)
            .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that lie closest to each benchmark item, to find leaked test questions."""
    return ranked_search(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
