"""Near duplicates: an exact Jaccard join of word-shingle sets with adaptive multi-match prefixes.

Two sets that overlap in o tokens share at least m tokens among their first size - o + m ones,
in any common order of the tokens and for any m. The join uses this three times:

1. Equal sets become one class. Of each class, a prefix in hash order goes out; a class stays
   only if enough tokens of its prefix occur in other prefixes.
2. The remaining classes count all their tokens. A class that doesn't repeat at least o tokens
   elsewhere has no partner; the others order their tokens from rare to frequent, and classes
   that share a token of their shortest prefix form clusters.
3. Inside a cluster, each class lengthens its prefix by the cost its candidates would have,
   and needs as many more shared tokens before its overlap with them is counted.

Only tokens, clusters and labels are shuffled, never pairs: a cluster reports the components it
finds, and large clusters are compared block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from examflow.llm.shingles import mixed, shingle_sets
from examflow.llm.text import documents, stored

#: Overlap over union, in percent, from which two documents are linked.
SIMILARITY = 75
#: Tokens that one comparison task holds; larger clusters are split into blocks.
BLOCK_TOKENS = 2_000_000
#: Characters whose shingles are hashed at once.
CHUNK_CHARS = 2_000_000
#: Most ids that are sent to every executor; more are joined by a shuffle.
MAX_BROADCAST_IDS = 1_000_000
#: Rows without a doc_id get ids from here on, by their text: above all others, so never a group's label.
NO_IDS = 2 ** 63 - 2 ** 40


def least_overlap(size: int) -> int:
    """Tokens that a set of this size shares with any partner, at least."""
    return -(-SIMILARITY * size // 100)


def first_matches(size: int) -> int:
    """Shared tokens asked of hash-order prefixes: one for every 20 tokens."""
    return -(-size // 20)


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(batch):
        done = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + CHUNK_CHARS, "right")))
        part = batch.slice(start, stop - start)
        yield part, shingle_sets(pc.fill_null(part["text"].cast(pa.large_string()), ""))
        start += len(part)


def _set_ids(tokens: np.ndarray) -> tuple[int, int]:
    """128 bits that name a set."""
    values = tokens.view(np.uint64)
    return (int(values.sum(dtype=np.uint64).view(np.int64)),
            int(mixed(values ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64)))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays) if arrays else np.zeros(0, np.int64)))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, sets in _chunks(batch):
            ids = np.array([_set_ids(s) for s in sets], np.int64).reshape(-1, 2)
            prefixes = [s[:len(s) - least_overlap(len(s)) + first_matches(len(s))] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(ids[:, 0]),
                 pa.array(ids[:, 1]), _lists(prefixes)], ["id", "n", "s1", "s2", "prefix"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, sets in _chunks(batch):
            wanted = part["s1"].to_numpy(zero_copy_only=False)
            same = np.array([_set_ids(s)[0] == w for s, w in zip(sets, wanted)], bool)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["s1"], _lists([s if ok else s[:0] for s, ok in zip(sets, same)])],
                ["id", "s1", "tokens"])


def with_frequency(tokens: DataFrame) -> DataFrame:
    """The (id, s1, token) rows whose token two different sets hold, with its count as ``df``."""
    placed = tokens.repartition("token")
    counts = (placed.groupBy("token")
              .agg(F.count(F.lit(1)).alias("df"), F.min("id").alias("i"), F.max("id").alias("j"),
                   F.min("s1").alias("s"), F.max("s1").alias("t"))
              .filter("i <> j or s <> t").select("token", "df"))
    return placed.join(counts, "token")


def connected(members: DataFrame, name: str) -> DataFrame:
    """(item, label) from (group, item): items of one group share a label, the smallest item
    that groups lead to. The smallest label spreads until no item changes."""
    state = stored(members.withColumn("label", F.col("item")), name)
    while True:
        low = state.groupBy("group").agg(F.min("label").alias("low"))
        best = state.join(low, "group").groupBy("item").agg(F.min("low").alias("best"))
        state = stored(state.join(best, "item").select(
            "group", "item", F.col("best").alias("label"), (F.col("best") < F.col("label")).alias("moved")), name)
        if state.filter("moved").isEmpty():
            return state.select("item", "label").distinct()
        state = state.drop("moved")


def match_block(ids: np.ndarray, sizes: np.ndarray, tokens: list[np.ndarray]) -> np.ndarray:
    """The smallest linked id of each set, over chains of links inside the block.

    ``tokens`` are a set's repeated tokens from rare to frequent; its other tokens occur
    nowhere else and come before them.
    """
    count = len(ids)
    owner = np.repeat(np.arange(count), list(map(len, tokens)))
    _, flat = np.unique(np.concatenate(tokens), return_inverse=True)
    rank = np.arange(len(flat)) - np.repeat(np.cumsum([0, *map(len, tokens)])[:-1], list(map(len, tokens)))
    df = np.bincount(flat)
    need = np.array([least_overlap(int(n)) for n in sizes])
    shortest = np.array(list(map(len, tokens))) - need + 1
    in_shortest = rank < shortest[owner]
    cost = np.bincount(owner[in_shortest], df[flat[in_shortest]], count) / np.maximum(shortest, 1)
    matches = np.minimum(1 + np.log2(np.maximum(cost, 1)).astype(np.int64), need)
    prefix = rank < (shortest + matches - 1)[owner]

    def postings(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(flat[chosen], kind="stable")
        return owner[chosen][order], np.searchsorted(flat[chosen][order], np.arange(len(df) + 1))

    short, whole = postings(prefix), postings(np.ones(len(flat), bool))
    begins = np.searchsorted(owner, np.arange(count + 1))

    def shared(index: tuple[np.ndarray, np.ndarray], words: np.ndarray) -> np.ndarray:
        low, length = index[1][words], index[1][words + 1] - index[1][words]
        at = np.arange(int(length.sum())) + np.repeat(low - (np.cumsum(length) - length), length)
        return np.bincount(index[0][at], minlength=count)

    labels = ids.copy()
    for i in range(count):
        own = flat[begins[i]:begins[i + 1]]
        candidate = shared(short, own[prefix[begins[i]:begins[i + 1]]]) >= np.minimum(matches, matches[i])
        candidate &= labels != labels[i]
        if not candidate.any():
            continue
        common = shared(whole, own)
        linked = candidate & (100 * common >= SIMILARITY * (sizes + sizes[i] - common))
        if linked.any():
            merged = np.unique(np.append(labels[linked], labels[i]))
            labels[np.isin(labels, merged)] = merged[0]
    return labels


def _match(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values(["id", "s1"])
    ids = block["id"].to_numpy()
    labels = match_block(ids, block["n"].to_numpy(), list(block["tokens"]))
    return pd.DataFrame({"group": labels, "item": ids})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id): the near-duplicate group of every document.

    Two documents are linked when their shingle sets overlap in 75% of their union;
    ``component_id`` is the smallest doc_id that links lead to, the document's own included.
    A null text counts as empty; documents without words are linked with nothing. Rows that
    share a doc_id are one document, so their links join. Each text without a doc_id is a document
    of its own, whose ``component_id`` is null where no row of the group has a doc_id; ids from
    2^63 - 2^40 on are kept for them. Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    stand_in = F.lit(NO_IDS) + F.pmod(F.xxhash64("text"), F.lit(2 ** 40))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), stand_in).alias("doc_id"), "text")
    sketches = stored(rows.mapInArrow(_sketches, "id long, n long, s1 long, s2 long, prefix array<long>"), "near-sketches")
    classes = stored(sketches.filter("n > 0").groupBy("s1", "s2", "n").agg(
        F.min("id").alias("id"), F.first("prefix").alias("prefix")), "near-classes")

    repeated = (with_frequency(classes.select("id", "s1", F.explode("prefix").alias("token")))
                .groupBy("id", "s1").agg(F.count(F.lit(1)).alias("repeated")))
    overlap = F.expr(f"(n * {SIMILARITY} + 99) div 100")
    remaining = stored(classes.select("id", "s1", "n").join(repeated, ["id", "s1"])
                       .filter(F.col("repeated") >= F.expr(f"((n * {SIMILARITY} + 99) div 100 + 19) div 20"))
                       .select("id", "s1", "n"), "near-remaining")
    chosen = remaining.select(F.col("id").alias("doc_id"), "s1")
    if remaining.count() <= MAX_BROADCAST_IDS:
        chosen = F.broadcast(chosen)
    sets = rows.join(chosen, "doc_id").select("doc_id", "s1", "text").mapInArrow(
        _full_sets, "id long, s1 long, tokens array<long>").filter("size(tokens) > 0")
    tokens = with_frequency(sets.select("id", "s1", F.explode("tokens").alias("token")))
    ordered = (tokens.groupBy("id", "s1").agg(F.array_sort(F.collect_set(F.struct("df", "token"))).alias("t"))
               .join(remaining, ["id", "s1"])
               .filter(F.size("t") >= overlap)
               .select("id", "s1", "n", F.col("t.token").alias("tokens")))
    ordered = stored(ordered, "near-ordered")

    shortest = F.slice("tokens", 1, F.size("tokens") - overlap.cast("int") + 1)
    clusters = connected(ordered.select(F.explode(shortest).alias("group"), F.col("id").alias("item")), "near-clusters")
    placed = ordered.join(clusters.withColumnRenamed("item", "id"), "id")
    weights = stored(placed.groupBy("label").agg(F.sum(F.size("tokens")).alias("weight")), "near-weights")
    tasks = (weights.agg(F.sum("weight")).first()[0] or 0) // BLOCK_TOKENS + 1
    blocks = F.expr(f"cast(weight div {BLOCK_TOKENS // 2} as int)")
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    key = F.when(F.col("blocks") <= 2, F.struct(F.pmod(F.xxhash64("label"), F.lit(tasks)).alias("a"), F.lit(-1).cast("long").alias("b"), F.lit(-1).cast("long").alias("c")))
    other = F.col("other").cast("long")
    key = key.otherwise(F.struct(F.col("label").alias("a"), F.least(own, other).alias("b"), F.greatest(own, other).alias("c")))
    spread = (placed.join(weights, "label").withColumn("blocks", blocks)
              .withColumn("other", F.explode(F.expr("if(blocks <= 2, array(0), sequence(0, blocks - 1))")))
              .withColumn("key", key))
    links = spread.select("key", "id", "s1", "n", "tokens").groupBy("key").applyInPandas(_match, "group long, item long")
    labels = connected(links, "near-links")

    reps = classes.select("s1", "s2", "n", F.col("id").alias("item")).join(labels, "item", "left").select(
        "s1", "s2", "n", F.coalesce("label", "item").alias("component"))
    component = F.coalesce("component", "id")
    return (sketches.select("id", "n", "s1", "s2").join(reps, ["s1", "s2", "n"], "left")
            .select(F.when(F.col("id") < NO_IDS, F.col("id")).alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.when(component < NO_IDS, component).alias("component_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest doc_id.
    Documents without words and rows with a null doc_id all stay."""
    gone = near_duplicates(docs).filter("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(documents(spark, data_dir))
