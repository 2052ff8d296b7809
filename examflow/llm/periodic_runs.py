"""Periodic runs: stretches of a text in which a passage repeats at least four times in a row.

Periods are searched by octave: those from P to 2P - 1 words together. Each document is exploded
into overlapping tiles whose size grows with the octave, so a long document becomes many rows.
Every tile is solved by itself: at boundaries 2P words apart, a Z-function tells for each period
how far the text goes on matching itself one period later, to the right and to the left. A run
is longer than the way between two boundaries, so none is missed. What a tile sees of a run is a
fragment; fragments are shuffled by document and period and stitched where they overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import StringType

from examflow.llm.shingles import mixed
from examflow.llm.text import stored, text_of, words

MIN_WORDS = 6
MIN_REPEATS = 4
#: Tiles of the first size serve all periods below twice this; each next size serves one octave.
FIRST_OCTAVE = 512
#: Words from one tile to the next, by octave; a tile reaches 2 octaves further on both sides.
STEP_OCTAVES = 16
#: Tiles are solved together up to about so many bytes, to bound a worker's memory.
GROUP_BYTES = 4_000_000



def tiles(docs: DataFrame, first_octave: int = FIRST_OCTAVE) -> DataFrame:
    """(doc_id, text_key, octave, first, words): overlapping tiles of every text, with the number
    of their first word."""
    reach = f"shiftleft({2 * first_octave}L, level)"
    found = F.expr(f"""
        flatten(transform(
          filter(sequence(0, 20), level -> level = 0 or size(_words) >= shiftleft({MIN_REPEATS * first_octave}L, level)),
          level -> transform(
            sequence(0L, size(_words) - 1L, shiftleft({STEP_OCTAVES * first_octave}L, level)),
            begin -> named_struct(
              'octave', shiftleft({first_octave}L, level),
              'first', greatest(0L, begin - {reach}),
              'words', array_join(slice(
                _words, int(greatest(0L, begin - {reach})) + 1,
                int(least(size(_words), shiftleft({(STEP_OCTAVES + 4) * first_octave}L, level)))), ' ')))))""")
    once = F.explode(F.array(words(text_of())))  # a generator's output isn't worked out anew at each use
    return (docs.select("doc_id", text_key().alias("text_key"), once.alias("_words"))
            .filter(F.size("_words") >= MIN_WORDS).select("doc_id", "text_key", F.inline(found)))


def text_key() -> Column:
    """Tells apart rows that share a doc_id."""
    return F.xxhash64(text_of())


def smallest_factors(limit: int) -> np.ndarray:
    """The smallest prime factor of every number below ``limit``."""
    factors = np.arange(limit)
    for p in range(2, int(limit ** 0.5) + 1):
        if factors[p] == p:
            rest = factors[p * p::p]
            rest[rest == np.arange(p * p, limit, p)] = p
    return factors


class Blocks:
    """Names for all stretches of 2^k words of some tiles: equal stretches have equal names.

    Each name is a 64-bit hash of the two names of its halves. A separator that occurs once
    ends each tile, so no stretch that reaches over a tile's end equals another one.
    """

    def __init__(self, codes: np.ndarray):
        self.names = [mixed(codes.astype(np.uint64) + np.uint64(1))]

    def level(self, k: int) -> np.ndarray:
        while len(self.names) <= k:
            last = self.names[-1]
            self.names.append(mixed(last * np.uint64(0x9E3779B97F4A7C15) + np.roll(last, -(1 << len(self.names) - 1))))
        return self.names[k]

    def equal(self, k: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        names = self.level(k)
        return names[a % len(names)] == names[b % len(names)]

    def reach(self, at: np.ndarray, period: np.ndarray, k: int, back: bool) -> np.ndarray:
        """How many words from ``at`` on (or before it) equal those a period later, up to 2^k."""
        found = np.zeros(len(at), np.int64)
        whole = np.zeros(len(at), bool)
        for i in range(k, -1, -1):
            start = at - found - (1 << i) if back else at + found
            same = self.equal(i, start, start + period) & ~whole
            found += same << i
            if i == k:
                whole = same
        return found

    def repeats_inside(self, at: np.ndarray, period: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """Whether the ``period`` words from ``at`` on are a shorter passage, repeated."""
        inside, rest = np.zeros(len(at), bool), period.copy()
        while (rest > 1).any():
            shorter = period // factors[rest]
            size = period - shorter
            size[rest == 1] = 0
            k = np.frexp(size)[1] - 1  # the largest block that fits
            for i in np.unique(k[size > 0]):
                some = np.flatnonzero((k == i) & (size > 0))
                a, d, end = at[some], shorter[some], at[some] + size[some] - (1 << int(i))
                inside[some] |= self.equal(int(i), a, a + d) & self.equal(int(i), end, end + d)
            rest = np.where(rest > 1, rest // factors[rest], 1)
        return inside


def boundary_fragments(blocks: Blocks, factors: np.ndarray, k: int, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """(boundary, period, start, end) for periods of 2^k words up to twice that.

    A stretch that holds a boundary and is as long as a run goes on for 2^k words at least on
    one side of it; only these periods are followed further. What reaches neither a run's
    length nor as far as the boundary sees can't be a part of a run.
    """
    octave = 1 << k
    right, period = at[:, None], np.arange(octave, 2 * octave)
    boundary, found = np.nonzero(blocks.equal(k, right, right + period)
                                 | blocks.equal(k, right - octave, right - octave + period))
    at, period = at[boundary], period[found]
    after = blocks.reach(at, period, k + 1, back=False)
    before = blocks.reach(at, period, k + 1, back=True)
    useful = np.maximum(after, before) == 2 * octave
    useful |= after + before >= (MIN_REPEATS - 1) * period
    start = at - before
    useful[useful] = ~blocks.repeats_inside(start[useful], period[useful], factors)
    return boundary[useful], period[useful], start[useful], (at + after)[useful]


def solve_tiles(texts: pa.Array, octaves: np.ndarray, first_octave: int) -> np.ndarray:
    """Rows of tile, period, start and end for the fragments in tiles of words joined by spaces.

    From word ``start`` up to ``end``, each word equals the one a period later.
    """
    split = pc.split_pattern(texts, " ")
    sizes = pc.list_value_length(split).to_numpy().astype(np.int64)
    coded = split.flatten().dictionary_encode()
    separators = len(coded.dictionary) + np.arange(len(sizes))
    blocks = Blocks(np.insert(coded.indices.to_numpy().astype(np.int64), np.cumsum(sizes), separators))
    first = np.cumsum(sizes + 1) - sizes - 1
    factors = smallest_factors(2 * int(octaves.max()))
    solved = []
    for k in range(int(octaves.max()).bit_length()):
        octave = 1 << k
        wanted = (octaves == max(octave, first_octave)) & (sizes >= MIN_REPEATS * octave)
        boundaries = np.where(wanted, -(-sizes // (2 * octave)), 0)
        tile = np.repeat(np.arange(len(sizes)), boundaries)
        place = np.arange(len(tile)) - np.repeat(np.cumsum(boundaries) - boundaries, boundaries)
        found, period, start, end = boundary_fragments(blocks, factors, k, first[tile] + 2 * octave * place)
        solved.append(np.stack([tile[found], period, start - first[tile[found]], end - first[tile[found]]]))
    return joined_fragments(np.concatenate(solved, axis=1))


def joined_fragments(fragments: np.ndarray) -> np.ndarray:
    """Fragments of one tile and period that overlap or touch, as one."""
    tile, period, start, end = fragments = fragments[:, np.lexsort(fragments[2::-1])]
    if not len(tile):
        return fragments
    new = np.ones(len(tile), bool)
    new[1:] = (tile[1:] != tile[:-1]) | (period[1:] != period[:-1]) | (start[1:] > end[:-1])
    firsts = np.flatnonzero(new)
    return np.stack([tile[firsts], period[firsts], start[firsts], np.maximum.reduceat(end, firsts)])


def periodic_runs(docs: DataFrame, first_octave: int = FIRST_OCTAVE) -> DataFrame:
    """(doc_id, text_key, start, length, period): every run, in numbers of words.

    A run repeats a passage of ``period`` words at least four times, has at least six words and
    can't be extended; no shorter passage gives the same run. ``first_octave`` sets the size of
    the tiles, not the result.
    """
    names = ["doc_id", "text_key", "period", "start", "end"]

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch["words"]).to_numpy())
            cuts = np.searchsorted(sizes, np.arange(GROUP_BYTES, sizes[-1], GROUP_BYTES)) + 1 if len(sizes) else []
            for part in (batch.slice(a, b - a) for a, b in pairwise(np.unique([0, *cuts, len(batch)]))):
                tile, period, start, end = solve_tiles(part["words"], part["octave"].to_numpy(), first_octave)
                offset, rows = part["first"].to_numpy()[tile], pa.array(tile)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(rows), part["text_key"].take(rows), pa.array(period),
                     pa.array(start + offset), pa.array(end + offset)], names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    fragments = tiles(docs, first_octave).mapInArrow(
        solve, f"doc_id {id_type}, text_key long, period long, start long, end long")
    key = ["doc_id", "text_key", "period"]
    in_order = Window.partitionBy(*key).orderBy("start")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (fragments.withColumn("_new", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
            .withColumn("_run", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*key, "_run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .withColumn("length", F.col("end") - F.col("start") + F.col("period"))
            .filter(F.col("length") >= F.greatest(F.lit(MIN_WORDS), MIN_REPEATS * F.col("period")))
            .select("doc_id", "text_key", "start", "length", "period"))


@F.arrow_udf(returnType=StringType())
def collapsed(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """The words of each text joined by one space, less all repeats of a run's first passage."""
    out = []
    for text, found in zip(texts.to_pylist(), runs):
        kept = text.encode().split()
        if found.is_valid and len(found):
            start, length, period = (found.values.field(c).to_numpy() for c in ("start", "length", "period"))
            edges = np.zeros(len(kept) + 1, np.int64)
            np.add.at(edges, start + period, 1)
            np.add.at(edges, start + length, -1)
            kept = [kept[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
        out.append(b" ".join(kept).decode())
    return pa.array(out, pa.string())


def collapse_runs(docs: DataFrame, first_octave: int = FIRST_OCTAVE) -> DataFrame:
    """``docs`` with ``runs``, the runs of each text by start and period, and with ``text`` less
    every word that only repeats the first passage of a run; white space becomes single spaces.

    A null text counts as empty. Repeated rows and null ids are documents of their own; an
    empty table stays empty. Other columns pass through; one named ``runs`` is replaced.
    """
    runs = stored(periodic_runs(docs, first_octave).groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs")), "runs")
    runs = runs.hint("merge")  # the runs grow with the corpus, so they are never broadcast
    keyed = docs.drop("runs").select("*", text_key().alias("_key")).alias("d")
    joined = keyed.join(runs.alias("r"), F.expr("d.doc_id <=> r.doc_id and d._key = r.text_key"), "left")
    found = F.expr(
        "transform(coalesce(r.runs, array()), x -> named_struct('start', x.start, 'length', x.length, 'period', x.period))")
    return (joined.select("d.*", found.alias("runs")).withColumn("text", collapsed(text_of(), F.col("runs")))
            .drop("_key"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the longest one, and digests of all runs and of the
    text without repeats."""
    longest = F.expr("array_max(transform(runs, r -> named_struct("
                     "'length', r.length, 'start', -r.start, 'period', -r.period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return (collapse_runs(docs.select("doc_id", "text")).withColumn("_longest", longest)
            .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"),
                    (-F.col("_longest.start")).alias("start"), F.col("_longest.length").alias("length"),
                    (-F.col("_longest.period")).alias("period"),
                    F.expr("_longest.length * 1000 div -_longest.period").alias("exponent_milli"),
                    F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256")))
