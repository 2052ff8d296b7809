"""Packing of documents into training windows by lexical retrieval.

The documents that hold each word are counted over the whole corpus. Documents are then sorted
by the rarest of their words that could still fill a shard, and cut into shards of bounded size,
so related documents meet wherever they were stored. Each shard gets an inverted index over its
words; a seed document asks it by BM25 for its best unused neighbours, which fill the seed's
window one after the other. The document that does not fit whole is cut, and its rest seeds
the next window.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from examflow.llm.shingles import word_hashes
from examflow.llm.text import documents, stored

WINDOW = 2048
END_ID = 1
#: A shard ends with the document that takes it past so many characters.
SHARD_CHARS = 12_000_000
#: Characters whose words are looked up at once where texts don't depend on each other.
PART_CHARS = 8_000_000
#: Characters of all texts for each range of word hashes that one task counts.
RANGE_CHARS = 50_000_000
#: The vocabulary's pre-tokenization pattern.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space before a space or line feed: where such texts may be cut depends on more context.
UNEVEN_SPACE = r"[\s\x0b\x{85}\p{Z}][ \n]"
#: A word that starts with white space and ends without: such words may be encoded in a row.
JOINABLE = r"(?s)^[ \n].*[^\s\x0b\x{85}\p{Z}]$"
#: Words in more than this share of all texts don't count for retrieval.
STOP_SHARE = 0.1
#: Most words whose frequency is sent to every executor; the rarest ones beyond share one frequency.
MAX_WORDS = 16_000_000
#: Words by which documents are sorted, the first one first.
ROUTE_WORDS = 3
#: Neighbours of a text that are sorted at first.
NEAREST = 16

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


class Tokenizer:
    """Byte-pair encoder of the public 50k vocabulary in ``folder``."""

    def __init__(self, folder: str):
        import tiktoken

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        special = {"<|endoftext|>": 50256}
        self.encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks,
                                          special_tokens=special)
        self.bytes = np.zeros(50257, np.int64)
        for token, rank in ranks.items():
            self.bytes[rank] = len(token)
        self.bytes[50256] = len("<|endoftext|>")

    def encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all")

    def encode_words(self, words: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and where in them each word starts and how many it has."""
        offsets, data = letters(words)
        first, last = data[offsets[:-1]], data[offsets[1:] - 1]
        joinable = ((first == 32) | (first == 10)) & (last > 32) & (last < 127)
        wide = np.flatnonzero(last > 127)
        joinable[wide] = pc.match_substring_regex(words.take(pa.array(wide)), JOINABLE).to_numpy(zero_copy_only=False)
        row = words.filter(pa.array(joinable))
        ends, text = letters(row)
        ids = self.encode(str(text, "utf-8"))
        ends = np.searchsorted(np.cumsum(self.bytes[ids]), ends[1:], "right")
        others = [self.encode(word) for word in words.filter(pa.array(~joinable)).to_pylist()]
        sizes = np.zeros(len(words), np.int64)
        sizes[joinable] = np.diff(ends, prepend=0)
        sizes[~joinable] = list(map(len, others))
        starts = np.zeros(len(words), np.int64)
        starts[joinable] = ends - sizes[joinable]
        starts[~joinable] = len(ids) + np.cumsum(sizes[~joinable]) - sizes[~joinable]
        return np.concatenate([ids, *others]), starts, sizes


@lru_cache(maxsize=1)
def tokenizer(folder: str) -> Tokenizer:
    return Tokenizer(folder)


def letters(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Where each text starts and the last one ends, and the bytes of them all."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return offsets - offsets[0], np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of all runs with these starts and sizes, one run after the other."""
    ends = np.cumsum(sizes)
    return np.arange(int(sizes.sum())) + np.repeat(starts - (ends - sizes), sizes)


@dataclass
class CutTexts:
    """Texts as numbers of their distinct words, each word with the white space before it.

    Texts with uneven white space count as one word.
    """

    words: pa.LargeStringArray
    codes: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.LargeStringArray) -> CutTexts:
        offsets, data = letters(texts)
        first = np.append((data == 32) | (data == 10), True)
        for i in np.flatnonzero(pc.match_substring_regex(texts, UNEVEN_SPACE).to_numpy(zero_copy_only=False)):
            first[offsets[i]:offsets[i + 1]] = False
        first[offsets] = True
        bounds = np.flatnonzero(first)
        words = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)).dictionary_encode()
        return cls(words.dictionary, words.indices.to_numpy(), np.diff(np.searchsorted(bounds, offsets)), np.diff(offsets))

    def encoded(self, encoder: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and each text's token count.

        A token never reaches over a change from visible character to white space, so a text
        may be encoded word by word, and every distinct word once.
        """
        table, starts, sizes = encoder.encode_words(self.words)
        lengths = sizes[self.codes]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(self.counts)])]
        return table[runs(starts[self.codes], lengths)], np.diff(ends)

    def held(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The hashes of the distinct words without white space, and each pair of a text and
        a word it holds, with its count."""
        hashes, n = word_hashes(self.words)
        words, places = np.unique(hashes.view(np.int64), return_inverse=True)
        width, n_here = max(len(words), 1), n[self.codes]
        text = np.repeat(np.repeat(np.arange(len(self.counts)) * width, self.counts), n_here)
        pair, tf = np.unique(text + places[runs((np.cumsum(n) - n)[self.codes], n_here)], return_counts=True)
        return words, pair // width, pair % width, tf


def held_words(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of a text and the hash of a word it holds, in order."""
    hashes, counts = word_hashes(texts)
    hashes, ends = hashes.view(np.int64), np.cumsum(counts)
    for start, end in zip((ends - counts).tolist(), ends.tolist()):
        hashes[start:end].sort()
    first = np.ones(len(hashes) + 1, bool)
    first[1:-1] = hashes[1:] != hashes[:-1]
    first[ends] = True
    first = np.flatnonzero(first)
    return np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(first, ends), prepend=0)), hashes[first[:-1]]


@dataclass
class Frequencies:
    """In how many of all texts each word occurs; words that are not listed are in ``rest`` at most."""

    words: np.ndarray
    counts: np.ndarray
    rest: int
    n_texts: int
    mean_size: float

    def of(self, words: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.full(len(words), self.rest)
        order = np.argsort(words)  # neighbours in the table are found faster one after the other
        at = np.empty(len(words), np.int64)
        at[order] = np.minimum(np.searchsorted(self.words, words[order]), len(self.words) - 1)
        return np.where(self.words[at] == words, self.counts[at], self.rest)


class Bm25Index:
    """An inverted index over the words of one shard that are neither unique nor very common.

    Words weigh by their frequency in the whole corpus, texts by their bytes.
    """

    def __init__(self, texts: CutTexts, known: Frequencies, k1: float = 1.2, b: float = 0.75):
        words, text, word, tf = texts.held()
        n_texts, df = len(texts.sizes), known.of(words)
        idf = np.log((known.n_texts - df + 0.5) / (df + 0.5))
        useful = ((np.bincount(word, minlength=len(words)) > 1) & (df <= max(2, STOP_SHARE * known.n_texts)) & (idf > 0))[word]
        text, word, tf = text[useful], word[useful], tf[useful]
        norm = k1 * (1 - b + b * texts.sizes / max(known.mean_size, 1))
        weight = idf[word] * tf * (k1 + 1) / (tf + norm[text])
        self.n_texts, self.n_left_out, self.words = n_texts, 0, word
        self.first = np.searchsorted(text, np.arange(n_texts + 1))
        by_word = np.argsort(word * n_texts + text)
        self.texts, self.weights = text[by_word], weight[by_word].astype(np.float32).astype(np.float64)
        self.post = np.concatenate([[0], np.cumsum(np.bincount(word, minlength=len(words)))])

    def leave_out(self, used: np.ndarray) -> None:
        """Shortens the index by the texts that are used."""
        kept = ~used[self.texts]
        self.post = np.concatenate([[0], np.cumsum(kept)])[self.post]
        self.texts, self.weights = self.texts[kept], self.weights[kept]
        self.n_left_out = int(used.sum())

    def neighbours(self, seed: int, used: np.ndarray) -> Iterator[int]:
        """The texts of the shard that are not ``used``, by falling score for the words of ``seed``;
        ties by position."""
        if used.sum() - self.n_left_out > self.n_texts / 16:
            self.leave_out(used)
        words = self.words[self.first[seed]:self.first[seed + 1]]
        at = runs(self.post[words], self.post[words + 1] - self.post[words])
        score = np.bincount(self.texts[at], self.weights[at], self.n_texts)
        score[used] = 0
        # A window rarely takes more than the best few, so the others are sorted when asked for.
        least = np.partition(score, -NEAREST)[-NEAREST] if self.n_texts > NEAREST else 0
        for part in (lambda: (score >= least) & (score > 0)), (lambda: (score < least) & (score > 0)):
            found = np.flatnonzero(part())
            yield from found[np.argsort(-score[found], kind="stable")].tolist()


def pack_shard(sizes: np.ndarray, index: Bm25Index, window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """(text, start, length, sequence, offset) pieces that hold every token of the shard once.

    All windows are full but for the shard's last tokens, which go to windows of falling
    powers of two and so need no padding either.
    """
    pieces: list[tuple[int, int, int, int, int]] = []
    used = np.zeros(len(sizes), bool)
    left, sequence, offset, room = int(sizes.sum()), 0, 0, window
    order, next_unused = iter(()), 0
    text, start = -1, 0
    while left:
        if text < 0:
            text = next((t for t in order if not used[t]), -1)
            if text < 0:
                while used[next_unused]:
                    next_unused += 1
                text = next_unused
                if offset == 0:
                    order = index.neighbours(text, used)
            used[text], start = True, 0
        if offset == 0:
            room = window if left >= window else 1 << (left.bit_length() - 1)
        length = min(room - offset, int(sizes[text]) - start)
        pieces.append((text, start, length, sequence, offset))
        left, start, offset = left - length, start + length, offset + length
        if offset == room:
            sequence, offset, order = sequence + 1, 0, iter(())
        if start == sizes[text]:
            text = -1
        elif offset == 0 and sizes[text] - start < window:
            order = index.neighbours(text, used)
    return pieces


def _packed(ids: pa.Array, texts: pa.Array, known: Frequencies, folder: str, first_sequence: int,
            window: int) -> tuple[pa.RecordBatch, int]:
    cut = CutTexts.of(texts)
    tokens, counts = cut.encoded(tokenizer(folder))
    pa.default_memory_pool().release_unused()  # the words of the shard, before its index takes as much again
    before = np.cumsum(counts) - counts
    tokens = np.insert(tokens, before + counts, END_ID).astype("<u4")
    before, counts = before + np.arange(len(counts)), counts + 1
    pieces = np.array(pack_shard(counts, Bm25Index(cut, known), window), np.int64).reshape(-1, 5)
    text, start, length, sequence, offset = pieces.T
    at = before[text] + start
    sums = np.fromiter((zlib.crc32(tokens[a:b]) for a, b in zip(at, at + length)), np.int64, len(at))
    columns = [ids.take(pa.array(text)), *map(pa.array, (start, length, sums, counts[text], sequence + first_sequence, offset))]
    names = [c.split()[0] for c in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays(columns, names), int(sequence.max(initial=-1)) + 1


def _shards(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[tuple[pa.Table, pa.Array]]:
    """Rows in a row of about ``limit`` bytes of text, and their texts, null ones as empty."""
    held: list[pa.RecordBatch] = []
    size = 0

    def shard() -> tuple[pa.Table, pa.Array]:
        table = pa.Table.from_batches(held).combine_chunks()
        return table, pa.concat_arrays(pc.fill_null(table["text"].cast(pa.large_string()), "").chunks)

    for batch in batches:
        lengths = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(batch):
            done = int(lengths[start - 1]) if start else 0
            stop = int(np.searchsorted(lengths, done + limit - size)) + 1
            part = batch.slice(start, stop - start)
            held.append(part)
            start += len(part)
            size += int(lengths[start - 1]) - done
            if size >= limit:
                yield shard()
                held, size = [], 0
    if held:
        yield shard()


def word_frequencies(docs: DataFrame, n_texts: int, mean_size: float) -> Frequencies:
    """The number of texts that hold each word, over all of ``docs``.

    Words are shuffled in packed lists, one for each range of hashes: a row for every word
    would take longer than to count it.
    """
    n_ranges = int(n_texts * mean_size / RANGE_CHARS) + 1
    bounds = np.array([i * 2 ** 64 // n_ranges - 2 ** 63 for i in range(1, n_ranges)], np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _shards(batches, PART_CHARS):
            words, n = np.unique(held_words(texts)[1], return_counts=True)
            cuts = np.searchsorted(words, bounds)
            yield pa.RecordBatch.from_arrays([pa.array(range(n_ranges), pa.int32()), *(pa.array(
                [part.tobytes() for part in np.split(column, cuts)], pa.binary()) for column in (words, n))], ["range", "words", "n"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = [(words, n) for batch in batches for words, n in zip(batch["words"].to_pylist(), batch["n"].to_pylist())]
        words, n = (np.frombuffer(b"".join(column), np.int64) for column in zip(*lists)) if lists else np.zeros((2, 0), np.int64)
        order = np.argsort(words)
        words, first = np.unique(words[order], return_index=True)
        n = np.add.reduceat(n[order], first) if len(first) else n
        yield pa.RecordBatch.from_arrays([pa.array(words[n > 1]), pa.array(n[n > 1])], ["word", "n"])

    counts = stored(docs.select("text").mapInArrow(count, "range int, words binary, n binary")
                    .repartitionById(n_ranges, F.col("range")).mapInArrow(add, "word long, n long"), "word-frequencies")
    least, listed = 2, 0
    for row in counts.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        listed += row["count"]
        if listed > MAX_WORDS:
            least = row["n"] + 1
            break
    table = counts.filter(F.col("n") >= least).toArrow()
    words, n = table["word"].to_numpy(), table["n"].to_numpy()
    order = np.argsort(words)
    return Frequencies(words[order], n[order].astype(np.float32), least - 1, n_texts, mean_size)


def route_keys(texts: pa.Array, known: Frequencies, least: float) -> np.ndarray:
    """Per text, its rarest words that at least ``least`` texts hold, then its most frequent
    other shared words, as numbers to sort by."""
    text, hashes = held_words(texts)
    coded = pa.array(hashes).dictionary_encode()
    words, word = coded.dictionary.to_numpy(), coded.indices.to_numpy()
    df = known.of(words)
    fits = (df > known.rest) & (df <= max(2, STOP_SHARE * known.n_texts))
    order = np.lexsort((words, np.where(df >= least, df - known.n_texts - 1, -df)))
    rank = np.empty(len(words), np.int64)
    rank[order] = np.arange(len(words))
    fits = fits[word]
    text, rank = np.divmod(np.sort(text[fits] * len(words) + rank[word[fits]]), max(len(words), 1))
    place = np.arange(len(text)) - np.searchsorted(text, text)
    keys = np.zeros((len(texts), ROUTE_WORDS), np.int64)
    first = place < ROUTE_WORDS
    keys[text[first], place[first]] = words[order[rank[first]]]
    return keys


def pack_documents(docs: DataFrame, tokenizer_dir: str, window: int = WINDOW, shard_chars: int = SHARD_CHARS) -> DataFrame:
    """One row per piece of a document, with the sequence and offset where it lies.

    A null text counts as empty and still gives its end token. Repeated rows and null ids
    are packed as documents of their own. Other columns of ``docs`` are not read. Sequence
    ids are unique; their upper bits name the range of the sorted documents.
    """
    docs = docs.select("doc_id", "text")
    spark = docs.sparkSession
    n_texts, size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    shared = spark.sparkContext.broadcast(word_frequencies(docs, n_texts, size / max(n_texts, 1)))
    n_ranges = int(size / (0.8 * shard_chars)) + 1  # ranges differ in size; most stay under one shard
    keys = [f"key{i}" for i in range(ROUTE_WORDS)]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, texts in _shards(batches, PART_CHARS):
            found = route_keys(texts, shared.value, n_texts / n_ranges / 2)
            for i, key in enumerate(keys):
                table = table.append_column(key, pa.array(found[:, i]))
            yield from table.to_batches()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence = TaskContext.get().partitionId() << 36
        for table, texts in _shards(batches, shard_chars):
            out, n = _packed(table["doc_id"].combine_chunks(), texts, shared.value, tokenizer_dir, next_sequence, window)
            next_sequence += n
            yield out

    id_type = docs.schema["doc_id"].dataType.simpleString()
    routed = stored(docs.mapInArrow(route, f"doc_id {id_type}, text string, " + ", ".join(f"{k} long" for k in keys)), "routed")
    return (routed.repartitionByRange(n_ranges, *keys, "doc_id").sortWithinPartitions(*keys, "doc_id", "text")
            .select("doc_id", "text").mapInArrow(pack, PIECES))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into windows of 2,048 tokens."""
    return pack_documents(documents(spark, data_dir), os.environ["TOKENIZER_DIR"])
