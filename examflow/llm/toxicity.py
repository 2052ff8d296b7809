"""Toxicity scores over text that is first restored from obfuscated spellings.

Writers hide words by look-alike signs (1d10t), spacing (i d i o t) and repetition (idiooot).
Each such spot is a lattice of the characters that may be meant; a Viterbi search finds the
likeliest reading under a character model counted over the whole corpus. The restored text is
then scored by the character sequences that labelled toxic documents share.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from examflow.llm.text import documents, stored

#: Letters that a sign may stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
#: Costs, in nats, of reading a sign as a letter, dropping such a sign, other signs and repeats.
AS_LETTER, DROP_LOOK_ALIKE, DROP_SIGN, DROP_REPEAT = 1.0, 5.0, 0.5, 1.0
#: Single characters in a row; a look-alike beside letters; a letter three times.
HIDDEN = re.compile(r"(?<![^\W_])(?:[^\W_][ .*_-]){3,40}[^\W_](?![^\W_])"
                    r"|[^\W\d_][0-9@$!|+*]{1,3}[^\W\d_]|(?<!\S)[0-9@$!|+][^\W\d_]{2}|([^\W\d_])\1\1")
LONGEST_WORD = 40
CLASSES = 64
GRAM = 5
BUCKETS = 1 << 20
#: Most labelled documents that the sequences are learned from.
MAX_LABELLED = 60_000
#: Clean documents assumed for every sequence, so that rare ones prove little: a number, and a
#: share of the toxic documents.
CAUTION = (3.0, 0.01)
STEPS = 400


def letter_class(char: str) -> int:
    """0 for anything but a letter, 1-26 for a-z, 27-63 shared by all other letters."""
    if not char.isalpha():
        return 0
    code = ord(char)
    return code - 96 if 97 <= code <= 122 else 27 + code % 37


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    return np.array([letter_class(chr(i)) for i in range(0x3000)] + [28], np.uint8)


def text_codes(text: str) -> np.ndarray:
    """The letter classes of a text, lower-cased, with one boundary before and after."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    return _classes()[np.minimum(points, 0x3000)]


def _trigram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(CLASSES ** 3, np.int64)
    for batch in batches:
        for text in batch["text"]:
            codes = text_codes(text.as_py() or "").astype(np.int32)
            grams = (codes[:-2] * CLASSES + codes[1:-1]) * CLASSES + codes[2:]
            if len(grams) > CLASSES ** 3:
                counts += np.bincount(grams, minlength=CLASSES ** 3)
            else:
                np.add.at(counts, grams, 1)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["gram", "n"])


def character_model(docs: DataFrame) -> np.ndarray:
    """-log p(letter | two before) over all documents; at most one row per trigram reaches the driver."""
    counts = np.full(CLASSES ** 3, 0.1)
    for row in docs.select("text").mapInArrow(_trigram_counts, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect():
        counts[row["gram"]] += row["n"]
    table = counts.reshape(CLASSES, CLASSES, CLASSES)
    return -np.log(table / table.sum(axis=2, keepdims=True)).astype(np.float32)


def readings(char: str, before: str) -> list[tuple[str, float]]:
    """What one written character may stand for, with its cost."""
    options = [(char, 0.0)] if char.isalpha() else []
    options += [(letter, AS_LETTER) for letter in LOOK_ALIKES.get(char, "")]
    if char.isalpha():
        return options + [("", DROP_REPEAT)] if char == before else options
    return options + [("", DROP_LOOK_ALIKE if char in LOOK_ALIKES else DROP_SIGN)]


def decode(written: str, model: np.ndarray) -> str:
    """The likeliest word behind ``written``: the cheapest path through its lattice."""
    paths: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
    before = ""
    for char in written.lower():
        reached: dict[tuple[int, int], tuple[float, str]] = {}
        for letter, cost in readings(char, before):
            for (a, b), (total, word) in paths.items():
                c = letter_class(letter) if letter else 0
                state = (b, c) if letter else (a, b)
                path = (total + cost + (float(model[a, b, c]) if letter else 0.0), word + letter)
                if state not in reached or path < reached[state]:
                    reached[state] = path
        paths, before = reached, char
    return min((total + float(model[a, b, 0]), word) for (a, b), (total, word) in paths.items())[1]


def restore(text: str, decoded: dict[str, str], model: np.ndarray) -> str:
    """``text`` with every obfuscated spot replaced by its decoded reading."""
    parts, last = [], 0
    for m in HIDDEN.finditer(text):
        start, end = m.span()
        if start < last:
            continue
        while start > max(last, m.start() - LONGEST_WORD) and not text[start - 1].isspace():
            start -= 1
        while end < min(len(text), m.end() + LONGEST_WORD) and not text[end].isspace():
            end += 1
        written = text[start:end]
        if written not in decoded:
            if len(decoded) > 200_000:
                decoded.clear()
            decoded[written] = decode(written, model)
        parts += [text[last:start], decoded[written]]
        last = end
    return "".join([*parts, text[last:]])


def gram_buckets(text: str) -> np.ndarray:
    """Buckets of all five-character sequences inside a word, its boundaries included; a word of
    three letters is one such sequence."""
    codes = text_codes(text).astype(np.uint64)
    if len(codes) < GRAM:
        return np.zeros(0, np.int64)
    size = len(codes) - GRAM + 1
    value = np.zeros(size, np.uint64)
    for k in range(GRAM):
        value = value * np.uint64(CLASSES) + codes[k:k + size]
    letters = codes > 0
    inside = letters[1:size + 1] & letters[2:size + 2] & letters[3:size + 3]
    return ((value[inside] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)


def sequence_counts(labelled: DataFrame, model: np.ndarray) -> np.ndarray:
    """How many clean and toxic documents of ``labelled`` (``text``, ``toxic``) hold each bucket;
    buckets without two toxic documents stay empty."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, decoded = np.zeros((2, BUCKETS), np.int64), {}
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[toxic.as_py(), np.unique(gram_buckets(restore(text.as_py() or "", decoded, model)))] += 1
        some = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[0, some]), pa.array(seen[1, some])],
                                         ["bucket", "clean", "toxic"])

    sums = (labelled.mapInArrow(count, "bucket long, clean long, toxic long").groupBy("bucket")
            .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).filter("toxic > 1").toPandas())
    counts = np.zeros((2, BUCKETS), np.float32)
    counts[:, sums["bucket"]] = sums[["clean", "toxic"]].T
    return counts


def strongest(buckets: np.ndarray, counts: np.ndarray, caution: float, own: int | None = None) -> float:
    """The largest toxic share among the sequences of a text; ``own`` is the label of a text
    that was counted itself and is left out here."""
    clean, toxic = counts[0, buckets] - (own == 0), counts[1, buckets] - (own == 1)
    return float((np.maximum(toxic, 0) / np.maximum(toxic + clean + caution, caution)).max(initial=0.0))


def boundary(labelled: DataFrame, model: np.ndarray, counts: np.ndarray, caution: float) -> float:
    """The share that separates toxic from clean labelled texts with the fewest errors, each text
    judged without its own count."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoded: dict[str, str] = {}
        for batch in batches:
            steps = [int(STEPS * strongest(gram_buckets(restore(text.as_py() or "", decoded, model)), counts,
                                           caution, toxic.as_py())) for text, toxic in zip(batch["text"], batch["toxic"])]
            yield pa.RecordBatch.from_arrays([pa.array(steps, pa.int64()), batch["toxic"]], ["step", "toxic"])

    found = np.zeros((2, STEPS + 1))
    for row in labelled.mapInArrow(score, "step long, toxic int").groupBy("step", "toxic").count().collect():
        found[row["toxic"], row["step"]] += row["count"]
    missed = np.concatenate([[0], np.cumsum(found[1])])
    false = np.concatenate([np.cumsum(found[0][::-1])[::-1], [0]])
    best = np.flatnonzero(missed + false == (missed + false).min())
    return float(np.clip(best.mean() / STEPS, 0.01, 0.99))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> DataFrame:
    """``text`` and ``toxic`` of at most ``limit`` labelled documents, in a fixed pseudo-random order."""
    known = (labels.filter("toxic in (0, 1) and doc_id is not null").filter(~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic")


def toxicity_scores(docs: DataFrame, labels: DataFrame, corpus: DataFrame | None = None) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1: how toxic the most toxic sequence of its text is,
    scaled so that 0.5 separates the labelled documents best.

    The character model is counted over ``docs``, the sequences are learned from the documents of
    ``corpus`` (``docs`` if not given) that ``labels`` marks. A null or empty text scores 0, and
    so does every text when no label is known. Other columns pass through; an existing
    ``toxicity`` is replaced.
    """
    docs = docs.drop("toxicity")
    spark = docs.sparkSession
    model = character_model(docs)
    labelled = stored(training_rows(docs if corpus is None else corpus, labels), "toxicity-labelled")
    counts = sequence_counts(labelled, model)
    caution = CAUTION[0] + CAUTION[1] * labelled.filter("toxic = 1").count()
    middle = boundary(labelled, model, counts, caution)
    shared = spark.sparkContext.broadcast((model, counts))  # fixed size: 1 MB and 8 MB

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, known = shared.value
        decoded: dict[str, str] = {}
        for batch in batches:
            scores = [strongest(gram_buckets(restore(text.as_py() or "", decoded, table)), known, caution)
                      for text in batch["text"]]
            scores = np.interp(scores, [0, middle, 1], [0, 0.5, 1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "toxicity"])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("toxicity", DoubleType())]))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, with the fifth that was kept out of training marked."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    scored = toxicity_scores(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
