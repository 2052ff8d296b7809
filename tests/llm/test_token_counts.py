"""Token counts against the tokenizer itself, on made-up texts with odd white space and signs."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from examflow.llm import token_counts

PARTS = ["a", "B", "'", "s", "'s", "ll", "1", "23", " ", "  ", "\n", "\n\n", "\t", ".", ",", "!?", "é", "中", " ",
         "　", " ", "\x85", "\x1f", "\x0b", "<|endoftext|>", "<|", "ß", "٣", "😀", "̀", "the", " the", "​"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)


def library_counts(path, texts):
    encoded = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [len(e) for e in encoded]


def test_counts_equal_the_tokenizer(path, monkeypatch):
    monkeypatch.setattr(token_counts, "GROUP_BYTES", 1000)
    rng = random.Random(5)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(20_000)] + [None, "x" * 5000]
    assert token_counts.TokenCounter(path).count(pa.array(texts)).tolist() == library_counts(path, texts)


def test_whole_tokens_are_proven(path):
    whole = token_counts.TokenCounter(path).whole.to_pylist()
    assert len(whole) > 40_000 and " the" in whole
    assert set(library_counts(path, whole)) == {1}


def test_documents(spark, path):
    rows = [(1, "Some words.", 5), (1, "Some words.", 5), (None, None, 5), (2, "", 5), (3, "word " * 30_000, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = token_counts.with_token_counts(docs, path)
    want = [(i, t, len(t or ""), n, n > 1024) for (i, t, _), n in zip(rows, library_counts(path, [r[1] for r in rows]))]
    assert sorted(map(tuple, got.select("doc_id", "text", "n_bytes", "n_tokens", "over_limit").collect()), key=str) == sorted(want, key=str)
    assert token_counts.with_token_counts(docs.limit(0), path).count() == 0
