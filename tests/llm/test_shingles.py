"""Words are hashed in parts of bounded size."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from examflow.llm.shingles import word_hashes


def test_parts_change_no_hash():
    texts = pa.array(["left out", "a b", "", "c d e", "x" * 30, " ", "\u00e9 f"], pa.large_string()).slice(1)
    whole = word_hashes(texts, part_bytes=1 << 40)
    for size in (1, 3, 7):
        assert all(np.array_equal(a, b) for a, b in zip(whole, word_hashes(texts, part_bytes=size)))


def test_many_texts_take_little_memory_to_hash():
    texts = pa.array(["some made-up words " * 2_000] * 200, pa.large_string())
    tracemalloc.start()
    word_hashes(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 * texts.nbytes
