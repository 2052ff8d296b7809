"""Token counts of texts without encoding them whole.

Most pieces of a text are vocabulary strings. Which of these encode alone as one token is
proven once, by encoding every vocabulary string. Texts are then cut where a pre-token must
begin; pieces found among the proven strings count as one token, and only the distinct other
pieces are merged by the tokenizer.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from examflow.llm.text import documents, text_of

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
#: Texts are counted in groups of about so many bytes, to bound a worker's memory.
GROUP_BYTES = 16_000_000

SPACE, LETTER, DIGIT, SIGN, APOSTROPHE, WIDE, UNSURE = range(7)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, UNSURE, np.uint8)
    kinds[33:127] = SIGN
    kinds[48:58] = DIGIT
    kinds[65:91] = kinds[97:123] = LETTER
    kinds[39], kinds[128:] = APOSTROPHE, WIDE
    kinds[[9, 10, 13, 32]] = SPACE
    return kinds


def _cuts() -> np.ndarray:
    """By the kinds of two neighbouring bytes: whether a pre-token always begins at the second.

    A pre-token holds letters only, digits only or other signs only, with at most one space
    ahead; an apostrophe may join the letters after it. Beyond ASCII the kind is not known.
    """
    cuts = np.zeros((7, 7), bool)
    for kind in (LETTER, DIGIT, SIGN):
        cuts[kind, [k for k in (SPACE, LETTER, DIGIT, SIGN, APOSTROPHE) if k != kind]] = True
    cuts[SIGN, APOSTROPHE] = False
    cuts[APOSTROPHE, SPACE] = cuts[WIDE, SPACE] = True
    return cuts.ravel()


KINDS, CUTS = _byte_kinds(), _cuts()
#: The second last byte of white space beyond ASCII. Other characters share it, which only
#: leaves two pieces joined.
MAYBE_SPACE = np.isin(np.arange(256), [0xC2, 0x9A, 0x80, 0x81])

#: One pre-token of ASCII signs; byte-level vocabularies write all of these as they are, and
#: the space as ``SPACE_SIGN``.
SINGLE = r"^ ?([A-Za-z]+|[0-9]+|[!-/:-@\[-`{-~]+)$"
SPACE_SIGN = "\u0120"


class TokenCounter:
    """Counts tokens as the byte-level BPE tokenizer in ``path`` encodes them."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        steps = spec["pre_tokenizer"] or {}
        if spec["normalizer"] or steps.get("type") != "ByteLevel" or steps.get("add_prefix_space"):
            raise ValueError(f"{path}: not a plain byte-level tokenizer")
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token["content"] for token in spec["added_tokens"]]
        self.whole = self.whole_tokens()

    def encoded(self, strings: pa.Array) -> np.ndarray:
        """Tokens of each string, by encoding it."""
        return np.array([len(self.tokenizer.encode(text, add_special_tokens=False))
                         for text in strings.to_pylist()], np.int64)

    def merged(self, pieces: pa.Array) -> np.ndarray:
        """Tokens of each piece. One that is surely a single pre-token goes straight to the merges."""
        single = pc.match_substring_regex(pieces, SINGLE).to_numpy(zero_copy_only=False)
        merge = self.tokenizer.model.tokenize
        tokens = np.zeros(len(pieces), np.int64)
        tokens[single] = [len(merge(piece)) for piece in pc.replace_substring(
            pieces.filter(pa.array(single)), " ", SPACE_SIGN).to_pylist()]
        tokens[~single] = self.encoded(pieces.filter(pa.array(~single)))
        return tokens

    def whole_tokens(self) -> pa.Array:
        """The vocabulary strings that encode alone as one token."""
        ids = [[i] for i in range(self.tokenizer.get_vocab_size())]
        strings = pa.array(sorted(set(self.tokenizer.decode_batch(ids))), pa.large_string())
        return strings.filter(pa.array(self.encoded(strings) == 1))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; a null one has none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        # An added token splits its text at any place, so the tokenizer takes such texts whole.
        marked = np.zeros(len(texts), bool)
        for token in self.added:
            marked |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        counts = np.zeros(len(texts), np.int64)
        counts[marked] = self.encoded(texts.filter(pa.array(marked)))
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        ends = np.searchsorted(sizes, np.arange(GROUP_BYTES, sizes[-1] if len(sizes) else 0, GROUP_BYTES)) + 1
        bounds = np.unique([0, *ends, len(texts)])
        plain = np.concatenate([self._count_group(texts.slice(a, b - a))
                                for a, b in zip(bounds[:-1], bounds[1:])] or [counts])
        return np.where(marked, counts, plain)

    def _count_group(self, texts: pa.LargeStringArray) -> np.ndarray:
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        low, high = int(offsets[0]), int(offsets[-1])
        if low == high:
            return np.zeros(len(texts), np.int64)
        data, offsets = np.frombuffer(texts.buffers()[2], np.uint8)[low:high], offsets - low
        kinds = KINDS[data]
        begins = np.ones(len(data) + 1, bool)
        begins[1:-1] = CUTS[kinds[:-1] * 7 + kinds[1:]]
        begins[2:-1] &= (kinds[1:-1] != WIDE) | ~MAYBE_SPACE[data[:-2]]
        begins[offsets] = True
        starts = np.flatnonzero(begins)
        pieces = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
        coded = pieces.dictionary_encode()
        tokens = np.ones(len(coded.dictionary), np.int64)
        others = pc.invert(pc.is_in(coded.dictionary, value_set=self.whole))
        tokens[others.to_numpy(zero_copy_only=False)] = self.merged(coded.dictionary.filter(others))
        total = np.concatenate([[0], np.cumsum(tokens[coded.indices.to_numpy()])])
        return np.diff(total[np.searchsorted(starts, offsets)])


@lru_cache(maxsize=1)
def token_counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def n_tokens(text: Column, tokenizer_path: str) -> Column:
    """The number of tokens of ``text``, without begin or end tokens; 0 where it is null."""
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(token_counter(tokenizer_path).count(texts))

    return count(text)


def with_token_counts(docs: DataFrame, tokenizer_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Adds to ``docs`` the bytes and tokens of each text, and whether it has over ``limit`` tokens.

    A null text counts as empty and has no tokens. Every row counts by itself, so repeated rows
    and null ids need no care; an empty table stays empty. Columns named ``n_bytes``,
    ``n_tokens`` or ``over_limit`` are replaced.
    """
    counted = docs.withColumns({"n_bytes": F.octet_length(text_of()).cast("bigint"),
                                "n_tokens": n_tokens(F.col("text"), tokenizer_path)})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens each document has, and which exceed a context of 1,024 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return with_token_counts(documents(spark, data_dir).select("doc_id", "text"), path).drop("text")
