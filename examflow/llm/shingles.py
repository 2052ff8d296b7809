"""Word-shingle sets of many texts at once, as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

PART_BYTES = 1 << 17
WORDS_PER_SHINGLE = 5
_U = np.uint64
#: A random odd factor for each byte position of a word, the same in every process.
_FACTORS = np.random.default_rng(20240229).integers(1, 2 ** 63, 1 << 16, dtype=np.uint64) * _U(2) + _U(1)
_STEP = _U(0x9E3779B97F4A7C15)
#: The number that stands for each byte: A-Z as a-z, white space as 0.
_LETTERS = np.array([0 if b == 32 or 9 <= b <= 13 else b + 33 if 65 <= b <= 90 else b + 1 for b in range(256)], np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-mixed one-to-one image of 64-bit values."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def word_hashes(texts: pa.LargeStringArray, part_bytes: int = PART_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word of all texts in a row, and how many words each text has.

    Hashing takes some 50 bytes of memory per letter, so texts are hashed about ``part_bytes`` at a time.
    """
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    cuts = np.searchsorted(ends, np.arange(int(ends[0]), int(ends[-1]), part_bytes)) if len(texts) else []
    bounds = np.unique([0, *cuts, len(texts)])
    parts = [_hashes_of_part(texts.slice(a, b - a)) for a, b in zip(bounds, bounds[1:])] or [_hashes_of_part(texts)]
    return np.concatenate([hashes for hashes, _ in parts]), np.concatenate([counts for _, counts in parts])


def _hashes_of_part(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    low, high = int(offsets[0]), int(offsets[-1])
    if low == high:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    data, offsets = np.frombuffer(texts.buffers()[2], np.uint8)[low:high], offsets - low
    letters = _LETTERS[data]
    edge = np.zeros(len(data) + 1, bool)  # where white space and words meet, and where texts do
    visible = letters != 0
    edge[1:-1] = visible[1:] != visible[:-1]
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    words = np.flatnonzero(visible[edges[:-1]])
    starts, lengths = edges[:-1], np.diff(edges)
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    if lengths.max() <= len(_FACTORS):
        letters *= _FACTORS[place]
    else:
        letters *= _FACTORS[place & 0xFFFF] * ((place >> 16).astype(np.uint64) * _U(2) + _U(1))
    starts, lengths = starts[words], lengths[words]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters)])
    hashes = sums[starts + lengths] - sums[starts]
    return mixed(hashes + lengths.astype(np.uint64)), np.diff(np.searchsorted(starts, offsets))


def shingle_sets(texts: pa.LargeStringArray) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its five-word shingles. Fewer words give one
    shingle of them all, no words an empty set."""
    words, counts = word_hashes(texts)
    k = WORDS_PER_SHINGLE
    rolled = np.zeros(max(len(words) - k + 1, 0), np.uint64)
    for i in range(k):
        rolled = rolled * _STEP + words[i:len(words) - k + 1 + i] if len(rolled) else rolled
    rolled = mixed(rolled).view(np.int64)
    sets, at = [], 0
    for count in counts.tolist():
        if count >= k:
            sets.append(np.unique(rolled[at:at + count - k + 1]))
        elif count:
            short = _U(count)
            with np.errstate(over="ignore"):
                for word in words[at:at + count]:
                    short = short * _STEP + word
            sets.append(mixed(np.array([short], np.uint64)).view(np.int64))
        else:
            sets.append(np.zeros(0, np.int64))
        at += count
    return sets
