"""Words of many texts at once, as integer codes into a vocabulary.

A word is a run of characters other than space and U+0009 to U+000D.
Working on codes lets an operator look at each distinct word once and do the
rest with array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once inside a task; a single longer text is handled alone and whole.
SLICE_BYTES = 4 << 20

#: Odd 64-bit multipliers for mixing hashes.
MIX_A = np.uint64(0x9E3779B97F4A7C15)
MIX_B = np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass
class Words:
    """`codes[offsets[i]:offsets[i + 1]]` are the words of text i, as places in `vocabulary`."""

    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def split_words(texts: pa.Array) -> Words:
    """Split texts into words; a null text has none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    lists = pc.ascii_split_whitespace(texts)
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    starts = lists.offsets.to_numpy().astype(np.int64)
    starts = starts - starts[0]
    # white space at an end leaves an empty string there
    real = pc.greater(pc.binary_length(encoded.dictionary), 0).to_numpy(zero_copy_only=False)
    if not real.all():
        kept = real[codes]
        before = np.concatenate(([0], np.cumsum(kept)))
        codes, starts = codes[kept], before[starts]
    return Words(starts, codes, encoded.dictionary)


def text_slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a column of texts into runs of rows that hold at most `most_bytes`, or one row."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + most_bytes, side="right")))
        yield texts.slice(at, to - at)
        at = to


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """64-bit hashes of strings; the same on every machine."""
    import xxhash

    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(s, seed) for s in strings.cast(pa.large_binary()).to_pylist()), np.uint64, len(strings))


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * MIX_A
    x = (x ^ (x >> np.uint64(29))) * MIX_B
    return x ^ (x >> np.uint64(32))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of `width` neighbouring word hashes."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * MIX_A + hashes[k : k + n]
    return scramble(out)
