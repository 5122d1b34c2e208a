"""Words of many texts at once, as NumPy arrays over Arrow text buffers.

A word is a run of bytes other than space and the control characters 9 to 13;
bytes above 127 never are white space in UTF-8, so working on bytes finds the
same words as working on characters. Every function takes all texts of a batch
together: the per-text cost is a few array elements, not a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in pieces of about this many bytes, which keeps the work arrays small.
PIECE_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _byte_values(fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold_case:
        values[65:91] = values[97:123]
    return values


EXACT_BYTES = _byte_values(False)
FOLDED_BYTES = _byte_values(True)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    def run(base: int) -> np.ndarray:
        steps = np.full(length, base, dtype=np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return run(_MULTIPLIER), run(_INVERSE)


@dataclass
class Texts:
    """The bytes of several texts end to end; text i covers ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = EXACT_BYTES) -> np.ndarray:
        """A 64-bit hash of each span; equal bytes give equal hashes wherever they stand."""
        size = 1 << max(20, int(len(self.data)).bit_length())
        forward, back = _powers(size)
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(values[self.data] * forward[: len(self.data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        return per_text(flags, self.offsets)


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``flags`` between consecutive offsets."""
    sums = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


@dataclass
class Words:
    """Word spans of several texts; text i has the words ``first[i]:first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def find_words(texts: Texts, is_part: np.ndarray = ~IS_SPACE) -> Words:
    """The longest runs of bytes that ``is_part`` (256 flags) marks; runs end where a text ends."""
    inside = is_part[texts.data]
    edge = np.zeros(len(inside) + 1, dtype=bool)
    edge[texts.offsets] = True
    before = np.zeros(len(inside), dtype=bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.zeros(len(inside), dtype=bool)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def window_hashes(word_hashes: np.ndarray, first: np.ndarray, size: int, short_whole: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and where each text's runs begin.

    A text with fewer words has no run, or its whole word sequence as the only
    one if ``short_whole``; a text without words never has any.
    """
    counts = np.diff(first)
    runs = np.maximum(counts - size + 1, 0)
    begin = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], runs)
    hashes = np.full(len(at), size, dtype=np.uint64)
    for k in range(size):
        hashes = mix(hashes + word_hashes[at + k])
    short = np.flatnonzero((counts > 0) & (counts < size)) if short_whole else np.zeros(0, dtype=np.int64)
    if not len(short):
        return hashes, begin
    whole = counts[short].astype(np.uint64)
    for k in range(size - 1):
        more = counts[short] > k
        whole[more] = mix(whole[more] + word_hashes[first[short[more]] + k])
    hashes = np.insert(hashes, begin[short], whole)
    runs[short] = 1
    return hashes, np.concatenate([[0], np.cumsum(runs)])


def text_pieces(batch: pa.RecordBatch, column: str, size: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut a batch into pieces of about ``size`` bytes of text; a longer text is a piece of its own.

    A null text counts as empty.
    """
    texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + size, side="right")) - 1)
        yield batch.slice(at, to - at), Texts(whole[ends[at] : ends[to]], ends[at : to + 1] - ends[at])
        at = to
