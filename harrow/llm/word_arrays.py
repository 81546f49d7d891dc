"""Words of many texts as flat NumPy arrays, with 64-bit hashes.

A word is a maximal run of bytes other than ASCII white space (0x09-0x0D, 0x20).
Hashes come from prefix sums over the bytes, so the cost per byte is constant and
no Python string is made for a word. Equal words have equal hashes; different
words collide with a chance of about 2**-64 per pair. Sums modulo 2**64 would give some
long patterned words equal hashes, so words over ``LONG_WORD`` bytes get one of another kind.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

#: Bytes of text handled at once; a longer single text makes a chunk of its own.
CHUNK_BYTES = 2_000_000

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Patterns whose sums agree whatever the bytes' values are at least 1,024 bytes long.
LONG_WORD = 256

_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
_BYTE_VALUES = np.random.default_rng(2024).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and its inverse modulo 2**64, for i below ``n`` (``base`` is odd)."""
    held = _powers.get(base)
    if held is None or len(held[0]) < n:
        size = max(n, 1 << 16)
        both = []
        for b in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, b, dtype=np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        held = (both[0], both[1])
        if size <= 4 * CHUNK_BYTES:
            _powers[base] = held
    return held[0][:n], held[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(values: np.ndarray, base: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair, wherever it lies in ``values``."""
    up, down = powers(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive words."""
    at = np.arange(max(0, len(word_hashes) - n + 1))
    return passage_hashes(word_hashes, at, at + n)


def passage_hashes(word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the words from each start to each end."""
    return span_hashes(word_hashes, _WORD_BASE, starts, ends)


@dataclass
class Texts:
    """Bytes of several texts end to end; ``bounds`` has each text's start and the end."""

    data: np.ndarray
    bounds: np.ndarray

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Maximal runs of marked bytes within each text: starts, ends, and the
        index of the first run of each text (with the total at the end)."""
        n = len(self.data)
        if not n:
            none = np.zeros(0, dtype=np.int64)
            return none, none, np.zeros(len(self.bounds), dtype=np.int64)
        cut = np.zeros(n + 1, dtype=bool)
        cut[self.bounds] = True
        cut[1:n] |= inside[1:] != inside[:-1]
        cut[0] = cut[n] = True
        edges = np.flatnonzero(cut)
        run = inside[edges[:-1]]
        starts, ends = edges[:-1][run], edges[1:][run]
        return starts, ends, np.searchsorted(starts, self.bounds)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Byte starts and ends of all words, and the first word of each text."""
        return self.spans(~WHITE_SPACE[self.data])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = np.empty(len(starts), dtype=np.uint64)
        # Sums take 40 bytes for each byte of text, so a very long text is hashed part by part.
        at = 0
        while at < len(starts):
            to = max(at + 1, int(np.searchsorted(ends, starts[at] + CHUNK_BYTES)))
            low, high = starts[at], ends[to - 1]
            found[at:to] = span_hashes(_BYTE_VALUES[self.data[low:high]], _BYTE_BASE, starts[at:to] - low, ends[at:to] - low)
            at = to
        for i in np.flatnonzero(ends - starts > LONG_WORD):
            found[i] = xxh64_intdigest(self.data[starts[i] : ends[i]].tobytes())
        return found


def from_arrow(column: pa.Array) -> Texts:
    """The texts of an Arrow string or binary column; NULL counts as empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(whole[bounds[0] : bounds[-1]], bounds - bounds[0])


def chunks(batch: pa.RecordBatch, text: str | int, most: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Slices of ``batch`` of at most ``most`` text bytes (or one row), with their texts."""
    if not batch.num_rows:
        return
    bounds = from_arrow(batch[text]).bounds
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, side="right")) - 1)
        part = batch.slice(at, to - at)
        yield part, from_arrow(part[text])
        at = to
