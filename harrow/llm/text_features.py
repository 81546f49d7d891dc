"""Hashed features of whole texts, and linear models over them.

A text's features are the distinct words it holds, the first letters of longer words,
the runs of other signs, and how varied and how long it is. Each is hashed to one of
``BINS`` numbers; only presence counts, so one telling word weighs the same in a short
text and in a very long one. Models use only features that tell their classes apart in
a statistically sure way, since rare words would otherwise be learned by heart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from harrow.llm.word_arrays import WHITE_SPACE, Texts, chunks

BINS = 1 << 18
STEMS = (4, 5, 6, 7)
#: A feature is used if this many examples have it, and if the classes' shares of it
#: differ by this many standard errors.
LEAST_EXAMPLES = 5
LEAST_ERRORS = 4.0

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])


def text_features(texts: Texts, used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text end to end, and where each text's begin (with the end).

    ``used`` marks the features to return; how varied a text is always belongs to them.
    """
    lowered = Texts(_LOWER[texts.data], texts.bounds)
    starts, ends, first = lowered.spans(_LETTER[lowered.data])
    words = lowered.hashes(starts, ends)
    sign_starts, sign_ends, sign_first = lowered.spans(~_LETTER[lowered.data] & ~WHITE_SPACE[lowered.data])
    signs = lowered.hashes(sign_starts, sign_ends)
    count = len(texts.bounds) - 1
    owner_of = lambda firsts: np.repeat(np.arange(count), np.diff(firsts))
    owner = owner_of(first)
    parts = [(owner, words), (owner_of(sign_first), signs)]
    for letters in STEMS:
        long = np.flatnonzero(ends - starts > letters)
        parts.append((owner[long], lowered.hashes(starts[long], starts[long] + letters) ^ np.uint64(letters)))
    # How many different words a text has for its length, each on a coarse scale.
    distinct = np.unique(owner * (1 << 32) + (words >> np.uint64(32)).astype(np.int64)) >> 32
    varied, total = np.bincount(distinct, minlength=count), np.diff(first)
    form = np.round(8 * varied / np.maximum(total, 1)).astype(np.int64) * 32 + np.minimum(np.log2(total + 1), 12).astype(np.int64) // 3
    found = [np.arange(count) * BINS + BINS - 1024 + form]
    for whose, hashes in parts:
        bins = (hashes % np.uint64(BINS - 1024)).astype(np.int64)
        keep = slice(None) if used is None else used[bins]
        found.append((whose * BINS + bins)[keep])
    every = np.unique(np.concatenate(found))
    return (every % BINS).astype(np.int32), np.searchsorted(every, np.arange(count + 1) * BINS)


class Examples:
    """Feature rows held end to end, for fitting."""

    def __init__(self, rows: list[np.ndarray]):
        self.lengths = np.array([len(r) for r in rows])
        self.bins = np.concatenate(rows)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def __getitem__(self, rows: np.ndarray) -> Examples:
        return Examples([self.bins[self.starts[r] : self.starts[r] + self.lengths[r]] for r in rows])

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights[self.bins], self.starts)

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.bins, np.repeat(errors, self.lengths), BINS)

    def telling(self, truth: np.ndarray) -> np.ndarray:
        """Marks the features whose share of examples differs surely between two classes."""
        have = np.bincount(self.bins, minlength=BINS)
        true, n = self.gradient(truth.astype(float)), len(truth)
        yes, no, share = max(truth.sum(), 1), max(n - truth.sum(), 1), have / n
        errors = np.sqrt(share * (1 - share) * (1 / yes + 1 / no)) + 1e-9
        return (have >= LEAST_EXAMPLES) & (np.abs(true / yes - (have - true) / no) >= LEAST_ERRORS * errors)


def descend(parameters: list[np.ndarray], slopes, steps: int = 100, rate: float = 0.05) -> None:
    """Adam: moves ``parameters`` in place against the gradients that ``slopes()`` returns."""
    means, squares = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    for step in range(1, steps + 1):
        for p, m, s, g in zip(parameters, means, squares, slopes()):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def collected_examples(sample: DataFrame, answers: list[str]) -> tuple[Examples | None, dict[str, np.ndarray]]:
    """Features and integer answers of a bounded sample with columns doc_id, text and ``answers``."""

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in chunks(batch, "text"):
                bins, at = text_features(texts)
                rows = pa.array([bins[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary())
                yield pa.record_batch({"bins": rows} | {c: part[c].cast(pa.int32()) for c in answers})

    columns = ", ".join(["bins binary", *(f"{c} int" for c in answers)])
    rows = sorted(map(tuple, sample.select("text", *answers).mapInArrow(featured, columns).collect()))
    if not rows:
        return None, {}
    found = Examples([np.frombuffer(r[0], dtype=np.int32) for r in rows])
    return found, {c: np.array([r[i] for r in rows]) for i, c in enumerate(answers, 1)}


def scored(docs: DataFrame, score, columns: list[str], used: np.ndarray) -> DataFrame:
    """doc_id and double ``columns``, which ``score(bins, starts)`` computes for a chunk of
    texts from their ``used`` features."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in chunks(batch, "text"):
                bins, at = text_features(texts, used)
                yield pa.record_batch({"doc_id": part["doc_id"]} | dict(zip(columns, score(bins, at[:-1]))))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(judge, ", ".join([f"doc_id {kind}", *(f"{c} double" for c in columns)]))


def rows_where(docs: DataFrame, wanted, used: np.ndarray) -> DataFrame:
    """The rows of ``docs``, with all columns, for which ``wanted(bins, starts)`` is true."""
    text = docs.columns.index("text")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in chunks(batch, text):
                bins, at = text_features(texts, used)
                yield part.filter(pa.array(wanted(bins, at[:-1])))

    return docs.mapInArrow(choose, docs.schema)
