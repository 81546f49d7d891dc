"""Language identification by a small convolutional network over bytes.

A text is cut into windows of ``WINDOW`` bytes. Filters of several widths slide over
the bytes of a window, each filter keeps its highest response, and a softmax layer
turns those into language probabilities. A text's languages are judged by the mean
log-probability over all of its windows. The network is trained in NumPy on a
bounded sample of labelled texts and applied to whole texts in Arrow batches.

A filter's response to a byte is a table look-up, so the first layer needs no
multiplication: a filter of width w adds up w entries.

Defined cases: NULL texts and texts without a letter get ``und`` with score 0;
without labelled texts to learn from, every text gets ``und``; repeated rows are
judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harrow.llm.sampling import balanced_sample
from harrow.llm.word_arrays import Texts, chunks

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
#: Labelled texts of each language, and windows of each text, that the network learns from.
TEXTS_PER_LANGUAGE = 400
WINDOWS_PER_TEXT = 4
UNKNOWN = "und"


def windows(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Fixed-length windows over the bytes of each text, and each window's text.

    A text's last window ends with the text, overlapping the one before; only a text
    shorter than a window is padded, with zero bytes.
    """
    lengths = np.diff(texts.bounds)
    counts = -(-lengths // WINDOW)
    owner = np.repeat(np.arange(len(lengths)), counts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    first = np.minimum(nth * WINDOW, np.maximum(lengths[owner] - WINDOW, 0))
    at = first[:, None] + np.arange(WINDOW)
    inside = at < lengths[owner][:, None]
    padded = np.append(texts.data, np.uint8(0))
    return padded[np.where(inside, at + texts.bounds[:-1][owner][:, None], len(texts.data))], owner


class ByteNetwork:
    """Byte filters of several widths, maximum over the window, softmax."""

    def __init__(self, languages: list[str], seed: int = 5):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.tables = {w: random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
        self.out = random.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), dtype=np.float32)

    def responses(self, data: np.ndarray, width: int) -> np.ndarray:
        """Filter responses at every position: (window, position, filter)."""
        n = data.shape[1] - width + 1
        total = self.tables[width][0][data[:, :n]]
        for i in range(1, width):
            total += self.tables[width][i][data[:, i : i + n]]
        return total

    def pooled(self, data: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """The highest response of each filter, not below 0, and where it was."""
        tops, places = [], {}
        for w in WIDTHS:
            r = self.responses(data, w)
            places[w] = r.argmax(axis=1)
            tops.append(np.take_along_axis(r, places[w][:, None, :], axis=1)[:, 0])
        return np.maximum(np.concatenate(tops, axis=1), 0), places

    def log_probabilities(self, data: np.ndarray) -> np.ndarray:
        tops = np.concatenate([self.responses(data, w).max(axis=1) for w in WIDTHS], axis=1)
        return _log_softmax(np.maximum(tops, 0) @ self.out + self.bias)

    def fit(self, data: np.ndarray, language: np.ndarray, passes: int = 12, batch: int = 64, rate: float = 0.01) -> None:
        """Adam on the cross-entropy; only the winning positions get a gradient."""
        random = np.random.default_rng(11)
        weights = [self.out, self.bias, *(self.tables[w] for w in WIDTHS)]
        means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for _ in range(passes):
            order = random.permutation(len(data))
            for at in range(0, len(order), batch):
                rows, truth = data[order[at : at + batch]], language[order[at : at + batch]]
                tops, places = self.pooled(rows)
                error = np.exp(_log_softmax(tops @ self.out + self.bias))
                error[np.arange(len(rows)), truth] -= 1
                error /= len(rows)
                back = (error @ self.out.T) * (tops > 0)
                slopes = [tops.T @ error, error.sum(axis=0)]
                for k, w in enumerate(WIDTHS):
                    slope = np.zeros_like(self.tables[w])
                    part = back[:, k * FILTERS : (k + 1) * FILTERS]
                    for i in range(w):
                        seen = np.take_along_axis(rows, places[w] + i, axis=1)
                        np.add.at(slope[i], (seen, np.arange(FILTERS)), part)
                    slopes.append(slope)
                step += 1
                for w, m, s, g in zip(weights, means, squares, slopes):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def trained_network(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> ByteNetwork | None:
    """A network fitted on a bounded sample of (doc_id, text, lang) rows; None without any."""
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    sample = balanced_sample(labelled, "doc_id", "lang", texts_per_language).select("text", "lang")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in chunks(batch, "text"):
                data, owner = windows(texts)
                count = np.bincount(owner, minlength=part.num_rows)
                nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
                apart = np.maximum(1, count // WINDOWS_PER_TEXT)[owner]
                keep = (nth % apart == 0) & (nth // apart < WINDOWS_PER_TEXT)
                langs = part["lang"].take(pa.array(owner[keep]))
                yield pa.record_batch({"window": pa.array([w.tobytes() for w in data[keep]], pa.binary()), "lang": langs})

    rows = sorted((r.lang, bytes(r.window)) for r in sample.mapInArrow(cut, "window binary, lang string").collect())
    languages = sorted({lang for lang, _ in rows})
    if not languages:
        return None
    network = ByteNetwork(languages)
    data = np.frombuffer(b"".join(w for _, w in rows), dtype=np.uint8).reshape(-1, WINDOW)
    network.fit(data, np.array([languages.index(lang) for lang, _ in rows]))
    return network


def predicted_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """doc_id, lang_pred and score (the mean window's probability of that language)."""
    rows = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in chunks(batch, "text", 250_000):
                names = np.full(part.num_rows, UNKNOWN, dtype=object)
                scores = np.zeros(part.num_rows)
                letters = part["letters"].to_numpy(zero_copy_only=False).astype(bool)
                if network is not None and letters.any():
                    totals = np.zeros((part.num_rows, len(network.languages)))
                    data, owner = windows(texts)
                    for at in range(0, len(data), 128):
                        np.add.at(totals, owner[at : at + 128], network.log_probabilities(data[at : at + 128]))
                    mean = totals / np.maximum(np.bincount(owner, minlength=part.num_rows), 1)[:, None]
                    best = mean.argmax(axis=1)
                    names[letters] = np.array(network.languages, dtype=object)[best][letters]
                    scores[letters] = np.exp(mean[np.arange(len(best)), best])[letters]
                yield pa.record_batch({
                    "doc_id": part["doc_id"], "lang_pred": pa.array(names, pa.string()), "score": pa.array(np.clip(scores, 0, 1)),
                })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(judge, f"doc_id {kind}, lang_pred string, score double")


def identified_languages(docs: DataFrame, held_out: str) -> DataFrame:
    """Predicts the language of every text, learning only from rows where the SQL
    condition ``held_out`` is false."""
    network = trained_network(docs.where(f"NOT ({held_out})").select("doc_id", "text", "lang"))
    marked = predicted_languages(docs, network)
    return marked.select("doc_id", F.expr(held_out).alias("held_out"), "lang_pred", "score")
