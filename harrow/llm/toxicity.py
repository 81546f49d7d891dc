"""Toxicity filter: a chain of linear classifiers.

The categories are predicted one after the other. Each classifier sees a text's
hashed features and the probabilities of all categories before its own. While the
chain is trained, those probabilities come from models that had not seen the text
(out-of-fold), so later classifiers learn from errors of the size they will meet.
The chain learns from a bounded sample of labelled documents and judges whole texts.

Defined cases: NULL or empty texts have only the features of an empty text; labels
that are NULL are left out; without labels of both kinds a category is never
predicted; repeated rows are judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harrow.llm.sampling import balanced_sample
from harrow.llm.text_features import (
    BINS, Examples, collected_examples, descend, rows_where, scored, sigmoid,
)

#: Categories in the order of the chain, as SQL conditions on the labels.
CATEGORIES = {"junk": "quality = 0", "toxic": "toxic = 1"}
#: Labelled documents of each combination of categories that the chain learns from.
EXAMPLES_PER_KIND = 1200
FOLDS = 3
#: A document is toxic above this probability.
THRESHOLD = 0.5


class Link:
    """One classifier: weights for text features, for earlier probabilities, and a bias."""

    def __init__(self, earlier: int):
        self.weights, self.extra, self.bias = np.zeros(BINS), np.zeros(earlier), np.zeros(1)

    def fit(self, texts: Examples, earlier: np.ndarray, truth: np.ndarray, decay: float = 1e-4) -> Link:
        if len(np.unique(truth)) < 2:
            self.bias[:] = 20.0 if truth.all() and len(truth) else -20.0
            return self
        used = texts.telling(truth)
        balance = np.where(truth, 0.5 / truth.mean(), 0.5 / (1 - truth.mean())) / len(truth)

        def slopes() -> list[np.ndarray]:
            errors = (sigmoid(self.score(texts.scores(self.weights), earlier)) - truth) * balance
            return [texts.gradient(errors) * used + decay * self.weights, earlier.T @ errors, errors.sum(keepdims=True)]

        descend([self.weights, self.extra, self.bias], slopes)
        return self

    def score(self, text_scores: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return text_scores + earlier @ self.extra + self.bias


def content_folds(texts: Examples, folds: int) -> np.ndarray:
    """The fold of each text, chosen by its features: copies share one, so none is judged by a model that saw another."""
    ends = texts.starts + texts.lengths
    return np.array([zlib.crc32(texts.bins[a:b].tobytes()) % folds for a, b in zip(texts.starts, ends)], dtype=np.int64)


def fitted_chain(texts: Examples, truths: list[np.ndarray], folds: int = FOLDS) -> list[Link]:
    links, earlier = [], np.zeros((len(texts.lengths), 0))
    fold = content_folds(texts, folds)
    for truth in truths:
        links.append(Link(earlier.shape[1]).fit(texts, earlier, truth))
        unseen = np.zeros(len(truth))
        for f in range(folds) if len(links) < len(truths) else ():
            inside, outside = np.flatnonzero(fold == f), np.flatnonzero(fold != f)
            if len(inside) and len(outside):
                link = Link(earlier.shape[1]).fit(texts[outside], earlier[outside], truth[outside])
                unseen[inside] = sigmoid(link.score(texts[inside].scores(link.weights), earlier[inside]))
        earlier = np.column_stack([earlier, unseen])
    return links


def toxicity_chain(labelled: DataFrame, categories: dict[str, str] = CATEGORIES) -> list[Link]:
    """The fitted chain. ``labelled`` has doc_id, text and the label columns that
    ``categories`` names; the result is empty if none of its rows is fully labelled."""
    marks = {f"is_{c}": F.expr(condition).cast("int") for c, condition in categories.items()}
    marked = labelled.select("doc_id", "text", *[v.alias(k) for k, v in marks.items()]).dropna(subset=list(marks))
    kind = F.concat(*[F.col(m).cast("string") for m in marks])
    sample = balanced_sample(marked.withColumn("kind", kind), "doc_id", "kind", EXAMPLES_PER_KIND)
    texts, truths = collected_examples(sample, list(marks))
    return fitted_chain(texts, [truths[m] == 1 for m in marks]) if texts else []


def probabilities(links: list[Link], categories: int, bins: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Each category's probability for texts given by their features; 0 without a chain."""
    found = np.zeros((len(starts), 0))
    for link in links:
        score = link.score(np.add.reduceat(link.weights[bins], starts), found)
        found = np.column_stack([found, sigmoid(score)])
    return list(found.T) if links else [np.zeros(len(starts))] * categories


def used_features(links: list[Link]) -> np.ndarray:
    return np.any([link.weights != 0 for link in links] or [np.zeros(BINS, dtype=bool)], axis=0)


def toxicity_scores(docs: DataFrame, labelled: DataFrame, categories: dict[str, str] = CATEGORIES) -> DataFrame:
    """doc_id and, for each category, its probability as a column of that name."""
    links = toxicity_chain(labelled, categories)
    return scored(docs, lambda bins, starts: probabilities(links, len(categories), bins, starts), list(categories), used_features(links))


def non_toxic_documents(docs: DataFrame, labelled: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose probability of the last category is at most ``threshold``."""
    links = toxicity_chain(labelled)
    clean = lambda bins, starts: probabilities(links, len(CATEGORIES), bins, starts)[-1] <= threshold
    return rows_where(docs, clean, used_features(links))
