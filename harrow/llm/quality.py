"""Quality classifier: ordinal regression on graded ratings.

One set of weights over a text's hashed features gives it a position on a scale, and
ordered thresholds cut the scale into grades: the chance of a grade above j is
``sigmoid(position - threshold[j])``. All grades share the weights, so a text between
two known grades is judged by its distance to both. The expected grade ranks texts,
and the chance of reaching a grade selects them. The model learns from a bounded sample
of rated documents and judges whole texts.

Defined cases: NULL or empty texts have only the features of an empty text; ratings
that are NULL are left out; with fewer than two grades to learn from, every text gets
the known grade (or the highest one); repeated rows are judged alike; an empty table
gives an empty result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harrow.llm.sampling import balanced_sample
from harrow.llm.text_features import BINS, Examples, collected_examples, descend, scored, sigmoid

#: Rated documents of each grade that the model learns from.
EXAMPLES_PER_GRADE = 1200
#: Grades from the two labels: 0 junk, 1 readable but toxic, 2 good.
GRADE = "CASE WHEN quality = 0 THEN 0 WHEN toxic = 1 THEN 1 WHEN quality = 1 AND toxic = 0 THEN 2 END"
TOP_GRADE = 2
#: A document is kept if its chance of a grade above 0 is at least this.
LEAST_CHANCE = 0.5
CHANCES = ["expected_grade", "above_lowest", "highest"]


class GradeScale:
    """Shared weights and ordered thresholds for grades 0 to ``top``."""

    def __init__(self, top: int):
        self.weights, self.first, self.gaps = np.zeros(BINS), np.full(1, -float(top - 1)), np.full(top - 1, np.log(2.0))

    def thresholds(self) -> np.ndarray:
        return self.first + np.concatenate([[0.0], np.cumsum(np.exp(self.gaps))])

    def above(self, positions: np.ndarray) -> np.ndarray:
        """Chance of a grade above j, for j from 0: one column each, falling from left to right."""
        return sigmoid(positions[:, None] - self.thresholds())

    def fit(self, texts: Examples, grades: np.ndarray, decay: float = 1e-4) -> GradeScale:
        top = len(self.gaps) + 1
        used = np.any([texts.telling(grades > j) for j in range(top)], axis=0)
        share = np.bincount(grades, minlength=top + 1)
        balance = 1 / (share[grades] * np.count_nonzero(share))

        def slopes() -> list[np.ndarray]:
            # With P(grade) = above[grade - 1] - above[grade], the log's slopes are simple sums.
            above = self.above(texts.scores(self.weights))
            edge = np.column_stack([np.ones(len(grades)), above, np.zeros(len(grades))])
            rows = np.arange(len(grades))
            upper, lower = edge[rows, grades], edge[rows, grades + 1]
            chance = np.maximum(upper - lower, 1e-12)
            by_upper, by_lower = upper * (1 - upper) / chance * balance, lower * (1 - lower) / chance * balance
            by_threshold = np.bincount(grades, by_upper, top + 2)[1 : top + 1] - np.bincount(grades + 1, by_lower, top + 2)[1 : top + 1]
            gaps = np.cumsum(by_threshold[::-1])[::-1][1:] * np.exp(self.gaps)
            return [texts.gradient(by_lower - by_upper) * used + decay * self.weights, by_threshold.sum(keepdims=True), gaps]

        descend([self.weights, self.first, self.gaps], slopes)
        return self


def graded_texts(docs: DataFrame, rated: DataFrame, grade: str = GRADE, top: int = TOP_GRADE) -> DataFrame:
    """doc_id, ``expected_grade``, and the chances ``above_lowest`` of any but the lowest
    grade and ``highest`` of the highest one.

    ``rated`` has doc_id, text and the columns of the SQL expression ``grade``, whose
    values run from 0 to ``top``.
    """
    known = rated.select("doc_id", "text", F.expr(grade).cast("int").alias("grade")).where("grade IS NOT NULL")
    texts, answers = collected_examples(balanced_sample(known, "doc_id", "grade", EXAMPLES_PER_GRADE), ["grade"])
    grades = answers.get("grade", np.full(1, top))
    if len(np.unique(grades)) < 2:
        only = int(grades[0])
        return docs.select("doc_id", *[F.lit(float(x)).alias(c) for c, x in zip(CHANCES, (only, only > 0, only == top))])
    scale = GradeScale(top).fit(texts, grades)

    def judge(bins: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
        above = scale.above(np.add.reduceat(scale.weights[bins], starts))
        return [above.sum(axis=1), above[:, 0], above[:, -1]]

    return scored(docs, judge, CHANCES, scale.weights != 0)
