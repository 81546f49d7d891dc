"""Modelling rows, the repeatable train/test split and the fitted feature encoding.

Features, in vector order: the standardized numeric columns (training mean and
population standard deviation, a zero deviation read as 1), then for each
categorical column one indicator per training level except the first, levels
sorted by code point. A level not seen in training fails the transform.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.functions import nan_to_null

NUMERIC = ["crop_year", "rainfall_mm", "pesticides_tonnes", "avg_temp"]
CATEGORICAL = ["area", "item"]
LABEL = "yield_hg_ha"
KEY = "row_index"


def modelling_rows(crop: DataFrame) -> DataFrame:
    """Rows with every feature and the label present (NaN as missing); of rows
    equal in all columns but ``row_index``, only the lowest ``row_index``."""
    cols = [*CATEGORICAL, "crop_year", "rainfall_mm", "pesticides_tonnes", "avg_temp", LABEL]
    clean = crop.select(
        KEY, *[nan_to_null(c).alias(c) if c in ("rainfall_mm", "pesticides_tonnes", "avg_temp") else F.col(c) for c in cols]
    ).dropna(subset=cols)
    return clean.groupBy(*cols).agg(F.min(KEY).alias(KEY)).select(KEY, *cols)


def test_flag(key: Column | str, fraction: float = 0.2, seed: int = 0) -> Column:
    """True for a test row: the first 8 hex digits of md5('<seed>:<key>'), read
    as an unsigned 32-bit number, fall below ``fraction * 2**32``.

    The flag depends only on the key, so the split does not change with
    partitioning, row order or cluster size.
    """
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return bucket < F.lit(int(fraction * 2**32))


def train_test_split(df: DataFrame, key: str = KEY, fraction: float = 0.2, seed: int = 0) -> DataFrame:
    """Adds ``is_test`` (see ``test_flag``)."""
    return df.withColumn("is_test", test_flag(key, fraction, seed))


@dataclass(frozen=True)
class FittedFeatures:
    """Training statistics and levels; turns raw rows into feature vectors."""

    numeric: tuple[tuple[str, float, float], ...]  # (column, mean, deviation)
    categorical: tuple[tuple[str, tuple[str, ...]], ...]  # (column, sorted levels)

    @staticmethod
    def fit(train: DataFrame, numeric: list[str] = NUMERIC, categorical: list[str] = CATEGORICAL) -> FittedFeatures:
        """Means, population deviations and sorted levels of the training rows."""
        row = train.agg(
            *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(numeric)],
            *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(numeric)],
        ).first()
        stats = tuple(
            (c, float(row[f"m{i}"]), float(row[f"s{i}"]) if row[f"s{i}"] else 1.0)
            for i, c in enumerate(numeric)
        )
        level_rows = (
            train.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("level")) for c in categorical])))
            .distinct()
            .collect()
        )
        levels = tuple(
            (c, tuple(sorted((r["level"] for r in level_rows if r["column"] == c), key=lambda s: s.encode("utf-8"))))
            for c in categorical
        )
        return FittedFeatures(stats, levels)

    def names(self) -> list[str]:
        """Feature names in vector order."""
        return [c for c, _, _ in self.numeric] + [
            f"{c}={level}" for c, levels in self.categorical for level in levels[1:]
        ]

    def scaled(self, column: str) -> Column:
        for c, mean, dev in self.numeric:
            if c == column:
                return (F.col(c).cast("double") - F.lit(mean)) / F.lit(dev)
        raise KeyError(column)

    def with_places(self, df: DataFrame) -> DataFrame:
        """Adds ``<column>_place``, the number of each categorical value among the training
        levels from 0, NULL if training did not see it.

        The levels are looked up with a join, so the plan does not grow with them, and Spark
        broadcasts them only if they are few.
        """
        for c, levels in self.categorical:
            table = df.sparkSession.createDataFrame(list(zip(levels, range(len(levels)))), f"level string, {c}_place int")
            df = df.join(table, F.col(c) == F.col("level"), "left").drop("level")
        return df

    def _runs(self, column: str) -> list[Column]:
        """The indicators of the kept levels in three arrays: zeros, the 1 if the level is kept, zeros."""
        unseen = F.raise_error(F.lit(f"unseen {column} level")).cast("int")
        place, kept = F.coalesce(f"{column}_place", unseen), len(dict(self.categorical)[column]) - 1
        zeros = lambda n: F.array_repeat(F.lit(0.0), n)
        return [zeros(place - 1), F.array_repeat(F.lit(1.0), (place > 0).cast("int")), zeros(F.lit(kept) - place)]

    def indicators(self, column: str) -> Column:
        """Indicator array over the kept levels, given ``with_places``; an unseen level (or NULL) fails the job."""
        return F.concat(*self._runs(column))

    def known(self, column: str) -> Column:
        """True when ``column`` holds a training level, given ``with_places``."""
        return F.col(f"{column}_place").isNotNull()

    def features(self) -> Column:
        """The feature vector as ``array<double>``, given ``with_places``.

        It is put together in one step, since with many levels copying its entries takes most of the time.
        """
        return F.concat(F.array(*[self.scaled(c) for c, _, _ in self.numeric]), *[run for c, _ in self.categorical for run in self._runs(c)])

    def to_json(self) -> str:
        return json.dumps({"numeric": self.numeric, "categorical": self.categorical})

    @staticmethod
    def from_json(text: str) -> FittedFeatures:
        d = json.loads(text)
        return FittedFeatures(
            tuple((c, float(m), float(s)) for c, m, s in d["numeric"]),
            tuple((c, tuple(levels)) for c, levels in d["categorical"]),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Writes the parameters as a one-row JSON dataset at ``path`` (a new folder)."""
        spark.createDataFrame([(self.to_json(),)], "params string").coalesce(1).write.mode("errorifexists").json(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> FittedFeatures:
        return FittedFeatures.from_json(spark.read.json(path).first()["params"])


def split_rows(crop: DataFrame) -> DataFrame:
    """Modelling rows with their ``is_test`` flag."""
    return train_test_split(modelling_rows(crop))
