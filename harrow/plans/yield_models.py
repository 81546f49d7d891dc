"""Crop yield models: split, encode, fit, compare, save and score.

Modelling rows are the complete, de-duplicated crop observations; 20% are
held out by a hash of ``row_index``. Scaling and encoding are fitted on the
training rows only and applied to both sides. Five regressors (least
squares, lasso, ridge, a deep tree and 5-nearest neighbours) are compared on
the held-out rows; the tree is the production model, saved with its feature
encoding and used to score submitted requests.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harrow.ml.features import (
    CATEGORICAL,
    KEY,
    LABEL,
    NUMERIC,
    FittedFeatures,
    split_rows,
)
from harrow.ml.knn import knn_predict
from harrow.ml.linear import LinearModel, encoded_moments, lasso, least_squares, ridge
from harrow.ml.metrics import regression_metrics
from harrow.ml.tree import RegressionTree, fit_tree, predict_tree
from harrow.sources.sinks import write_table
from harrow.sources.storage import checkpointed, job_dir
from harrow.sources.tables import read_table

#: Vector entries that one task puts together.
TASK_ENTRIES = 2**26

SCALED_NAMES = {
    "crop_year": "crop_year_scaled",
    "rainfall_mm": "rainfall_scaled",
    "pesticides_tonnes": "pesticides_scaled",
    "avg_temp": "temp_scaled",
}


@dataclass
class Prepared:
    """Modelling rows (checkpointed) and the fitted encoding."""

    rows: DataFrame  # row_index, is_test, raw features, label, scaled columns
    encoding: FittedFeatures

    @property
    def train(self) -> DataFrame:
        return self.rows.where(~F.col("is_test"))

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("is_test"))

    def placed(self) -> DataFrame:
        """All rows with the places of their levels, dealt to tasks by the length of their vectors:
        the rows are short, but each becomes a long vector."""
        tasks = -(-self.rows.count() * len(self.encoding.names()) // TASK_ENTRIES)
        rows = self.encoding.with_places(self.rows)
        return rows.repartition(tasks) if tasks > 1 else rows

    def with_features(self, rows: DataFrame) -> DataFrame:
        """Adds the feature vector ``features``; its length is that of the encoding, so it is not stored."""
        return self.encoding.with_places(rows).select(*rows.columns, self.encoding.features().alias("features"))


def prepare(crop: DataFrame) -> Prepared:
    """Split, fit the encoding on training rows and scale every modelling row."""
    return prepare_split(split_rows(crop))


def prepare_split(rows: DataFrame) -> Prepared:
    """Fits the encoding on the rows whose ``is_test`` is false and scales all rows."""
    rows = checkpointed(rows)
    encoding = FittedFeatures.fit(rows.where(~F.col("is_test")))
    scaled = rows.select(
        KEY,
        "is_test",
        *CATEGORICAL,
        *NUMERIC,
        LABEL,
        F.col(LABEL).cast("double").alias("label"),
        *[encoding.scaled(c).alias(SCALED_NAMES[c]) for c in NUMERIC],
    )
    return Prepared(checkpointed(scaled), encoding)


def prepare_sides(train: DataFrame, test: DataFrame) -> Prepared:
    """Prepares both sides of a split. Test rows whose area or item no training row has cannot be encoded and are left out."""
    known = reduce(lambda df, c: df.join(train.select(c).distinct(), c, "left_semi"), CATEGORICAL, test).select(train.columns)
    return prepare_split(train.withColumn("is_test", F.lit(False)).unionByName(known.withColumn("is_test", F.lit(True))))


def _prepared(spark: SparkSession, data_dir: str) -> Prepared:
    return prepare(read_table(spark, data_dir, "crop_yield"))


def yield_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each modelling row with its test flag."""
    return split_rows(read_table(spark, data_dir, "crop_yield")).select(KEY, "is_test")


def yield_standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four numeric features standardized with training statistics."""
    p = _prepared(spark, data_dir)
    return p.rows.select(KEY, "is_test", *SCALED_NAMES.values())


def yield_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-first indicator vectors of area and crop."""
    p = _prepared(spark, data_dir)
    vectors = [p.encoding.indicators(c).alias(f"{c}_vector") for c in CATEGORICAL]
    return p.placed().select(KEY, "is_test", *vectors)


def yield_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model input: one feature vector per row, the label apart.

    The feature names, in vector order, travel with the ``features`` column
    as its metadata entry ``feature_names``.
    """
    p = _prepared(spark, data_dir)
    names = p.encoding.names()
    return p.placed().select(
        KEY, "is_test", p.encoding.features().alias("features", metadata={"feature_names": names}), "label"
    )


def feature_names(spark: SparkSession, data_dir: str) -> list[str]:
    """Names of the feature vector's entries, in order."""
    return _prepared(spark, data_dir).encoding.names()


def yield_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """(position, feature): the name of each entry of the feature vector, from 0."""
    train = split_rows(read_table(spark, data_dir, "crop_yield")).where(~F.col("is_test"))
    parts = F.array(*[F.struct(F.lit(i).alias("part"), F.lit(c).alias("name"), F.col(c).alias("level")) for i, c in enumerate(CATEGORICAL)])
    levels = train.select(F.inline(parts)).distinct()
    nth = F.row_number().over(Window.partitionBy("part").orderBy("level"))
    kept = levels.withColumn("nth", nth).where("nth > 1").select("part", "nth", F.concat("name", F.lit("="), "level").alias("feature"))
    numeric = spark.createDataFrame([(-1, i, c) for i, c in enumerate(NUMERIC)], "part int, nth int, feature string")
    # One row per name, so the window over all of them stays small.
    place = (F.row_number().over(Window.orderBy("part", "nth")) - 1).alias("position")
    return numeric.union(kept).select(place, "feature").orderBy("position")


LINEAR_FITS = {
    "Linear Regression": least_squares,
    "Lasso": lambda m: lasso(m, 1.0),
    "Ridge": lambda m: ridge(m, 1.0),
}


def training_moments(p: Prepared):
    """Normal equations of the training rows, from the scaled and raw columns."""
    return encoded_moments(p.train, list(SCALED_NAMES.values()), list(p.encoding.categorical), "label")


def _linear_predictions(p: Prepared, model: LinearModel) -> DataFrame:
    return model.predict(p.test, list(SCALED_NAMES.values()), list(p.encoding.categorical)).select("label", "prediction")


def _linear(p: Prepared, name: str) -> LinearModel:
    return LINEAR_FITS[name](training_moments(p))


def yield_linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients (minimum norm) and intercept."""
    p = _prepared(spark, data_dir)
    return _linear(p, "Linear Regression").table(spark, p.encoding.names())


def yield_lasso_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso coefficients with penalty weight 1."""
    p = _prepared(spark, data_dir)
    return _linear(p, "Lasso").table(spark, p.encoding.names())


def yield_ridge_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge coefficients with penalty weight 1."""
    p = _prepared(spark, data_dir)
    return _linear(p, "Ridge").table(spark, p.encoding.names())


def yield_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE and R-squared of least squares on the held-out rows."""
    p = _prepared(spark, data_dir)
    model = _linear(p, "Linear Regression")
    scored = _linear_predictions(p, model)
    return regression_metrics(scored, "label", "prediction").select(
        F.lit("Linear Regression").alias("model"), "test_rows", "mae", "r2"
    )


RAW_COLUMNS = [KEY, *CATEGORICAL, *NUMERIC]


def _tree_predictions(p: Prepared, **given) -> tuple[RegressionTree, DataFrame]:
    model = fit_tree(p.train.select(*RAW_COLUMNS, LABEL, "label"), p.encoding, **given)
    return model, predict_tree(model, p.test.select(*RAW_COLUMNS, LABEL, "label"))


def yield_tree_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deep regression tree predictions for the held-out rows."""
    _, scored = _tree_predictions(_prepared(spark, data_dir))
    return scored.select(KEY, LABEL, "prediction")


def neighbour_options(encoding: FittedFeatures) -> dict:
    """How the neighbour search reads prepared rows."""
    return {
        "numeric": list(SCALED_NAMES.values()), "block": CATEGORICAL,
        "first_levels": {c: levels[0] for c, levels in encoding.categorical}, "key": KEY, "label": "label",
    }


def _knn(p: Prepared, exact: bool) -> DataFrame:
    preds = knn_predict(p.train, p.test, k=5, exact=exact, **neighbour_options(p.encoding))
    return p.test.select(KEY, LABEL).join(preds, KEY)


def yield_knn_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 5-nearest-neighbour predictions for the held-out rows."""
    return _knn(_prepared(spark, data_dir), exact=True)


def yield_knn_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5-nearest-neighbour predictions (first candidates found)."""
    return _knn(_prepared(spark, data_dir), exact=False)


MODELS = [*LINEAR_FITS, "Decision Tree", "KNN"]


def model_scores(p: Prepared) -> DataFrame:
    """(model, test_rows, mae, r2) of all five regressors, fitted on the training rows."""
    m = training_moments(p)
    scored = []
    for name, fit in LINEAR_FITS.items():
        scored.append(_linear_predictions(p, fit(m)).select(F.lit(name).alias("model"), "label", "prediction"))
    _, tree_scored = _tree_predictions(p)
    scored.append(tree_scored.select(F.lit("Decision Tree").alias("model"), "label", "prediction"))
    knn = _knn(p, exact=True)
    scored.append(knn.select(F.lit("KNN").alias("model"), F.col(LABEL).cast("double").alias("label"), "prediction"))
    union = scored[0]
    for s in scored[1:]:
        union = union.unionByName(s)
    return regression_metrics(union, "label", "prediction", ["model"])


def yield_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five regressors fitted on one split, ranked by held-out R-squared."""
    return model_scores(_prepared(spark, data_dir)).select("model", "mae", "r2").orderBy(F.col("r2").desc_nulls_last())


def yield_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end: clean, split, encode, fit the tree, predict the held-out rows."""
    _, scored = _tree_predictions(_prepared(spark, data_dir))
    return scored.select(KEY, LABEL, F.col("prediction").alias("predicted_yield"))


def save_model(spark: SparkSession, encoding: FittedFeatures, tree: RegressionTree, path: str) -> None:
    """Saves the feature encoding and the fitted tree under ``path`` (a new folder)."""
    encoding.save(spark, f"{path}/features")
    tree.save(f"{path}/tree")


def load_model(spark: SparkSession, path: str) -> tuple[FittedFeatures, RegressionTree]:
    """Loads what ``save_model`` wrote."""
    encoding = FittedFeatures.load(spark, f"{path}/features")
    return encoding, RegressionTree.load(spark, f"{path}/tree", encoding)


def yield_model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saves encoding and tree, loads them in a new session and compares predictions."""
    p = _prepared(spark, data_dir)
    tree, before = _tree_predictions(p)
    path = f"{job_dir(spark, 'models')}/yield-{uuid.uuid4().hex}"
    save_model(spark, p.encoding, tree, path)
    fresh = spark.newSession()
    _, loaded = load_model(fresh, path)
    after = predict_tree(loaded, p.test.select(*RAW_COLUMNS), output="prediction_after")
    return before.select(KEY, F.col("prediction").alias("prediction_before")).join(
        after.select(KEY, "prediction_after"), KEY
    )


def _missing_checks() -> list:
    """(condition, reason) for every feature a request may lack."""
    floats = ("rainfall_mm", "pesticides_tonnes", "avg_temp")
    return [
        *[(F.col(c).isNull() | F.isnan(F.col(c)), f"missing {c}") for c in floats],
        *[(F.col(c).isNull(), f"missing {c}") for c in ("crop_year", "area", "item")],
    ]


def score_requests(requests: DataFrame, encoding: FittedFeatures, tree: RegressionTree) -> tuple[DataFrame, DataFrame]:
    """(predictions for every request, rejected requests with their reasons).

    A request with a missing feature or an area or crop unknown to training
    gets a NULL prediction and a reject reason; it does not stop the job.
    Rejected rows are scored with placeholder values (the first level of each
    category, zeros) and their prediction masked, so valid and rejected
    requests stay in one pass without a join.
    """
    checks = _missing_checks() + [(~encoding.known(c), f"unknown {c}") for c in CATEGORICAL]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(reason)) for cond, reason in checks]))
    flagged = encoding.with_places(requests).withColumn("reject_reasons", reasons)
    valid = F.size("reject_reasons") == 0
    levels = dict(encoding.categorical)
    placeholders = flagged.select(
        "request_id",
        "reject_reasons",
        *[F.when(valid, F.col(c)).otherwise(F.lit(levels[c][0])).alias(c) for c in CATEGORICAL],
        *[F.when(valid, F.col(c).cast("double")).otherwise(F.lit(0.0)).alias(c) for c in NUMERIC],
    )
    scored = predict_tree(tree, placeholders, output="__prediction")
    predictions = scored.select(
        "request_id", F.when(F.size("reject_reasons") == 0, F.col("__prediction")).alias("predicted_yield")
    )
    rejects = flagged.where(F.size("reject_reasons") > 0).select(
        "request_id", F.array_join("reject_reasons", "; ").alias("reason")
    )
    return predictions, rejects


def yield_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicts every submitted request with the saved encoding and tree.

    Rejected requests are written to the table ``yield_rejects`` and the
    predictions to ``yield_predictions``.
    """
    p = _prepared(spark, data_dir)
    tree, _ = _tree_predictions(p)
    path = f"{job_dir(spark, 'models')}/yield-{uuid.uuid4().hex}"
    save_model(spark, p.encoding, tree, path)
    encoding, loaded = load_model(spark, path)
    predictions, rejects = score_requests(read_table(spark, data_dir, "yield_requests"), encoding, loaded)
    write_table(spark, rejects, "yield_rejects", source=data_dir)
    return write_table(spark, predictions, "yield_predictions", source=data_dir)
