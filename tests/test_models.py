"""Regression fits checked against NumPy on the collected training rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from harrow.ml.features import FittedFeatures
from harrow.plans import yield_models


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def prepared(request, spark, sf001, odd):
    folder = sf001 if request.param == "sf0.01" else odd
    return yield_models.prepare(spark.read.parquet(f"{folder}/crop_yield.parquet"))


@pytest.fixture(scope="module")
def arrays(prepared):
    train = prepared.with_features(prepared.train).select("row_index", "features", "label").orderBy("row_index").collect()
    test = prepared.with_features(prepared.test).select("row_index", "features", "label").orderBy("row_index").collect()
    as_np = lambda rows: (
        np.array([r["row_index"] for r in rows]),
        np.array([r["features"] for r in rows], dtype=float),
        np.array([r["label"] for r in rows], dtype=float),
    )
    return as_np(train), as_np(test)


def _centered(x, y):
    return x - x.mean(axis=0), y - y.mean()


def test_split_is_about_a_fifth(prepared):
    n = prepared.rows.count()
    share = prepared.test.count() / n
    assert 0.15 < share < 0.25


def test_knn_matches_brute_force(spark, prepared, arrays):
    (train_key, train_x, train_y), (test_key, test_x, _) = arrays
    got = {r["row_index"]: r["prediction"] for r in yield_models._knn(prepared, exact=True).collect()}
    assert set(got) == set(test_key.tolist())
    for key, q in zip(test_key, test_x):
        d2 = ((train_x - q) ** 2).sum(axis=1)
        order = np.lexsort((train_key, d2))[:5]
        assert got[key] == pytest.approx(train_y[order].mean(), rel=1e-9)


def test_knn_approx_within_allowance(spark, prepared):
    exact = {r["row_index"]: r for r in yield_models._knn(prepared, exact=True).collect()}
    approx = {r["row_index"]: r for r in yield_models._knn(prepared, exact=False).collect()}
    assert set(exact) == set(approx)
    same = sum(abs(approx[k]["prediction"] - exact[k]["prediction"]) <= 1e-9 * abs(exact[k]["prediction"]) for k in exact)
    assert same >= 0.9 * len(exact)
    mae = lambda rows: np.mean([abs(r["yield_hg_ha"] - r["prediction"]) for r in rows.values()])
    assert mae(approx) <= 1.1 * mae(exact)


def test_tree_quality_and_range(spark, prepared, arrays):
    (_, _, train_y), _ = arrays
    _, scored = yield_models._tree_predictions(prepared)
    rows = scored.select("label", "prediction").collect()
    y = np.array([r["label"] for r in rows])
    p = np.array([r["prediction"] for r in rows])
    r2 = 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert r2 >= 0.9
    assert p.min() >= train_y.min() and p.max() <= train_y.max()


def test_saved_model_predicts_the_same(spark, sf001):
    rows = yield_models.yield_model_save_load(spark, sf001).collect()
    assert rows and all(r["prediction_before"] == r["prediction_after"] for r in rows)


def test_scaling_and_one_hot(spark):
    train = spark.createDataFrame([(1.0, "b"), (3.0, "a"), (3.0, "c")], "x double, c string")
    enc = FittedFeatures.fit(train, numeric=["x"], categorical=["c"])
    got = enc.with_places(spark.createDataFrame([(1.0, "a"), (3.0, "b"), (3.0, "c")], "x double, c string")).select(
        "c", enc.scaled("x").alias("s"), enc.indicators("c").alias("v")
    ).orderBy("c").collect()
    mean, dev = 7 / 3, np.std([1.0, 3.0, 3.0])
    assert [r["s"] for r in got] == pytest.approx([(1 - mean) / dev, (3 - mean) / dev, (3 - mean) / dev])
    assert [r["v"] for r in got] == [[0.0, 0.0], [1.0, 0.0], [0.0, 1.0]]
    assert enc.names() == ["x", "c=b", "c=c"]


def test_vector_is_put_together_in_one_step(spark):
    """With thousands of levels, each further copy of the entries would take as long as all other work."""
    rows = spark.createDataFrame([(1.0, "a", "u"), (1.0, "b", "u"), (1.0, "c", "u")], "x double, c string, d string")
    enc = FittedFeatures.fit(rows, ["x"], ["c", "d"])
    got = enc.with_places(rows).select("c", enc.features().alias("v")).orderBy("c").collect()
    assert [r["v"] for r in got] == [[0.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]]
    assert str(enc.features()).count("concat(") == 1


def test_unseen_level_fails_the_transform(spark):
    enc = FittedFeatures.fit(spark.createDataFrame([(1.0, "a"), (2.0, "b")], "x double, c string"), ["x"], ["c"])
    with pytest.raises(Exception, match="unseen c level"):
        enc.with_places(spark.createDataFrame([(1.0, "z")], "x double, c string")).select(enc.features()).collect()


def test_scoring_rejects_and_predicts(spark, prepared):
    tree, scored = yield_models._tree_predictions(prepared)
    enc = prepared.encoding
    sample = prepared.test.orderBy("row_index").select("row_index", "area", "item", "crop_year", "rainfall_mm",
                                                        "pesticides_tonnes", "avg_temp").first()
    area, item = sample["area"], sample["item"]
    # made-up requests: one equal to a test row, one unknown area, one upper-cased crop, one missing value
    requests = spark.createDataFrame(
        [
            (1, area, item, sample["crop_year"], sample["rainfall_mm"], sample["pesticides_tonnes"], sample["avg_temp"]),
            (2, "Nowhere", item, 2000, 1.0, 1.0, 1.0),
            (3, area, item.upper(), 2000, 1.0, 1.0, 1.0),
            (4, area, item, 2000, None, 1.0, 1.0),
        ],
        "request_id long, area string, item string, crop_year int, rainfall_mm double, pesticides_tonnes double, avg_temp double",
    )
    preds, rejects = yield_models.score_requests(requests, enc, tree)
    got = {r["request_id"]: r["predicted_yield"] for r in preds.collect()}
    expected = scored.where(F.col("row_index") == sample["row_index"]).first()["prediction"]
    assert got[1] == expected and got[2] is None and got[3] is None and got[4] is None
    reasons = {r["request_id"]: r["reason"] for r in rejects.collect()}
    assert reasons == {2: "unknown area", 3: "unknown item", 4: "missing rainfall_mm"} or item.upper() == item


def test_feature_matrix_carries_feature_names(spark, sf001, prepared):
    df = yield_models.yield_feature_matrix(spark, sf001)
    names = df.schema["features"].metadata["feature_names"]
    assert names == prepared.encoding.names()
    assert names[:4] == ["crop_year", "rainfall_mm", "pesticides_tonnes", "avg_temp"]
    assert len(names) == len(df.first()["features"])


def test_long_vectors_are_spread_over_tasks(prepared, monkeypatch):
    entries = prepared.rows.count() * len(prepared.encoding.names())
    monkeypatch.setattr(yield_models, "TASK_ENTRIES", entries // 20)
    spread = prepared.placed().select(prepared.encoding.features().alias("features"), F.spark_partition_id().alias("task"))
    sizes = [r["count"] for r in spread.groupBy("task").count().collect()]
    assert sum(sizes) == prepared.rows.count() and len(sizes) >= 20


def test_column_sums_equal_those_of_the_vectors(prepared, arrays):
    (_, x, y), _ = arrays
    m = yield_models.training_moments(prepared)
    z, levels, y = np.column_stack([np.ones(len(y)), x[:, m.narrow]]), x[:, m.wide], y - y.mean()
    for got, want in [
        (m.zz, z.T @ z), (m.zy, z.T @ y), (m.sums, levels.T @ z), (m.label, levels.T @ y), (np.diag(m.count), levels.T @ levels)
    ]:
        assert np.allclose(got, want, rtol=1e-9, atol=1e-9 * np.abs(want).max())


def test_linear_predictions_and_names(spark, prepared, arrays):
    _, (_, x, y) = arrays
    model = yield_models._linear(prepared, "Ridge")
    got = sorted((r.label, r.prediction) for r in yield_models._linear_predictions(prepared, model).collect())
    assert np.allclose(got, sorted(zip(y, x @ model.coefficients + model.intercept)))
    named = {r.feature: r.coefficient for r in model.table(spark, prepared.encoding.names()).collect()}
    area = prepared.encoding.categorical[0][1][-1]
    column = x.shape[1] - len(prepared.encoding.categorical[1][1])
    assert named[f"area={area}"] == model.coefficients[column]


def test_feature_names_table(spark, sf001):
    rows = yield_models.yield_feature_names(spark, sf001).collect()
    assert [r.position for r in rows] == list(range(len(rows)))
    assert [r.feature for r in rows] == yield_models.feature_names(spark, sf001)
