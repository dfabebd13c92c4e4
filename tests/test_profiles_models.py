"""Quantiles, profiles and models against brute-force answers on small built tables."""

import math
import random

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from meterline.models import fare
from meterline.operators import profiling, quantiles


def values_df(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} double")


def test_exact_quartiles_one_to_eight(spark):
    df = values_df(spark, [float(x) for x in range(1, 9)])
    assert quantiles.exact_quartiles(df, "v") == (2.0, 6.0)
    assert quantiles.interpolated_quantiles(df, "v", [0.25, 0.5, 0.75]) == [2.75, 4.5, 6.25]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_order_statistics_narrowing_matches_sorting(spark, seed):
    rng = random.Random(seed)
    values = [float(rng.randint(0, 500)) for _ in range(3000)] + [1e9, -1e9]
    df = values_df(spark, values).cache()
    ranks = [1, 2, 750, 1501, 2250, 3001, 3002]
    got = quantiles.order_statistics(df, "v", ranks, accuracy=50, collect_limit=40)
    ordered = sorted(values)
    assert got == {r: ordered[r - 1] for r in ranks}


def test_trim_empty_and_constant(spark):
    empty = spark.createDataFrame([], "v double")
    kept, _ = quantiles.trim_iqr(empty, ["v"], exact=True)
    assert kept.count() == 0
    const = values_df(spark, [3.0] * 10)
    kept, fences = quantiles.trim_iqr(const, ["v"], exact=True)
    assert kept.count() == 10 and fences[0]["lower"] == 3.0


def test_histogram_edges_and_constant_columns(spark):
    df = spark.createDataFrame([(float(x), 5.0) for x in range(61)], "a double, b double")
    hist = profiling.histogram(df, ["a", "b"], bins=60)
    a = {r["bin"]: r["rows"] for r in hist.where("column_name = 'a'").collect()}
    assert len(a) == 60 and sum(a.values()) == 61 and a[60] == 2
    b = hist.where("column_name = 'b'").collect()
    assert len(b) == 1 and b[0]["rows"] == 61 and b[0]["lower"] == b[0]["upper"] == 5.0


def test_density_matches_brute_force(spark):
    rng = random.Random(7)
    values = [rng.gauss(10, 3) for _ in range(300)] + [40.0]
    got = profiling.density_curve(values_df(spark, values), ["v"], points=200, bins=60).orderBy("point").collect()
    n = len(values)
    s = float(np.std(values, ddof=1))
    h = s * n ** -0.2
    lo, hi = min(values), max(values)
    w = (hi - lo) / 60
    for r in got[::17]:
        x = lo + (r["point"] - 1) * (hi - lo) / 199
        f = sum(math.exp(-0.5 * ((x - v) / h) ** 2) for v in values) / (n * h * math.sqrt(2 * math.pi))
        assert math.isclose(r["density"], n * w * f, rel_tol=1e-9, abs_tol=1e-300)


def test_correlation_constant_and_null_pairs(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 7.0), (2.0, 4.1, 7.0), (3.0, 5.9, 7.0), (None, 1.0, 7.0)], "a double, b double, c double"
    )
    got = {(r["col_a"], r["col_b"]): r["r"] for r in profiling.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(got) == 6
    assert got[("a", "a")] == 1.0 and got[("c", "c")] is None and got[("c", "a")] is None
    assert math.isclose(got[("b", "a")], np.corrcoef([1, 2, 3], [2, 4.1, 5.9])[0, 1], rel_tol=1e-12)


def test_box_summary_one_to_eight_with_outlier(spark):
    df = values_df(spark, [float(x) for x in range(1, 9)] + [100.0])
    r = profiling.box_summary(df, ["v"]).first()
    assert (r["q1"], r["median"], r["q3"]) == (3.0, 5.0, 7.0)
    assert (r["lower_whisker"], r["upper_whisker"], r["outliers"]) == (1.0, 8.0, 1)


def model_rows(spark, n=400, seed=3):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        miles = rng.uniform(0.2, 15)
        lat1, lon1 = 40.7 + rng.uniform(-0.1, 0.1), -73.95 + rng.uniform(-0.1, 0.1)
        lat2, lon2 = 40.7 + rng.uniform(-0.1, 0.1), -73.95 + rng.uniform(-0.1, 0.1)
        rate = rng.choice(["Standard Rate", "JFK", "Newark"])
        vendor = rng.choice(["Creative Mobile Technologies", "VeriFone Inc"])
        weekday = rng.randint(1, 7)
        fare_amount = 2.5 + 2.4 * miles + (45.0 if rate == "JFK" else 0.0) + rng.gauss(0, 0.5)
        md = abs(lat2 - lat1) + abs(lon2 - lon1)
        rows.append((miles, lon1, lat1, lon2, lat2, md, md * 50, rate, vendor, weekday, fare_amount))
    schema = (
        "trip_distance_miles double, pickup_longitude double, pickup_latitude double, dropoff_longitude double, "
        "dropoff_latitude double, manhattan_dist double, haversine_dist double, rate_code_name string, "
        "vendor_name string, weekday int, fare_amount double"
    )
    return spark.createDataFrame(rows, schema)


def test_linear_fit_equals_least_squares(spark):
    rows = model_rows(spark)
    model = fare.linear_pipeline(rows).fit(rows)
    pdf = fare.score(model, rows, rows.columns).toPandas()
    cols = [pdf[c].values for c in ["trip_distance_miles", "pickup_longitude", "pickup_latitude",
                                    "dropoff_longitude", "dropoff_latitude", "manhattan_dist", "haversine_dist"]]
    for c in ["rate_code_name", "vendor_name", "weekday"]:
        for v in sorted(pdf[c].astype(str).unique()):
            cols.append((pdf[c].astype(str) == v).astype(float).values)
    x = np.column_stack([np.ones(len(pdf))] + cols)
    beta, *_ = np.linalg.lstsq(x, pdf.fare_amount.values, rcond=None)
    assert np.allclose(pdf.predicted_fare.values, x @ beta, rtol=1e-6, atol=1e-6)
    assert abs((pdf.fare_amount - pdf.predicted_fare).sum()) < 1e-6


def test_unseen_categories_score_and_saved_models_reload(spark):
    rows = model_rows(spark, n=200)
    model = fare.boosting_pipeline().fit(rows)
    unseen = rows.limit(5).withColumn("rate_code_name", F.lit("Group Ride")).withColumn("vendor_name", F.lit(None).cast("string"))
    assert fare.score(model, unseen, ["fare_amount"]).where(F.col("predicted_fare").isNull()).count() == 0
    from meterline.session import scratch_path

    root = scratch_path(spark, "model-test")
    fare.save_models({fare.BOOSTING: model}, root)
    name, loaded = fare.load_saved_model(root)
    assert name == fare.BOOSTING
    a = sorted(r[0] for r in fare.score(model, rows, []).collect())
    b = sorted(r[0] for r in fare.score(loaded, rows, []).collect())
    assert a == b
    with pytest.raises(FileNotFoundError):
        fare.load_saved_model(scratch_path(spark, "no-models"))


def test_metrics_and_leaderboards(spark):
    preds = spark.createDataFrame(
        [("a", 1.0, 1.0), ("a", 3.0, 2.0), ("b", 1.0, 2.0), ("b", 3.0, 2.0), ("c", 2.0, 2.0), ("c", 2.0, 2.0)],
        "model string, y double, p double",
    )
    board = {r["model"]: r for r in fare.regression_metrics(preds).collect()}
    assert board["a"]["mse"] == 0.5 and board["a"]["r2"] == 0.5 and board["b"]["r2"] == 0.0
    assert board["c"]["r2"] is None
    ranks = {r["model"]: r["rank"] for r in fare.rank_models(fare.regression_metrics(preds)).collect()}
    assert ranks == {"a": 1, "b": 2, "c": 3}
    best = {r["metric"]: r["model"] for r in fare.best_per_metric(fare.regression_metrics(preds)).collect()}
    assert best == {"mse": "c", "rmse": "c", "mae": "c", "r2": "a"}


def test_saved_model_falls_back_to_the_forest(spark):
    from meterline.session import scratch_path

    rows = model_rows(spark, n=120, seed=5)
    forest = fare.forest_pipeline().fit(rows)
    root = scratch_path(spark, "forest-only")
    fare.save_models({fare.FOREST: forest}, root)
    name, loaded = fare.load_saved_model(root)
    assert name == fare.FOREST
    a = sorted(r[0] for r in fare.score(forest, rows, []).collect())
    assert a == sorted(r[0] for r in fare.score(loaded, rows, []).collect())


@pytest.mark.parametrize("seed", [4, 5])
def test_order_statistics_with_a_value_holding_a_third_of_rows(spark, seed):
    rng = random.Random(seed)
    values = [7.0] * 1000 + [float(rng.randint(-2000, 2000)) for _ in range(2000)]
    rng.shuffle(values)
    df = values_df(spark, values).cache()
    ranks = [1, 600, 1000, 1400, 1500, 2000, 2999, 3000]
    got = quantiles.order_statistics(df, "v", ranks, accuracy=40, collect_limit=30)
    ordered = sorted(values)
    assert got == {r: ordered[r - 1] for r in ranks}


def test_trees_predict_the_mean_of_the_rows_in_each_leaf(spark):
    rows = model_rows(spark, n=500)
    model = fare.boosting_pipeline().fit(rows)
    start, first = model.stages[-1].trees[:2]
    mean = rows.agg(F.avg("fare_amount")).first()[0]
    assert start.numNodes == 1 and abs(start.transform(model.stages[2].transform(model.stages[1].transform(model.stages[0].transform(rows)))).first()["prediction"] - mean) < 1e-9
    encoded = Pipeline(stages=fare.feature_stages()).fit(rows).transform(rows)
    leaves = first.transform(encoded).groupBy("prediction").agg(F.avg(F.col("fare_amount") - mean).alias("own")).collect()
    assert len(leaves) == 8 and all(abs(r["prediction"] - r["own"]) < 1e-9 for r in leaves)
    assert len(model.stages[-1].treeWeights) == 101 and abs(model.stages[-1].treeWeights[1] - 0.1) < 1e-12


def test_a_row_without_an_input_fails_the_fit(spark):
    rows = model_rows(spark, n=50).withColumn("fare_amount", F.when(F.col("weekday") > 1, F.col("fare_amount")))
    with pytest.raises(Exception, match="lacks an input or its label"):
        fare.forest_pipeline().fit(rows)
