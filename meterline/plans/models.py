"""Fare-model queries: encodings, fits, leaderboards, saved models, scoring and quotes.

Each query function takes a session and the folder holding the stored tables.
Trained models are saved under the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import schemas as S
from meterline.models import fare, serving
from meterline.operators import cleaning, features, quantiles, quotes, star
from meterline.operators.reports import folder_year_month
from meterline.plans import requests, trips
from meterline.plans.layers import table_version
from meterline.session import scratch_path, use_wall_clock
from meterline.sources.readers import read_table


def scale_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and population deviation of the seven numeric inputs over all model rows."""
    rows = trips.model_columns(spark, base_dir)
    stats = rows.agg(
        *[F.avg(c).alias(f"m_{c}") for c in S.NUMERIC_FEATURES],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in S.NUMERIC_FEATURES],
    )
    return stats.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"m_{c}").alias("mean"), F.col(f"s_{c}").alias("std"))
                    for c in S.NUMERIC_FEATURES
                ]
            )
        )
    )


def one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position of every category the encoder learns from the model rows."""
    encoding = fare.fit_encoding(trips.model_columns(spark, base_dir))
    return spark.createDataFrame(
        fare.category_positions(encoding), "column_name string, category string, position int"
    )


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature vectors (numerics, then indicators) and labels of the model rows."""
    return fare.assembled_features(trips.model_columns(spark, base_dir))


def fit_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares fitted fares over all model rows."""
    rows = trips.model_columns(spark, base_dir)
    model = fare.linear_pipeline(rows, scale=True).fit(rows)
    return fare.score(model, rows, S.MODEL_COLUMNS)


def _fit_and_compare(spark: SparkSession, base_dir: str, name: str, pipeline) -> DataFrame:
    split = trips.split_train_test(spark, base_dir)
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    model = pipeline.fit(train)
    rmse = fare.regression_metrics(fare.stacked_predictions({name: model}, test)).first()["rmse"]
    base = fare.baseline_rmse(train, test)
    return spark.createDataFrame(
        [(name, train.count(), test.count(), float(rmse), float(base))],
        "model string, train_rows bigint, test_rows bigint, rmse double, baseline_rmse double",
    )


def fit_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random forest fit on the training split, with its test RMSE beside the mean predictor's."""
    return _fit_and_compare(spark, base_dir, fare.FOREST, fare.forest_pipeline())


def fit_boosting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gradient boosting fit on the training split, with its test RMSE beside the mean predictor's."""
    return _fit_and_compare(spark, base_dir, fare.BOOSTING, fare.boosting_pipeline())


def fixed_predictors() -> dict:
    """Stand-in predictors with closed forms, for checking the metrics themselves."""
    return {
        "meter": F.lit(2.5) + F.lit(2.5) * F.col("trip_distance_miles"),
        "crow": F.lit(2.5) + F.lit(3.0) * F.col("haversine_dist"),
        "flat": F.lit(12.0),
    }


def fixed_predictions(rows: DataFrame) -> DataFrame:
    """(model, y, p) rows of the stand-in predictors over `rows`."""
    out = None
    for name, p in fixed_predictors().items():
        part = rows.select(F.lit(name).alias("model"), F.col(S.LABEL).alias("y"), p.cast("double").alias("p"))
        out = part if out is None else out.unionByName(part)
    return out


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics of the stand-in predictors over all model rows."""
    return fare.regression_metrics(fixed_predictions(trips.model_columns(spark, base_dir)))


def rank_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stand-in leaderboard ordered by R squared, best first."""
    return fare.rank_models(regression_metrics(spark, base_dir))


def best_per_metric(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best stand-in model for each metric."""
    return fare.best_per_metric(regression_metrics(spark, base_dir))


def training_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model rows of the trimmed feature table, sampled at 5%."""
    kept, _ = quantiles.trim_iqr(trips.trip_features(spark, base_dir), S.TRIM_COLUMNS, stored=True)
    return features.sample_rows(features.model_columns(kept))


def train_and_save(spark: SparkSession, training: DataFrame, model_root: str) -> DataFrame:
    """Fit the three candidates on one 80/20 split, save boosting and forest, return the leaderboard."""
    split = features.split_train_test(training).checkpoint(eager=True)
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    models = fare.fit_candidates(train, fare.candidate_pipelines(train))
    fare.save_models(models, model_root)
    board = fare.regression_metrics(fare.stacked_predictions(models, test))
    return board.checkpoint(eager=True)


_TRAINED: dict[tuple, tuple[str, DataFrame]] = {}


def trained_models(spark: SparkSession, base_dir: str) -> tuple[str, DataFrame]:
    """Model folder and leaderboard of models trained on the stored trips; trained once per session, and again once the trips change."""
    key = table_version(spark, base_dir, "trip_raw")
    if key not in _TRAINED:
        root = scratch_path(spark, "fare-models")
        board = train_and_save(spark, training_table(spark, base_dir), root)
        _TRAINED[key] = (root, board)
    return _TRAINED[key]


def train_fare_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leaderboard of the three candidate fare models trained on the training sample."""
    return trained_models(spark, base_dir)[1]


def retrain_fare_model(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """The serving fare model against one retrained with the latest month of files; the better one serves from then on.

    A file's month is that of its folder. Without a `store` of serving models, a new one
    is made in the session's shared work folder.
    """
    use_wall_clock(spark)
    raw = read_table(spark, base_dir, "trip_raw")
    month = F.struct(*folder_year_month())
    latest = raw.select(F.max(F.when(month["folder_year"].isNotNull(), month)).alias("m")).first()["m"]
    is_new = month.eqNullSafe(F.struct(*(F.lit(part).cast("int") for part in latest or (None, None))))

    def model_rows(part: DataFrame) -> DataFrame:
        joined = star.star_from_silver(cleaning.clean_trips(part))
        return features.model_columns(features.trip_features(features.analysis_columns(joined)))

    return serving.retrain(model_rows(raw.where(~is_new)), model_rows(raw.where(is_new)), store or scratch_path(spark, "serving"))


def score_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted fare of every feature row by the saved fare model."""
    root, _ = trained_models(spark, base_dir)
    _, model = fare.load_saved_model(root)
    return fare.score(model, trips.model_columns(spark, base_dir), S.MODEL_COLUMNS)


def score_saved_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the model rows with whichever saved model loads first (boosting, else forest)."""
    root, _ = trained_models(spark, base_dir)
    name, model = fare.load_saved_model(root)
    scored = fare.score(model, trips.model_columns(spark, base_dir), S.MODEL_COLUMNS)
    return scored.withColumn("model", F.lit(name))


def model_error_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error of the saved fare model per pickup month over the whole feature table.

    Beside it, the error of always predicting the table's mean fare, so a month
    where the model stops beating that baseline stands out. One scoring pass
    and one aggregation; the mean fare is a single number.
    """
    root, _ = trained_models(spark, base_dir)
    name, model = fare.load_saved_model(root)
    feats = trips.trip_features(spark, base_dir).select(*S.MODEL_COLUMNS, "month")
    mean_fare = feats.agg(F.avg(S.LABEL)).first()[0]
    scored = model.transform(feats)
    err = F.col(S.LABEL) - F.col("prediction")
    base = F.col(S.LABEL) - F.lit(mean_fare)
    return scored.groupBy("month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(base * base)).alias("baseline_rmse"),
    ).select(F.lit(name).alias("model"), "*")


def quote_fares(spark: SparkSession, base_dir: str, keep: list[str] = ()) -> DataFrame:
    """One quote or one rejection per distinct request, priced by the saved fare model; `keep` adds columns of its route."""
    root, _ = trained_models(spark, base_dir)
    _, model = fare.load_saved_model(root)
    use_wall_clock(spark)
    reqs = read_table(spark, base_dir, "quote_requests")
    return quotes.quote_with_model(reqs, requests.extract_routes(spark, base_dir), model, keep=keep)


def quote_rejections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per rejection reason (and accepted requests) of the quote run."""
    use_wall_clock(spark)
    reqs = read_table(spark, base_dir, "quote_requests")
    q = quotes.quotable_requests(reqs, requests.extract_routes(spark, base_dir))
    return quotes.rejection_counts(q)


# The same results stated in SQL (DuckDB dialect) ------------------------------

SCALE_NUMERIC_SQL = f"""
WITH m AS ({trips.MODEL_COLUMNS_SQL})
{" UNION ALL ".join(f"SELECT '{c}' AS column_name, avg({c}) AS mean, stddev_pop({c}) AS std FROM m" for c in S.NUMERIC_FEATURES)}
"""

ONE_HOT_SQL = f"""
WITH m AS ({trips.MODEL_COLUMNS_SQL})
SELECT column_name, category, CAST(row_number() OVER (PARTITION BY column_name ORDER BY category COLLATE "binary") - 1 AS INTEGER) AS position
FROM (
    SELECT DISTINCT 'rate_code_name' AS column_name, rate_code_name AS category FROM m
    UNION ALL SELECT DISTINCT 'vendor_name', vendor_name FROM m
    UNION ALL SELECT DISTINCT 'weekday', CAST(weekday AS VARCHAR) FROM m
)
"""

_FIXED_SQL = {
    "meter": "2.5 + 2.5 * trip_distance_miles",
    "crow": "2.5 + 3.0 * haversine_dist",
    "flat": "12.0",
}

REGRESSION_METRICS_SQL = f"""
WITH m AS ({trips.MODEL_COLUMNS_SQL}),
p AS ({" UNION ALL ".join(f"SELECT '{k}' AS model, fare_amount AS y, {v} AS p FROM m" for k, v in _FIXED_SQL.items())})
SELECT model, avg((y - p) * (y - p)) AS mse, sqrt(avg((y - p) * (y - p))) AS rmse, avg(abs(y - p)) AS mae,
    CASE WHEN var_pop(y) > 0 THEN 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS r2
FROM p GROUP BY model
"""

RANK_MODELS_SQL = f"""
SELECT model, r2, CAST(row_number() OVER (ORDER BY r2 DESC NULLS LAST, model) AS INTEGER) AS rank
FROM ({REGRESSION_METRICS_SQL})
"""

BEST_PER_METRIC_SQL = f"""
WITH b AS ({REGRESSION_METRICS_SQL}),
long AS (
    SELECT model, 'mse' AS metric, mse AS value FROM b UNION ALL
    SELECT model, 'rmse', rmse FROM b UNION ALL
    SELECT model, 'mae', mae FROM b UNION ALL
    SELECT model, 'r2', r2 FROM b
)
SELECT metric, model, value FROM long WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY metric ORDER BY CASE WHEN metric = 'r2' THEN -value ELSE value END, model) = 1
"""

QUOTE_REJECTIONS_SQL = f"""
WITH routes AS ({requests.EXTRACT_ROUTES_SQL}),
req AS (
    SELECT *, {requests._FIELD_ERRORS_SQL} AS ferr,
        CAST(round(pickup_latitude * 1000000) AS BIGINT) AS pickup_lat_e6,
        CAST(round(pickup_longitude * 1000000) AS BIGINT) AS pickup_lon_e6,
        CAST(round(dropoff_latitude * 1000000) AS BIGINT) AS dropoff_lat_e6,
        CAST(round(dropoff_longitude * 1000000) AS BIGINT) AS dropoff_lon_e6
    FROM (SELECT DISTINCT * FROM quote_requests)
),
e AS (
    SELECT q.request_id,
        CASE WHEN len(q.ferr) = 0 AND r.distance_meters IS NULL THEN ['route_not_found'] ELSE q.ferr END AS errors
    FROM req q LEFT JOIN routes r USING (pickup_lat_e6, pickup_lon_e6, dropoff_lat_e6, dropoff_lon_e6)
)
SELECT reason, count(*) AS requests FROM (
    SELECT unnest(CASE WHEN len(errors) = 0 THEN ['accepted'] ELSE list_distinct(errors) END) AS reason FROM e
) GROUP BY reason
"""


def _positions_sql(column: str, text: str) -> str:
    return f"""SELECT v, CAST(row_number() OVER (ORDER BY v COLLATE "binary") - 1 AS INTEGER) AS pos, count(*) OVER () AS k
        FROM (SELECT DISTINCT {text} AS v FROM m)"""


ASSEMBLE_FEATURES_SQL = f"""
WITH m AS ({trips.MODEL_COLUMNS_SQL}),
pr AS ({_positions_sql("rate_code_name", "rate_code_name")}),
pv AS ({_positions_sql("vendor_name", "vendor_name")}),
pw AS ({_positions_sql("weekday", "CAST(weekday AS VARCHAR)")})
SELECT list_concat(
        [m.trip_distance_miles, m.pickup_longitude, m.pickup_latitude, m.dropoff_longitude,
         m.dropoff_latitude, m.manhattan_dist, m.haversine_dist]::DOUBLE[],
        list_transform(range(pr.k), lambda i: CASE WHEN i = pr.pos THEN 1.0 ELSE 0.0 END),
        list_transform(range(pv.k), lambda i: CASE WHEN i = pv.pos THEN 1.0 ELSE 0.0 END),
        list_transform(range(pw.k), lambda i: CASE WHEN i = pw.pos THEN 1.0 ELSE 0.0 END)) AS features,
    m.fare_amount AS label
FROM m
JOIN pr ON m.rate_code_name = pr.v
JOIN pv ON m.vendor_name = pv.v
JOIN pw ON CAST(m.weekday AS VARCHAR) = pw.v
"""
