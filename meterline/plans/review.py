"""How well quotes and the fare model hold up: against trips taken, by area, and as requests change.

Each query function takes a session and the folder holding the stored tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline import schemas as S
from meterline.models import fare
from meterline.operators import quotes
from meterline.plans import models, requests, trips
from meterline.session import shared_dir, use_wall_clock
from meterline.sources.readers import read_table


def _finite(name: str) -> Column:
    """True for a number that is neither NaN nor infinite (Spark orders NaN above infinity)."""
    return F.abs(name) < float("inf")


def quote_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quoted against metered fares of the trips riders then took, per pickup month.

    Trips whose fare is no finite number are left out. A trip without an accepted
    quote counts in `trips` only; it never enters the join, so trips without a
    request id gather nowhere.
    """
    use_wall_clock(spark)
    taken = read_table(spark, base_dir, "quoted_trips").where(_finite("fare_amount")).select(
        F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month"), "request_id", "fare_amount", "trip_distance"
    )
    accepted = models.quote_fares(spark, base_dir).where(F.size("errors") == 0)
    accepted = accepted.select("request_id", F.col("trip_distance_miles").alias("quoted_miles"), "predicted_fare")
    error = F.col("predicted_fare") - F.col("fare_amount")
    compared = taken.join(accepted, "request_id").groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("quoted"),
        F.avg("fare_amount").alias("mean_fare"),
        F.avg(F.when(_finite("trip_distance"), F.col("trip_distance") - F.col("quoted_miles"))).alias("extra_miles"),
        F.avg(error).alias("bias"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
    )
    months = taken.groupBy("year", "month").agg(F.count(F.lit(1)).alias("trips"))
    return months.join(compared, ["year", "month"], "left").select(
        "year", "month", "trips", F.coalesce("quoted", F.lit(0)).cast("bigint").alias("quoted"), "mean_fare", "extra_miles", "bias", "rmse"
    )


def fare_model_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error of the saved fare model per pickup area, beside always predicting the mean fare.

    A trip counts in every area that holds its pickup; areas without trips stay,
    without errors.
    """
    root, _ = models.trained_models(spark, base_dir)
    _, model = fare.load_saved_model(root)
    areas = read_table(spark, base_dir, "service_areas")
    rows = trips.model_columns(spark, base_dir)
    mean_fare = rows.agg(F.avg(S.LABEL)).first()[0]
    error, base = F.col("prediction") - F.col(S.LABEL), F.lit(mean_fare).cast("double") - F.col(S.LABEL)
    scored = model.transform(rows).select("pickup_latitude", "pickup_longitude", error.alias("error"), base.alias("base"))
    found = quotes.points_in_areas(scored, "pickup_latitude", "pickup_longitude", areas).groupBy("area_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        F.avg("error").alias("bias"),
        F.sqrt(F.avg(F.col("base") * F.col("base"))).alias("baseline_rmse"),
    )
    return areas.select("area_id", "area_name").join(found, "area_id", "left").select(
        "area_id", "area_name", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"), "rmse", "bias", "baseline_rmse"
    )


def _counts(rows: DataFrame, inputs: list[str], kind: str, count: str) -> DataFrame:
    """Rows per input and value, the values of all inputs in one column of type `kind`."""
    pairs = F.array(*(F.struct(F.lit(c).alias("input"), F.col(c).cast(kind).alias("value")) for c in inputs))
    return rows.select(F.explode(pairs).alias("p")).groupBy("p.input", "p.value").agg(F.count(F.lit(1)).alias(count))


def _side_by_side(taken: DataFrame, asked: DataFrame, inputs: list[str], kind: str) -> DataFrame:
    both = _counts(taken, inputs, kind, "trips").join(_counts(asked, inputs, kind, "requests"), ["input", "value"], "full")
    return both.fillna(0, ["trips", "requests"])


def distribution_distance(taken: DataFrame, asked: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """Per column, how far two tables' values differ: input, distance (0 alike, 1 disjoint), unseen.

    Numbers: the largest gap between the two cumulative distributions. Categories:
    half the summed differences of shares. `unseen` counts rows of `asked` outside
    the range, or the categories, of `taken`. If either table is empty, both are null.

    The cumulative counts are exact at any size: values are counted first, then
    ranges of them are summed side by side, each starting from the ranges before it.
    """
    n_taken, n_asked = taken.count(), asked.count()
    share = lambda trips, asked_: F.abs(F.col(trips) / F.lit(float(max(n_taken, 1))) - F.col(asked_) / F.lit(float(max(n_asked, 1))))

    shared_dir(taken.sparkSession)  # sets a checkpoint folder where a local session has none
    values = _side_by_side(taken, asked, numeric, "double").repartitionByRange("input", "value")
    values = values.withColumn("part", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy("input").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = values.groupBy("input", "part").agg(F.sum("trips").alias("t"), F.sum("requests").alias("r"))
    parts = parts.select("input", "part", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("t", "r")))
    within = Window.partitionBy("input", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = values.withColumn("trips_here", F.sum("trips").over(within)).withColumn("requests_here", F.sum("requests").over(within))
    running = running.join(parts, ["input", "part"]).select("input", (F.col("trips_here") + F.col("t")).alias("t"), (F.col("requests_here") + F.col("r")).alias("r"))
    seen = values.where("trips > 0").groupBy("input").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    outside = values.join(F.broadcast(seen), "input").where("value < low or value > high").groupBy("input").agg(F.sum("requests").alias("unseen"))
    numbers = running.groupBy("input").agg(F.max(share("t", "r")).alias("distance")).join(outside, "input", "left")

    names = _side_by_side(taken, asked, categorical, "string").groupBy("input").agg(
        (F.sum(share("trips", "requests")) / 2).alias("distance"), F.sum(F.when(F.col("trips") == 0, F.col("requests"))).alias("unseen")
    )
    found = numbers.select("input", "distance", "unseen").union(names)
    inputs = taken.sparkSession.createDataFrame([(c,) for c in [*numeric, *categorical]], "input string")
    known = F.lit(n_taken > 0 and n_asked > 0)
    return inputs.join(found, "input", "left").select(
        "input", F.when(known, F.col("distance")).alias("distance"), F.when(known, F.coalesce("unseen", F.lit(0))).cast("bigint").alias("unseen")
    )


def input_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the requests being quoted differ, input by input, from the trips the fare model learned from."""
    categorical = ["rate_code_name", "vendor_name", "weekday"]
    return distribution_distance(
        trips.model_columns(spark, base_dir), requests.request_features(spark, base_dir), list(S.NUMERIC_FEATURES), categorical
    )


# The same results stated in SQL (DuckDB dialect) ------------------------------

_NUMERIC_DRIFT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS input, max(abs(t / (SELECT count(*) FROM m) - r / (SELECT count(*) FROM q))) AS distance,
        (SELECT count(*) FROM q WHERE {c} < (SELECT min({c}) FROM m) OR {c} > (SELECT max({c}) FROM m)) AS unseen
    FROM (SELECT sum(sum(t)) OVER (ORDER BY v) AS t, sum(sum(r)) OVER (ORDER BY v) AS r
        FROM (SELECT {c} AS v, 1 AS t, 0 AS r FROM m UNION ALL SELECT {c}, 0, 1 FROM q) GROUP BY v)"""
    for c in S.NUMERIC_FEATURES
)
_CATEGORY_DRIFT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}', sum(abs(t / (SELECT count(*) FROM m) - r / (SELECT count(*) FROM q))) / 2,
        coalesce(sum(CASE WHEN t = 0 THEN r END), 0)
    FROM (SELECT v, sum(t) AS t, sum(r) AS r
        FROM (SELECT CAST({c} AS VARCHAR) AS v, 1 AS t, 0 AS r FROM m UNION ALL SELECT CAST({c} AS VARCHAR), 0, 1 FROM q) GROUP BY v)"""
    for c in ("rate_code_name", "vendor_name", "weekday")
)
INPUT_DRIFT_SQL = f"""
WITH m AS ({trips.MODEL_COLUMNS_SQL}), q AS ({requests.REQUEST_FEATURES_SQL}),
d AS ({_NUMERIC_DRIFT_SQL} UNION ALL {_CATEGORY_DRIFT_SQL})
SELECT input, distance, CAST(unseen AS BIGINT) AS unseen FROM d
"""
