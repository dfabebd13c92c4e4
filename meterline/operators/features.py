"""Gold to features: analysis columns, plausibility filters, engineered columns, sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline import schemas as S
from meterline.functions import columns as C
from meterline.operators.cleaning import dedup_rows, drop_incomplete


def analysis_columns(joined: DataFrame) -> DataFrame:
    """The 16 analysis columns of star-joined trips; flags become 0/1 (null stays null).

    `month` and `weekday` come from the date dimension.
    """
    return joined.select(
        "rate_code_name",
        "vendor_name",
        "payment_name",
        "passenger_count",
        "pickup_hour",
        C.bool_to_int("is_rush_hour").alias("is_rush_hour"),
        "month",
        "weekday",
        C.bool_to_int("is_weekend").alias("is_weekend"),
        "trip_distance_miles",
        "duration_minutes",
        "pickup_longitude",
        "pickup_latitude",
        "dropoff_longitude",
        "dropoff_latitude",
        "fare_amount",
    )


def passengers_ok(lo: int = S.PASSENGER_RANGE[0], hi: int = S.PASSENGER_RANGE[1]) -> Column:
    """One to six passengers (null fails)."""
    return F.col("passenger_count").between(lo, hi)


def plausible(ranges=S.PLAUSIBLE_RANGES) -> Column:
    """All bounds strict; a null or NaN fails."""
    cond = F.lit(True)
    for name, lo, hi in ranges:
        c = F.col(name)
        cond = cond & (c > lo) & (c < hi) & ~F.isnan(c)
    return cond


def in_city_box(lat_range=S.CITY_LAT_RANGE, lon_range=S.CITY_LON_RANGE) -> Column:
    """Both ends inside the latitude/longitude box, bounds included."""
    cond = F.lit(True)
    for end in ("pickup", "dropoff"):
        lat, lon = F.col(f"{end}_latitude"), F.col(f"{end}_longitude")
        cond = cond & lat.between(*lat_range) & lon.between(*lon_range) & ~F.isnan(lat) & ~F.isnan(lon)
    return cond


def speed_ok(limit: float = S.MAX_SPEED_MILES_PER_MINUTE) -> Column:
    """Estimated speed below the limit (NaN fails)."""
    c = F.col("est_speed")
    return (c < limit) & ~F.isnan(c)


def filter_passengers(df: DataFrame) -> DataFrame:
    """Rows carrying one to six passengers."""
    return df.filter(passengers_ok())


def filter_plausible(df: DataFrame) -> DataFrame:
    """Rows with plausible duration, distance and fare."""
    return df.filter(plausible())


def filter_bbox(df: DataFrame) -> DataFrame:
    """Rows with both ends inside the city box."""
    return df.filter(in_city_box())


def filter_speed(df: DataFrame) -> DataFrame:
    """Rows whose estimated speed is below 1.33 miles per minute."""
    return df.filter(speed_ok())


def engineered_features(df: DataFrame, radius: float = S.EARTH_RADIUS_MILES) -> DataFrame:
    """Add grid distance (degrees), great-circle miles, speed per minute and cyclic hour."""
    ends = ("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude")
    return df.select(
        "*",
        C.manhattan_degrees(*ends).alias("manhattan_dist"),
        C.haversine_miles(*ends, radius=radius).alias("haversine_dist"),
        C.est_speed("trip_distance_miles", "duration_minutes").alias("est_speed"),
        C.hour_sin("pickup_hour").alias("pickup_hour_sin"),
        C.hour_cos("pickup_hour").alias("pickup_hour_cos"),
    )


def trip_features(analysis: DataFrame) -> DataFrame:
    """Feature table before outlier trimming.

    Drop incomplete rows, keep distinct rows, keep plausible trips inside the
    city box, add engineered columns, keep plausible speeds. All row filters
    sit in one Filter above the distinct, so they are pushed below it.
    """
    rows = dedup_rows(drop_incomplete(analysis))
    rows = rows.filter(passengers_ok() & plausible() & in_city_box())
    return filter_speed(engineered_features(rows))


def model_columns(features: DataFrame, columns: list[str] = S.MODEL_COLUMNS) -> DataFrame:
    """The model inputs and the fare label."""
    return features.select(*columns)


def sample_rows(df: DataFrame, fraction: float = 0.05, seed: int = S.SEED) -> DataFrame:
    """Repeatable Bernoulli sample without replacement.

    Each row is kept when a hash of the seed and its values falls below
    `fraction`, so the result does not depend on partitioning or order.
    """
    return df.filter(C.hash_uniform(seed, df.columns, "sample") < fraction)


def split_train_test(df: DataFrame, test_fraction: float = 0.2, seed: int = S.SEED) -> DataFrame:
    """Add `split` = 'test' with probability `test_fraction`, else 'train', repeatably."""
    u = C.hash_uniform(seed, df.columns, "split")
    return df.withColumn("split", F.when(u < test_fraction, F.lit("test")).otherwise(F.lit("train")))
