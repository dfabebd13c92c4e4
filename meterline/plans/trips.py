"""Trip pipeline queries over the landed trip tables.

Each query function takes a session and the folder holding the stored tables
and returns a DataFrame; nothing is collected. The *_SQL constants state the
same results in plain SQL over the stored tables (views named after them) and
serve as independent checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import schemas as S
from meterline.operators import cleaning, features, star
from meterline.plans.layers import stored_layer
from meterline.session import use_wall_clock
from meterline.sources.readers import read_table


def silver_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver trips cleaned in one batch from the landed text trips (stored once per session)."""
    use_wall_clock(spark)
    return stored_layer(
        spark, base_dir, "trip_raw", "silver", lambda: cleaning.clean_trips(read_table(spark, base_dir, "trip_raw"))
    )


def fact_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 27-column trip fact derived from silver."""
    return star.fact_trips(silver_trips(spark, base_dir))


def dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar rows for the distinct pickup dates of silver."""
    return star.dim_date(silver_trips(spark, base_dir))


def dim_vendor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vendor codes observed in silver, with their labels."""
    return star.dim_vendor(silver_trips(spark, base_dir))


def dim_payment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment codes observed in silver, with their labels."""
    return star.dim_payment(silver_trips(spark, base_dir))


def dim_rate_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rate codes observed in silver, with their labels."""
    return star.dim_rate_code(silver_trips(spark, base_dir))


def star_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts joined to all four dimensions, one row per fact."""
    return star.star_from_silver(silver_trips(spark, base_dir))


def analysis_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 16 analysis columns of the star-joined trips, flags as 0/1."""
    return features.analysis_columns(star_join(spark, base_dir))


def filter_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Analysis rows carrying one to six passengers."""
    return features.filter_passengers(analysis_columns(spark, base_dir))


def filter_plausible(spark: SparkSession, base_dir: str) -> DataFrame:
    """Analysis rows with plausible duration, distance and fare (strict bounds)."""
    return features.filter_plausible(analysis_columns(spark, base_dir))


def filter_bbox(spark: SparkSession, base_dir: str) -> DataFrame:
    """Analysis rows with both ends inside the city box (bounds included)."""
    return features.filter_bbox(analysis_columns(spark, base_dir))


def engineered_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Analysis rows with grid and great-circle distance, speed and cyclic hour added."""
    return features.engineered_features(analysis_columns(spark, base_dir))


def filter_speed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Engineered rows whose estimated speed is below 1.33 miles per minute."""
    return features.filter_speed(engineered_features(spark, base_dir))


def trip_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature table used for profiling and training, before outlier trimming (stored once per session)."""
    return stored_layer(
        spark, base_dir, "trip_raw", "trip_features", lambda: features.trip_features(analysis_columns(spark, base_dir))
    )


def model_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten model inputs and the fare of the feature table."""
    return features.model_columns(trip_features(spark, base_dir))


def sample_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """A repeatable 5% sample of the model rows (seed 42)."""
    return features.sample_rows(model_columns(spark, base_dir))


def split_train_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model rows marked 'train' or 'test' (20%, seed 42), repeatably."""
    return features.split_train_test(model_columns(spark, base_dir))


def gold_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips, revenue and mean tip percentage per pickup month, payment type and rush-hour flag."""
    silver = silver_trips(spark, base_dir)
    return report_by_month_payment_rush(star.fact_trips(silver), star.dim_payment(silver))


def report_by_month_payment_rush(facts: DataFrame, payments: DataFrame) -> DataFrame:
    """Trips, revenue and mean tip percentage per year, month, payment label and rush-hour flag."""
    from meterline.operators.joins import small_side

    joined = facts.join(small_side(payments), "payment_type", "left")
    return joined.groupBy("year", "month", "payment_name", "is_rush_hour").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg("tip_percentage").alias("avg_tip_percentage"),
    )


def union_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver from text exports and from typed exports, as one bag matched by name."""
    text = silver_trips(spark, base_dir)
    typed = typed_silver(spark, base_dir)
    return star.union_batches(text, typed.select(*S.SILVER_COLUMNS))


def drop_incomplete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed trip rows with no null and no NaN in any column."""
    use_wall_clock(spark)
    return cleaning.drop_incomplete(read_table(spark, base_dir, "trip_typed"))


def dedup_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One copy of each distinct whole row of the landed text trips."""
    use_wall_clock(spark)
    return cleaning.dedup_rows(read_table(spark, base_dir, "trip_raw"))


def standardize_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed text row converted to silver types, nothing dropped."""
    use_wall_clock(spark)
    raw = read_table(spark, base_dir, "trip_raw")
    return cleaning.standardize_trips(raw, keep_before=[S.SOURCE_FILE])


def typed_silver(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver cleaned in one batch from the typed (columnar) exports."""
    use_wall_clock(spark)
    return cleaning.clean_trips(read_table(spark, base_dir, "trip_typed"))


def dedup_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """One quote request per request id."""
    use_wall_clock(spark)
    return cleaning.dedup_by_key(read_table(spark, base_dir, "quote_requests"), ["request_id"])


def preview_requests(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The first `n` quote requests in arrival order (received_at, then request_id)."""
    use_wall_clock(spark)
    return read_table(spark, base_dir, "quote_requests").orderBy("received_at", "request_id").limit(n)


# The same results stated in SQL (DuckDB dialect) ------------------------------

_T = S.BRONZE_TRIP_COLUMNS


def _sql_int(c: str) -> str:
    return f"TRY_CAST(trunc(TRY_CAST(trim({c}) AS DOUBLE)) AS INTEGER)"


def _sql_double(c: str) -> str:
    return f"TRY_CAST(trim({c}) AS DOUBLE)"


def _sql_ts(c: str) -> str:
    return (
        f"coalesce(try_strptime(trim({c}), '%Y-%m-%d %H:%M:%S'), "
        f"try_strptime(trim({c}), '%Y-%m-%dT%H:%M:%S'))"
    )


_SQL_CONVERT = {"int": _sql_int, "double": _sql_double, "timestamp": _sql_ts, "keep": lambda c: c}

SILVER_CONVERSION_SQL = ",\n    ".join(
    f"{_SQL_CONVERT[kind](bronze)} AS {silver}" for bronze, silver, kind in S.SILVER_SPEC
)

# Silver from the landed text trips: complete rows, distinct trip texts, converted.
SILVER_SQL = f"""
SELECT
    {SILVER_CONVERSION_SQL}
FROM (
    SELECT DISTINCT {", ".join(_T)}
    FROM trip_raw
    WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _T)}
)
"""


def _sql_double_text(c: str) -> str:
    # Shortest round-trip digits with at least one decimal; scientific notation
    # outside [1e-3, 1e7), as JVM doubles print.
    return f"""CASE
        WHEN {c} IS NULL THEN NULL
        WHEN isnan({c}) THEN 'NaN'
        WHEN isinf({c}) THEN CASE WHEN {c} > 0 THEN 'Infinity' ELSE '-Infinity' END
        WHEN {c} = 0 THEN CASE WHEN signbit({c}) THEN '-0.0' ELSE '0.0' END
        WHEN abs({c}) >= 1e-3 AND abs({c}) < 1e7 THEN
            CASE WHEN contains(CAST({c} AS VARCHAR), '.') THEN CAST({c} AS VARCHAR)
                 ELSE CAST({c} AS VARCHAR) || '.0' END
        ELSE NULL END"""


def facts_over_sql(silver_sql: str, keep: str = "") -> str:
    """The 27-column fact over the rows of `silver_sql`."""
    return f"""
WITH silver AS ({silver_sql})
SELECT
    sha256(concat_ws('|', CAST(vendor_id AS VARCHAR),
        strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'),
        strftime(dropoff_datetime, '%Y-%m-%d %H:%M:%S'),
        {_sql_double_text("fare_amount")},
        {_sql_double_text("trip_distance_miles")})) AS trip_id,
    CAST(strftime(pickup_datetime, '%Y%m%d') AS INTEGER) AS date_key,
    vendor_id, payment_type, rate_code_id, passenger_count,
    trip_distance_miles, fare_amount, extra_amount, mta_tax_amount, tip_amount,
    tolls_amount, improvement_surcharge, total_amount,
    pickup_datetime, dropoff_datetime,
    CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
    (epoch(dropoff_datetime) - epoch(pickup_datetime)) / 60.0 AS duration_minutes,
    CASE WHEN trip_distance_miles > 0 THEN fare_amount / trip_distance_miles END AS fare_per_mile,
    CASE WHEN fare_amount > 0 THEN tip_amount / fare_amount * 100 END AS tip_percentage,
    (hour(pickup_datetime) BETWEEN 7 AND 9) OR (hour(pickup_datetime) BETWEEN 16 AND 19) AS is_rush_hour,
    pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
    CAST(year(pickup_datetime) AS INTEGER) AS year,
    CAST(month(pickup_datetime) AS INTEGER) AS month{keep}
FROM silver
"""


# The 27-column fact over silver.
FACT_TRIPS_SQL = facts_over_sql(SILVER_SQL)


def _sql_case(names: dict[int, str], default: str, key: str) -> str:
    whens = " ".join(f"WHEN {key} = {k} THEN '{v}'" for k, v in sorted(names.items()))
    return f"CASE {whens} ELSE '{default}' END"


def _sql_code_dimension(dim: S.CodeDimension) -> str:
    return f"""
WITH silver AS ({SILVER_SQL})
SELECT {dim.key}, {_sql_case(dim.names, dim.default, dim.key)} AS {dim.label}
FROM (SELECT DISTINCT {dim.key} FROM silver)
"""


DIM_VENDOR_SQL = _sql_code_dimension(S.VENDOR_DIM)
DIM_PAYMENT_SQL = _sql_code_dimension(S.PAYMENT_DIM)
DIM_RATE_CODE_SQL = _sql_code_dimension(S.RATE_CODE_DIM)

DIM_DATE_SQL = f"""
WITH silver AS ({SILVER_SQL})
SELECT full_date,
    CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key,
    CAST(year(full_date) AS INTEGER) AS year,
    CAST(month(full_date) AS INTEGER) AS month,
    CAST(day(full_date) AS INTEGER) AS day,
    CAST(dayofweek(full_date) + 1 AS INTEGER) AS weekday,
    CAST(quarter(full_date) AS INTEGER) AS quarter,
    dayofweek(full_date) IN (0, 6) AS is_weekend
FROM (SELECT DISTINCT CAST(pickup_datetime AS DATE) AS full_date FROM silver)
"""

# Trips, revenue and mean tip percentage per month, payment label and rush-hour flag.
GOLD_REPORT_SQL = f"""
WITH facts AS ({FACT_TRIPS_SQL}),
payments AS ({DIM_PAYMENT_SQL})
SELECT f.year, f.month, p.payment_name, f.is_rush_hour,
    count(*) AS trips, sum(f.total_amount) AS revenue,
    avg(f.tip_percentage) AS avg_tip_percentage
FROM facts f LEFT JOIN payments p ON f.payment_type = p.payment_type
GROUP BY ALL
"""

STAR_JOIN_SQL = f"""
WITH facts AS ({FACT_TRIPS_SQL}),
dd AS ({DIM_DATE_SQL}),
dv AS ({DIM_VENDOR_SQL}),
dp AS ({DIM_PAYMENT_SQL}),
dr AS ({DIM_RATE_CODE_SQL})
SELECT f.* EXCLUDE (year, month),
    dd.full_date, dd.year, dd.month, dd.day, dd.weekday, dd.quarter, dd.is_weekend,
    dv.vendor_name, dp.payment_name, dr.rate_code_name
FROM facts f
LEFT JOIN dd ON f.date_key = dd.date_key
LEFT JOIN dv ON f.vendor_id = dv.vendor_id
LEFT JOIN dp ON f.payment_type = dp.payment_type
LEFT JOIN dr ON f.rate_code_id = dr.rate_code_id
"""

ANALYSIS_COLUMNS_SQL = f"""
WITH joined AS ({STAR_JOIN_SQL})
SELECT rate_code_name, vendor_name, payment_name, passenger_count, pickup_hour,
    CAST(is_rush_hour AS INTEGER) AS is_rush_hour, month, weekday,
    CAST(is_weekend AS INTEGER) AS is_weekend,
    trip_distance_miles, duration_minutes, pickup_longitude, pickup_latitude,
    dropoff_longitude, dropoff_latitude, fare_amount
FROM joined
"""

FILTER_PASSENGERS_SQL = f"""
SELECT * FROM ({ANALYSIS_COLUMNS_SQL}) WHERE passenger_count BETWEEN 1 AND 6
"""

_PLAUSIBLE_WHERE = " AND ".join(
    f"{c} > {lo} AND {c} < {hi} AND (isfinite({c}) OR isinf({c}))" for c, lo, hi in S.PLAUSIBLE_RANGES
)

FILTER_PLAUSIBLE_SQL = f"""
SELECT * FROM ({ANALYSIS_COLUMNS_SQL}) WHERE {_PLAUSIBLE_WHERE}
"""

_BBOX_WHERE = " AND ".join(
    f"{e}_latitude BETWEEN {S.CITY_LAT_RANGE[0]} AND {S.CITY_LAT_RANGE[1]} AND "
    f"{e}_longitude BETWEEN {S.CITY_LON_RANGE[0]} AND {S.CITY_LON_RANGE[1]}"
    for e in ("pickup", "dropoff")
)

FILTER_BBOX_SQL = f"""
SELECT * FROM ({ANALYSIS_COLUMNS_SQL}) WHERE {_BBOX_WHERE}
"""

_ENGINEERED_SELECT = f"""*,
    abs(dropoff_latitude - pickup_latitude) + abs(dropoff_longitude - pickup_longitude) AS manhattan_dist,
    2 * {S.EARTH_RADIUS_MILES} * asin(least(1.0, sqrt(
        pow(sin(radians(dropoff_latitude - pickup_latitude) / 2), 2)
        + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
          * pow(sin(radians(dropoff_longitude - pickup_longitude) / 2), 2)))) AS haversine_dist,
    CASE WHEN duration_minutes > 0 THEN trip_distance_miles / duration_minutes ELSE 0.0 END AS est_speed,
    sin(2 * pi() * pickup_hour / 24) AS pickup_hour_sin,
    cos(2 * pi() * pickup_hour / 24) AS pickup_hour_cos"""

ENGINEERED_FEATURES_SQL = f"""
SELECT {_ENGINEERED_SELECT} FROM ({ANALYSIS_COLUMNS_SQL})
"""

FILTER_SPEED_SQL = f"""
SELECT * FROM ({ENGINEERED_FEATURES_SQL}) WHERE est_speed < {S.MAX_SPEED_MILES_PER_MINUTE} AND (isfinite(est_speed) OR isinf(est_speed))
"""

_COMPLETE_WHERE = " AND ".join(
    f"{c} IS NOT NULL" for c in S.ANALYSIS_COLUMNS
) + " AND " + " AND ".join(
    f"(isfinite({c}) OR isinf({c}))"
    for c in [
        "trip_distance_miles",
        "duration_minutes",
        "pickup_longitude",
        "pickup_latitude",
        "dropoff_longitude",
        "dropoff_latitude",
        "fare_amount",
    ]
)

# The feature table before trimming: complete, distinct, plausible, enriched.
TRIP_FEATURES_SQL = f"""
SELECT * FROM (
    SELECT {_ENGINEERED_SELECT}
    FROM (SELECT DISTINCT * FROM ({ANALYSIS_COLUMNS_SQL}) WHERE {_COMPLETE_WHERE})
    WHERE passenger_count BETWEEN 1 AND 6 AND {_PLAUSIBLE_WHERE} AND {_BBOX_WHERE}
) WHERE est_speed < {S.MAX_SPEED_MILES_PER_MINUTE}
"""

MODEL_COLUMNS_SQL = f"""
SELECT {", ".join(S.MODEL_COLUMNS)} FROM ({TRIP_FEATURES_SQL})
"""

TYPED_CONVERSION_SQL = """TRY_CAST(trunc(CAST(VendorID AS DOUBLE)) AS INTEGER) AS vendor_id,
    CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup_datetime,
    CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff_datetime,
    TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
    trip_distance AS trip_distance_miles,
    TRY_CAST(trunc(RatecodeID) AS INTEGER) AS rate_code_id,
    store_and_fwd_flag, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
    TRY_CAST(trunc(CAST(payment_type AS DOUBLE)) AS INTEGER) AS payment_type,
    fare_amount, extra AS extra_amount, mta_tax AS mta_tax_amount, tip_amount, tolls_amount,
    improvement_surcharge, total_amount"""

UNION_BATCHES_SQL = f"""
SELECT * FROM ({SILVER_SQL})
UNION ALL
SELECT
    {TYPED_CONVERSION_SQL}
FROM (
    SELECT DISTINCT * EXCLUDE (source_file) FROM trip_typed
    WHERE COLUMNS(* EXCLUDE (source_file)) IS NOT NULL
      AND (isfinite(trip_distance) OR isinf(trip_distance)) AND (isfinite(passenger_count) OR isinf(passenger_count)) AND (isfinite(RatecodeID) OR isinf(RatecodeID))
      AND (isfinite(pickup_longitude) OR isinf(pickup_longitude)) AND (isfinite(pickup_latitude) OR isinf(pickup_latitude))
      AND (isfinite(dropoff_longitude) OR isinf(dropoff_longitude)) AND (isfinite(dropoff_latitude) OR isinf(dropoff_latitude))
      AND (isfinite(fare_amount) OR isinf(fare_amount)) AND (isfinite(extra) OR isinf(extra)) AND (isfinite(mta_tax) OR isinf(mta_tax))
      AND (isfinite(tip_amount) OR isinf(tip_amount)) AND (isfinite(tolls_amount) OR isinf(tolls_amount))
      AND (isfinite(improvement_surcharge) OR isinf(improvement_surcharge)) AND (isfinite(total_amount) OR isinf(total_amount))
      AND (isfinite(congestion_surcharge) OR isinf(congestion_surcharge))
)
"""

DROP_INCOMPLETE_SQL = """
SELECT * FROM trip_typed
WHERE COLUMNS(*) IS NOT NULL
  AND (isfinite(passenger_count) OR isinf(passenger_count)) AND (isfinite(trip_distance) OR isinf(trip_distance)) AND (isfinite(RatecodeID) OR isinf(RatecodeID))
  AND (isfinite(pickup_longitude) OR isinf(pickup_longitude)) AND (isfinite(pickup_latitude) OR isinf(pickup_latitude))
  AND (isfinite(dropoff_longitude) OR isinf(dropoff_longitude)) AND (isfinite(dropoff_latitude) OR isinf(dropoff_latitude))
  AND (isfinite(fare_amount) OR isinf(fare_amount)) AND (isfinite(extra) OR isinf(extra)) AND (isfinite(mta_tax) OR isinf(mta_tax))
  AND (isfinite(tip_amount) OR isinf(tip_amount)) AND (isfinite(tolls_amount) OR isinf(tolls_amount))
  AND (isfinite(improvement_surcharge) OR isinf(improvement_surcharge)) AND (isfinite(total_amount) OR isinf(total_amount))
  AND (isfinite(congestion_surcharge) OR isinf(congestion_surcharge))
"""

DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM trip_raw"

STANDARDIZE_TRIPS_SQL = f"""
SELECT source_file,
    {SILVER_CONVERSION_SQL}
FROM trip_raw
"""

DEDUP_REQUESTS_SQL = "SELECT DISTINCT * FROM quote_requests"

PREVIEW_REQUESTS_SQL = "SELECT * FROM quote_requests ORDER BY received_at, request_id LIMIT 20"
