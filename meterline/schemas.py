"""Column layouts, code tables and fixed parameters of the trip data model.

Everything that must agree between the batch jobs, the model pipeline and the
quote service lives here, so that training and serving share one definition.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Bronze trip columns in the order a fleet export writes them.
BRONZE_TRIP_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "pickup_longitude",
    "pickup_latitude",
    "RateCodeID",
    "store_and_fwd_flag",
    "dropoff_longitude",
    "dropoff_latitude",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
]

# File metadata carried beside the trip columns of a landed bronze row.
SOURCE_FILE = "source_file"
LANDED_AT = "landed_at"

# Silver conversion spec: (bronze name, silver name, kind), in silver column order.
# kind is "int", "double", "timestamp" or "keep" (copied unchanged).
SILVER_SPEC = [
    ("VendorID", "vendor_id", "int"),
    ("tpep_pickup_datetime", "pickup_datetime", "timestamp"),
    ("tpep_dropoff_datetime", "dropoff_datetime", "timestamp"),
    ("passenger_count", "passenger_count", "int"),
    ("trip_distance", "trip_distance_miles", "double"),
    ("RateCodeID", "rate_code_id", "int"),
    ("store_and_fwd_flag", "store_and_fwd_flag", "keep"),
    ("pickup_longitude", "pickup_longitude", "double"),
    ("pickup_latitude", "pickup_latitude", "double"),
    ("dropoff_longitude", "dropoff_longitude", "double"),
    ("dropoff_latitude", "dropoff_latitude", "double"),
    ("payment_type", "payment_type", "int"),
    ("fare_amount", "fare_amount", "double"),
    ("extra", "extra_amount", "double"),
    ("mta_tax", "mta_tax_amount", "double"),
    ("tip_amount", "tip_amount", "double"),
    ("tolls_amount", "tolls_amount", "double"),
    ("improvement_surcharge", "improvement_surcharge", "double"),
    ("total_amount", "total_amount", "double"),
]

SILVER_COLUMNS = [silver for _, silver, _ in SILVER_SPEC]

_SPARK_TYPES = {
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampType(),
    "keep": T.StringType(),
}

SILVER_SCHEMA = T.StructType(
    [T.StructField(silver, _SPARK_TYPES[kind], True) for _, silver, kind in SILVER_SPEC]
)

BRONZE_CSV_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in BRONZE_TRIP_COLUMNS]
)

# Newer columnar exports: native types, a different spelling of the rate code
# column, and a congestion surcharge; times are wall clock without a zone.
TYPED_BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.LongType(), True),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType(), True),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType(), True),
        T.StructField("passenger_count", T.DoubleType(), True),
        T.StructField("trip_distance", T.DoubleType(), True),
        T.StructField("RatecodeID", T.DoubleType(), True),
        T.StructField("store_and_fwd_flag", T.StringType(), True),
        T.StructField("pickup_longitude", T.DoubleType(), True),
        T.StructField("pickup_latitude", T.DoubleType(), True),
        T.StructField("dropoff_longitude", T.DoubleType(), True),
        T.StructField("dropoff_latitude", T.DoubleType(), True),
        T.StructField("payment_type", T.LongType(), True),
        T.StructField("fare_amount", T.DoubleType(), True),
        T.StructField("extra", T.DoubleType(), True),
        T.StructField("mta_tax", T.DoubleType(), True),
        T.StructField("tip_amount", T.DoubleType(), True),
        T.StructField("tolls_amount", T.DoubleType(), True),
        T.StructField("improvement_surcharge", T.DoubleType(), True),
        T.StructField("total_amount", T.DoubleType(), True),
        T.StructField("congestion_surcharge", T.DoubleType(), True),
    ]
)

# Trip fact columns (27), in table order; year and month are the partition columns.
FACT_COLUMNS = [
    "trip_id",
    "date_key",
    "vendor_id",
    "payment_type",
    "rate_code_id",
    "passenger_count",
    "trip_distance_miles",
    "fare_amount",
    "extra_amount",
    "mta_tax_amount",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_hour",
    "duration_minutes",
    "fare_per_mile",
    "tip_percentage",
    "is_rush_hour",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "year",
    "month",
]

FACT_PARTITIONS = ["year", "month"]

DIM_DATE_SCHEMA = T.StructType(
    [
        T.StructField("full_date", T.DateType(), True),
        T.StructField("date_key", T.IntegerType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("month", T.IntegerType(), True),
        T.StructField("day", T.IntegerType(), True),
        T.StructField("weekday", T.IntegerType(), True),
        T.StructField("quarter", T.IntegerType(), True),
        T.StructField("is_weekend", T.BooleanType(), True),
    ]
)

# Code tables: code -> label, and the label for any other code or a null code.
VENDOR_NAMES = {1: "Creative Mobile Technologies", 2: "VeriFone Inc"}
VENDOR_DEFAULT = "Unknown"

PAYMENT_NAMES = {
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided Trip",
}
PAYMENT_DEFAULT = "Other"

RATE_CODE_NAMES = {
    1: "Standard Rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated Fare",
    6: "Group Ride",
}
RATE_CODE_DEFAULT = "Other"


class CodeDimension:
    """A code dimension: business key, label column, code table and default label."""

    def __init__(self, name, key, label, names, default):
        self.name = name
        self.key = key
        self.label = label
        self.names = names
        self.default = default

    def schema(self) -> T.StructType:
        return T.StructType(
            [
                T.StructField(self.key, T.IntegerType(), True),
                T.StructField(self.label, T.StringType(), True),
            ]
        )


VENDOR_DIM = CodeDimension("vendor", "vendor_id", "vendor_name", VENDOR_NAMES, VENDOR_DEFAULT)
PAYMENT_DIM = CodeDimension(
    "payment", "payment_type", "payment_name", PAYMENT_NAMES, PAYMENT_DEFAULT
)
RATE_CODE_DIM = CodeDimension(
    "rate_code", "rate_code_id", "rate_code_name", RATE_CODE_NAMES, RATE_CODE_DEFAULT
)
CODE_DIMENSIONS = [VENDOR_DIM, PAYMENT_DIM, RATE_CODE_DIM]

# Analysis table (16 columns) taken from the star join.
ANALYSIS_COLUMNS = [
    "rate_code_name",
    "vendor_name",
    "payment_name",
    "passenger_count",
    "pickup_hour",
    "is_rush_hour",
    "month",
    "weekday",
    "is_weekend",
    "trip_distance_miles",
    "duration_minutes",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "fare_amount",
]

ENGINEERED_COLUMNS = [
    "manhattan_dist",
    "haversine_dist",
    "est_speed",
    "pickup_hour_sin",
    "pickup_hour_cos",
]

FEATURE_COLUMNS = ANALYSIS_COLUMNS + ENGINEERED_COLUMNS

# Model inputs shared by training and serving.
NUMERIC_FEATURES = [
    "trip_distance_miles",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "manhattan_dist",
    "haversine_dist",
]
CATEGORICAL_FEATURES = ["rate_code_name", "vendor_name", "weekday"]
LABEL = "fare_amount"
MODEL_COLUMNS = NUMERIC_FEATURES + CATEGORICAL_FEATURES + [LABEL]

# Outlier trimming order and the profiled columns.
TRIM_COLUMNS = [
    "fare_amount",
    "trip_distance_miles",
    "manhattan_dist",
    "haversine_dist",
    "duration_minutes",
    "est_speed",
]
PROFILE_COLUMNS = ["fare_amount", "trip_distance_miles", "duration_minutes", "est_speed"]

# Numeric feature columns in correlation order.
CORRELATION_COLUMNS = [
    "passenger_count",
    "pickup_hour",
    "is_rush_hour",
    "month",
    "weekday",
    "is_weekend",
    "trip_distance_miles",
    "duration_minutes",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "fare_amount",
    "manhattan_dist",
    "haversine_dist",
    "est_speed",
    "pickup_hour_sin",
    "pickup_hour_cos",
]

# Plausibility rules for training trips: (column, low, high), both bounds strict.
PLAUSIBLE_RANGES = [
    ("duration_minutes", 0.5, 180.0),
    ("trip_distance_miles", 0.1, 100.0),
    ("fare_amount", 2.5, 500.0),
]
PASSENGER_RANGE = (1, 6)
MAX_SPEED_MILES_PER_MINUTE = 1.33

# City box used for training trips, bounds included.
CITY_LAT_RANGE = (40.5, 41.0)
CITY_LON_RANGE = (-74.5, -72.5)

# Earth radius in miles: the training definition and the serving variant.
EARTH_RADIUS_MILES = 3956.0
EARTH_RADIUS_MILES_SERVING = 3958.7613

# Metres to miles, as the quote service converts road distances.
MILES_PER_METRE = 0.000621371

# Request boundary polygon, (lat, lon) vertices of an open ring.
REQUEST_BOUNDARY = [
    (40.917577, -74.25909),
    (40.917577, -73.700272),
    (40.477399, -73.700272),
    (40.477399, -74.25909),
]

# Names a quote request may carry.
KNOWN_VENDOR_NAMES = ["Creative Mobile Technologies", "VeriFone Inc"]
KNOWN_RATE_CODE_NAMES = [
    "Standard Rate",
    "JFK",
    "Newark",
    "Nassau or Westchester",
    "Negotiated Fare",
    "Group Ride",
]

REQUEST_FIELDS = [
    "pickup_latitude",
    "pickup_longitude",
    "dropoff_latitude",
    "dropoff_longitude",
    "vendor_name",
    "rate_code_name",
]

ROUTE_KEY = ["pickup_lat_e6", "pickup_lon_e6", "dropoff_lat_e6", "dropoff_lon_e6"]

QUOTE_CURRENCY = "USD"

SEED = 42
