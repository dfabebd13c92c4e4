"""Silver to gold: the trip fact, its four dimensions, the star join and dimension merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import schemas as S
from meterline.functions import columns as C
from meterline.operators.joins import small_side
from meterline.sources import readers, sinks


def dim_date_from_dates(dates: DataFrame, date_col: str = "full_date") -> DataFrame:
    """Calendar rows for distinct dates; a null date gives one all-null row."""
    d = F.col(date_col)
    return dates.select(d.alias("full_date")).distinct().select(
        "full_date",
        C.date_key("full_date").alias("date_key"),
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day"),
        C.weekday("full_date").alias("weekday"),
        F.quarter("full_date").alias("quarter"),
        C.is_weekend("full_date").alias("is_weekend"),
    )


def dim_date(silver: DataFrame) -> DataFrame:
    """One row per distinct pickup date observed in silver; gaps are not filled."""
    return dim_date_from_dates(silver.select(F.to_date("pickup_datetime").alias("full_date")))


def code_dimension(silver: DataFrame, dim: S.CodeDimension) -> DataFrame:
    """One row per distinct observed code (a null code once) with its label."""
    return silver.select(dim.key).distinct().select(
        dim.key, C.decode_label(dim.key, dim.names, dim.default).alias(dim.label)
    )


def dim_vendor(silver: DataFrame) -> DataFrame:
    """Vendor dimension of silver."""
    return code_dimension(silver, S.VENDOR_DIM)


def dim_payment(silver: DataFrame) -> DataFrame:
    """Payment dimension of silver."""
    return code_dimension(silver, S.PAYMENT_DIM)


def dim_rate_code(silver: DataFrame) -> DataFrame:
    """Rate-code dimension of silver."""
    return code_dimension(silver, S.RATE_CODE_DIM)


def observed_keys(silver: DataFrame) -> DataFrame:
    """Distinct (pickup date, vendor, payment, rate code) combinations.

    One partially aggregated distinct feeds all four dimensions, so silver is
    scanned once for them; the result is tiny (dates x codes).
    """
    return silver.select(
        F.to_date("pickup_datetime").alias("full_date"),
        *[d.key for d in S.CODE_DIMENSIONS],
    ).distinct()


def dimensions(silver: DataFrame) -> dict[str, DataFrame]:
    """All four dimensions of a silver table, keyed by table name."""
    keys = observed_keys(silver)
    return {
        "dim_date": dim_date_from_dates(keys),
        "dim_vendor": code_dimension(keys, S.VENDOR_DIM),
        "dim_payment": code_dimension(keys, S.PAYMENT_DIM),
        "dim_rate_code": code_dimension(keys, S.RATE_CODE_DIM),
    }


def fact_trips(silver: DataFrame, keep: list[str] = ()) -> DataFrame:
    """The 27-column trip fact, one row per silver row; store_and_fwd_flag is dropped.

    `keep` columns (such as a load id) are carried after the fact columns.
    """
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    hour = F.hour(pickup)
    derived = {
        "trip_id": C.trip_id(),
        "date_key": C.date_key(pickup),
        "pickup_hour": hour,
        "duration_minutes": C.duration_minutes(pickup, dropoff),
        "fare_per_mile": C.fare_per_mile("fare_amount", "trip_distance_miles"),
        "tip_percentage": C.tip_percentage("tip_amount", "fare_amount"),
        "is_rush_hour": C.is_rush_hour(hour),
        "year": F.year(pickup),
        "month": F.month(pickup),
    }
    return silver.select(
        *[derived[c].alias(c) if c in derived else F.col(c) for c in S.FACT_COLUMNS], *keep
    )


def facts_by_month(silver: DataFrame) -> DataFrame:
    """The trip fact with its rows dealt out and sorted by pickup year and month, as they are stored.

    The silver rows are moved and sorted, and the fact's own columns are derived
    afterwards: the trip id alone would nearly double what is shuffled.
    """
    months = {"year": F.year("pickup_datetime"), "month": F.month("pickup_datetime")}
    dealt = silver.withColumns(months).hint("rebalance", *months)
    # Sorted by the expressions that the fact derives, so that the write does not sort again.
    return fact_trips(dealt.sortWithinPartitions(*months.values()))


def star_join(
    facts: DataFrame,
    dim_date_df: DataFrame,
    dim_vendor_df: DataFrame,
    dim_payment_df: DataFrame,
    dim_rate_code_df: DataFrame,
) -> DataFrame:
    """Left-join facts to the four dimensions; every fact is kept exactly once.

    Null or unmatched keys keep null dimension columns (equality never matches
    null). Dimensions hold one row per key; each is broadcast after its row
    count is checked against the broadcast bound, so facts are never shuffled
    for the join and a code shared by a large share of the facts costs nothing
    extra. A dimension beyond the bound falls back to a shuffled join.
    """
    date_cols = ["date_key", "full_date", "year", "month", "day", "weekday", "quarter", "is_weekend"]
    out = facts.drop(*S.FACT_PARTITIONS)
    out = out.join(small_side(dim_date_df.select(*date_cols)), "date_key", "left")
    for dim, df in (
        (S.VENDOR_DIM, dim_vendor_df),
        (S.PAYMENT_DIM, dim_payment_df),
        (S.RATE_CODE_DIM, dim_rate_code_df),
    ):
        out = out.join(small_side(df.select(dim.key, dim.label)), dim.key, "left")
    fact_cols = [c for c in S.FACT_COLUMNS if c not in S.FACT_PARTITIONS]
    return out.select(
        *fact_cols,
        *date_cols[1:],
        *[d.label for d in S.CODE_DIMENSIONS],
    )


def star_from_silver(silver: DataFrame) -> DataFrame:
    """Facts and dimensions of one silver table, joined.

    All four dimensions come from one distinct over the key columns. Each is
    broadcast by its own row count, however many combinations of keys occur.
    """
    dims = dimensions_from_keys(observed_keys(silver))
    return star_join(
        fact_trips(silver), dims["dim_date"], dims["dim_vendor"], dims["dim_payment"], dims["dim_rate_code"]
    )


def union_batches(*frames: DataFrame) -> DataFrame:
    """Bag union matched by column name; nothing is removed."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


DIM_SCHEMAS = {
    "dim_date": S.DIM_DATE_SCHEMA,
    "dim_vendor": S.VENDOR_DIM.schema(),
    "dim_payment": S.PAYMENT_DIM.schema(),
    "dim_rate_code": S.RATE_CODE_DIM.schema(),
}
DIM_KEYS = {
    "dim_date": "full_date",
    "dim_vendor": S.VENDOR_DIM.key,
    "dim_payment": S.PAYMENT_DIM.key,
    "dim_rate_code": S.RATE_CODE_DIM.key,
}


def unseen_keys(new_rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Rows of `new_rows` whose key (null-safe) is not stored yet, one per key."""
    fresh = new_rows.dropDuplicates([key])
    stored_keys = stored.select(F.col(key).alias("_stored_key")).distinct()
    return fresh.join(
        stored_keys, F.col(key).eqNullSafe(F.col("_stored_key")), "left_anti"
    )


def merge_dimension(spark: SparkSession, new_rows: DataFrame, path: str, key: str, schema) -> int:
    """Fold a delivery's dimension rows into the stored dimension at `path`.

    A missing folder is an empty dimension. Only keys not yet stored are
    appended; stored rows win and nothing is deleted, so merging the same rows
    again changes nothing. One writer at a time per dimension. Returns the
    number of rows added.
    """
    stored = readers.scan_optional(spark, path, schema)
    new_rows = new_rows.select(*schema.fieldNames())
    if stored is None:
        fresh = new_rows.dropDuplicates([key])
    else:
        fresh = unseen_keys(new_rows, stored, key)
    # Cut the lineage to the stored files before appending next to them.
    fresh = fresh.checkpoint(eager=True)
    added = fresh.count()
    if stored is None or added:
        sinks.append_table(fresh, path)
    return added


def merge_dimensions(spark: SparkSession, silver: DataFrame, gold_root: str) -> dict[str, int]:
    """Merge all four dimensions of a silver batch into the gold store."""
    keys = observed_keys(silver).cache()
    dims = dimensions_from_keys(keys)
    added = {
        name: merge_dimension(spark, df, f"{gold_root}/{name}", DIM_KEYS[name], DIM_SCHEMAS[name])
        for name, df in dims.items()
    }
    keys.unpersist()
    return added


def dimensions_from_keys(keys: DataFrame) -> dict[str, DataFrame]:
    """The four dimensions from already distinct (date, vendor, payment, rate) keys."""
    return {
        "dim_date": dim_date_from_dates(keys),
        "dim_vendor": code_dimension(keys, S.VENDOR_DIM),
        "dim_payment": code_dimension(keys, S.PAYMENT_DIM),
        "dim_rate_code": code_dimension(keys, S.RATE_CODE_DIM),
    }


def read_gold(spark: SparkSession, gold_root: str) -> dict[str, DataFrame]:
    """The stored fact table and dimensions of a gold store."""
    out = {"fact_trips": spark.read.parquet(f"{gold_root}/fact_trips")}
    for name, schema in DIM_SCHEMAS.items():
        out[name] = spark.read.schema(schema).parquet(f"{gold_root}/{name}")
    return out
