"""Data-quality and lineage reports over landed bronze, silver and facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline import schemas as S
from meterline.functions import columns as C
from meterline.operators import cleaning
from meterline.sources.readers import format_of


def quality_funnel(raw: DataFrame) -> DataFrame:
    """Raw rows surviving each validation stage, and their share of all raw rows.

    Stages: bronze (all rows), complete (no null trip column), distinct
    (distinct complete rows: silver), typed (silver rows whose 19 converted
    columns are all non-null). Two aggregate passes; four numbers reach the driver.
    """
    trips = cleaning.trip_columns(raw)
    complete = F.lit(True)
    for c in trips:
        complete = complete & F.col(c).isNotNull()
    first = raw.agg(F.count(F.lit(1)).alias("bronze"), F.count_if(complete).alias("complete")).first()
    silver = cleaning.clean_trips(raw.select(*trips))
    typed = F.lit(True)
    for c in S.SILVER_COLUMNS:
        typed = typed & F.col(c).isNotNull()
    second = silver.agg(F.count(F.lit(1)).alias("distinct"), F.count_if(typed).alias("typed")).first()
    total = first["bronze"]
    rows = [
        ("bronze", first["bronze"]),
        ("complete", first["complete"]),
        ("distinct", second["distinct"]),
        ("typed", second["typed"]),
    ]
    data = [(stage, int(n), (n / total) if total else None) for stage, n in rows]
    return raw.sparkSession.createDataFrame(data, "stage string, rows bigint, share double")


def folder_year_month(key: str = S.SOURCE_FILE) -> tuple:
    """Year and month from the 'year=' and 'month=' folders of an object key."""
    k = F.col(key)
    year = F.regexp_extract(k, r"year=(\d+)", 1)
    month = F.regexp_extract(k, r"month=(\d+)", 1)
    return (
        F.when(year != "", year.cast("int")).alias("folder_year"),
        F.when(month != "", month.cast("int")).alias("folder_month"),
    )


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Per bronze file: silver rows, rows picked up before the folder month, and rows after it or without a pickup."""
    files = raw.select(S.SOURCE_FILE).distinct()
    silver = cleaning.clean_per_file(raw)
    fy, fm = folder_year_month()
    first_day = F.make_timestamp_ntz(F.col("folder_year"), F.col("folder_month"), F.lit(1), F.lit(0), F.lit(0), F.lit(0)).cast("timestamp")
    next_month = F.add_months(first_day, 1).cast("timestamp")
    p = F.col("pickup_datetime")
    per_file = (
        silver.select(S.SOURCE_FILE, fy, fm, p)
        .groupBy(S.SOURCE_FILE, "folder_year", "folder_month")
        .agg(
            F.count(F.lit(1)).alias("silver_rows"),
            F.count_if(p < first_day).alias("late_rows"),
            F.count_if(p.isNull() | (p >= next_month)).alias("off_rows"),
        )
        .drop("folder_year", "folder_month")
    )
    fy, fm = folder_year_month()
    return files.join(per_file, S.SOURCE_FILE, "left").select(
        S.SOURCE_FILE,
        fy,
        fm,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("silver_rows", "late_rows", "off_rows")],
    )


def duplicate_trip_ids(facts: DataFrame) -> DataFrame:
    """Trip ids carried by two or more fact rows, with the number of distinct whole rows among them.

    One narrow shuffle of (trip id, row fingerprint) with partial counts and
    fingerprint bounds settles every id whose rows are all copies; only the
    rare ids whose rows differ get an exact distinct count, on their rows alone.
    """
    pairs = facts.select("trip_id", C.row_fingerprint(facts).alias("fp"))
    by_id = (
        pairs.groupBy("trip_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("fp").alias("lo"), F.max("fp").alias("hi"))
        .where(F.col("rows") >= 2)
    )
    copies = by_id.where(F.col("lo") == F.col("hi")).select(
        "trip_id", F.col("rows").cast("bigint").alias("rows"), F.lit(1).cast("bigint").alias("distinct_rows")
    )
    mixed = by_id.where(F.col("lo") != F.col("hi")).select("trip_id", "rows")
    counted = (
        pairs.join(mixed.select("trip_id"), "trip_id", "left_semi")
        .groupBy("trip_id")
        .agg(F.count_distinct("fp").cast("bigint").alias("distinct_rows"))
    )
    differing = mixed.join(counted, "trip_id").select(
        "trip_id", F.col("rows").cast("bigint").alias("rows"), "distinct_rows"
    )
    return copies.unionByName(differing)


def load_lineage(raw: DataFrame) -> DataFrame:
    """Per bronze file: deliveries, raw rows, latest landing, silver rows, fact rows and fact months.

    Silver is the per-file cleaning (a redelivery replaces its file), and the
    facts are the replay-safe ones: exactly one fact per silver row of the file.
    """
    bronze = raw.groupBy(S.SOURCE_FILE).agg(
        F.count_distinct(S.LANDED_AT).cast("int").alias("deliveries"),
        F.count(F.lit(1)).alias("bronze_rows"),
        F.max(S.LANDED_AT).alias("last_landed_at"),
    )
    silver = cleaning.clean_per_file(raw)
    facts = silver.select(S.SOURCE_FILE, F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month"))
    per_file = facts.groupBy(S.SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_distinct(F.struct("year", "month")).cast("int").alias("fact_months"),
    )
    out = bronze.join(per_file, S.SOURCE_FILE, "left")
    return out.select(
        S.SOURCE_FILE,
        "deliveries",
        "bronze_rows",
        "last_landed_at",
        F.coalesce("silver_rows", F.lit(0)).cast("bigint").alias("silver_rows"),
        F.coalesce("silver_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
        F.coalesce("fact_months", F.lit(0)).cast("int").alias("fact_months"),
    )


def scan_report(landed: dict[str, DataFrame]) -> DataFrame:
    """Per bronze file: the reader its suffix selects, its rows, and the columns that reader yields.

    `landed` maps a reader ('csv', 'parquet') to the rows it read, with their
    `source_file`. A key with an unsupported suffix fails the query.
    """
    parts = []
    for fmt, df in landed.items():
        width = len([c for c in df.columns if c not in (S.SOURCE_FILE, S.LANDED_AT)])
        parts.append(
            df.groupBy(S.SOURCE_FILE)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(S.SOURCE_FILE, format_of(S.SOURCE_FILE).alias("format"), "rows", F.lit(width).alias("columns"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
