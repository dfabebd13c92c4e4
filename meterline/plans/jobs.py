"""Batch jobs from storage to storage: bronze to silver, silver to gold, and feature export.

Every job takes its input and output locations as arguments and writes with
Spark from the executors; only row counts reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import schemas as S
from meterline.operators import cleaning, star
from meterline.operators.reports import folder_year_month
from meterline.session import use_wall_clock
from meterline.sources import readers, sinks

EMPTIED = "emptied"
LOAD_ID = "load_id"


def bronze_to_silver(spark: SparkSession, bronze_path: str, silver_path: str, fmt: str | None = None) -> None:
    """Clean bronze files into the silver table, replacing what silver held.

    Text files are read with every column as a string and matched by their headers; Parquet files with their
    own schema. What folder names say (year, month, file metadata) takes no part
    in the checks and is not kept. Extra columns of newer exports pass through.
    """
    use_wall_clock(spark)
    fmt = fmt or readers.file_format(bronze_path)
    if fmt == "csv":
        raw = readers.scan_by_header(spark, bronze_path, S.BRONZE_TRIP_COLUMNS[0])
    else:
        raw = readers.scan_by_extension(spark, bronze_path, fmt, file_columns_only=True)
    sinks.write_silver(cleaning.clean_trips(raw), silver_path)


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """The stored silver table."""
    return spark.read.parquet(silver_path)


def silver_to_gold(spark: SparkSession, silver_path: str, gold_root: str) -> None:
    """Fold a silver batch into the gold store: merge the dimensions, then append facts.

    Missing dimension folders are empty dimensions. Facts are written last,
    partitioned by pickup year and month, and never deduplicated.
    """
    use_wall_clock(spark)
    silver = read_silver(spark, silver_path).select(*S.SILVER_COLUMNS)
    star.merge_dimensions(spark, silver, gold_root)
    sinks.append_facts(star.facts_by_month(silver), f"{gold_root}/fact_trips", together=True)


GOLD_TABLES = ["fact_trips", "dim_date", "dim_vendor", "dim_payment", "dim_rate_code"]


def gold_full_refresh(spark: SparkSession, silver_path: str, gold_root: str) -> DataFrame:
    """Rebuild all five gold tables from silver, unpartitioned, replacing earlier contents.

    Returns each table's row count as stored (counted from the written files).
    """
    use_wall_clock(spark)
    silver = read_silver(spark, silver_path).select(*S.SILVER_COLUMNS)
    tables = {"fact_trips": star.fact_trips(silver), **star.dimensions(silver)}
    for name in GOLD_TABLES:
        sinks.overwrite_table(tables[name], f"{gold_root}/{name}")
    counts = [
        spark.read.parquet(f"{gold_root}/{name}")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "rows")
        for name in GOLD_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def load_id(key: Column | str = S.SOURCE_FILE) -> Column:
    """A short, path-safe identifier of a bronze object key (never read back as a number)."""
    return F.concat(F.lit("f"), F.substring(F.sha2(F.col(key) if isinstance(key, str) else key, 256), 1, 16))


def require_bronze_keys(key: str = S.SOURCE_FILE):
    """The key itself, failing the query for a key outside 'bronze/'."""
    k = F.col(key)
    return F.when(k.startswith("bronze/"), k).otherwise(
        F.raise_error(F.concat(F.lit("Object key outside bronze/: "), F.coalesce(k, F.lit("null"))))
    )


def mirror_to_silver(spark: SparkSession, deliveries: DataFrame, silver_root: str) -> None:
    """Clean deliveries in one pass and write each file's latest one under the year and month folders of the file.

    Read the result with `mirrored_silver`. Keys outside 'bronze/' fail the job.
    """
    use_wall_clock(spark)
    checked = deliveries.withColumn(S.SOURCE_FILE, require_bronze_keys())
    write_mirrored(cleaning.clean_per_file(checked), checked.select(S.SOURCE_FILE).distinct(), silver_root)


def write_mirrored(silver: DataFrame, files: DataFrame, silver_root: str) -> None:
    """Write the cleaned rows of some bronze files under the files' year and month folders.

    The folder decides the partition, whatever the trips' own dates, so late
    trips sit in the month after their pickup. Each file is its own load
    sub-partition, so writing a file replaces only that file's earlier output;
    other files of the same month stay. Each of the `files` also gets a row marked
    `emptied`, which is no trip: it takes the old rows' place where no complete row is
    left. Looking for such files first would clean every file twice.
    """
    marks = files.select(S.SOURCE_FILE, F.lit(True).alias(EMPTIED))
    rows = silver.select(*S.SILVER_COLUMNS, S.SOURCE_FILE, F.lit(False).alias(EMPTIED)).unionByName(marks, allowMissingColumns=True)
    fy, fm = folder_year_month()
    out = rows.select(*S.SILVER_COLUMNS, EMPTIED, fy.alias("year"), fm.alias("month"), load_id().alias(LOAD_ID))
    sinks.write_partitions_replacing(out, silver_root, ["year", "month", LOAD_ID])


def mirrored_silver(spark: SparkSession, silver_root: str) -> DataFrame:
    """The rows that `mirror_to_silver` keeps, with the year and month of their file's folder."""
    return spark.read.parquet(silver_root).where(~F.col(EMPTIED)).select(*S.SILVER_COLUMNS, "year", "month")


def append_delivery_facts(spark: SparkSession, deliveries: DataFrame, fact_path: str) -> None:
    """Clean each delivery on its own, all in one pass, and append the facts by pickup year and month.

    Repeats are removed within a delivery only, so a file delivered twice adds its facts twice.
    """
    use_wall_clock(spark)
    silver = cleaning.clean_per_delivery(deliveries)
    sinks.append_facts(star.facts_by_month(silver.select(*S.SILVER_COLUMNS)), fact_path, together=True)


def merge_delivery_dimensions(spark: SparkSession, deliveries: DataFrame, gold_root: str) -> dict[str, int]:
    """Merge the dimensions of any number of deliveries into the gold store.

    The keys of complete rows count. Repeats add no key, so they are not removed first.
    """
    use_wall_clock(spark)
    content = [c for c in deliveries.columns if c not in (S.SOURCE_FILE, S.LANDED_AT)]
    silver = cleaning.standardize_trips(cleaning.drop_incomplete(deliveries.select(*content), content))
    return star.merge_dimensions(spark, silver, gold_root)


def code_dimensions_long(spark: SparkSession, gold_root: str) -> DataFrame:
    """The stored vendor, payment and rate-code dimensions as (dimension, code, label)."""
    out = None
    for dim in S.CODE_DIMENSIONS:
        part = spark.read.schema(dim.schema()).parquet(f"{gold_root}/dim_{dim.name}").select(
            F.lit(dim.name).alias("dimension"), F.col(dim.key).alias("code"), F.col(dim.label).alias("label")
        )
        out = part if out is None else out.unionByName(part)
    return out


def feature_csv_roundtrip(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write rows as headered text and read them back with inferred column types."""
    sinks.write_csv(rows, path)
    return spark.read.option("header", True).option("inferSchema", True).csv(path)
