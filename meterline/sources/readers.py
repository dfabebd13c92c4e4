"""Readers for bronze files, stored layers and the landed trip tables."""

from __future__ import annotations

import csv

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline import schemas as S

SUPPORTED_FORMATS = {".csv": "csv", ".parquet": "parquet"}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One stored Parquet table `<base_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Headered text files; every column is read as a string (no type inference)."""
    reader = spark.read.option("header", True).option("inferSchema", False)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Parquet file or folder, with the schema the files describe."""
    return spark.read.parquet(path)


def file_format(path: str) -> str:
    """'csv' or 'parquet' by the lower-cased suffix; any other suffix raises ValueError."""
    lower = path.rstrip("/").lower()
    for suffix, fmt in SUPPORTED_FORMATS.items():
        if lower.endswith(suffix):
            return fmt
    raise ValueError(f"Unsupported bronze file format: {path}")


def format_of(key: Column | str) -> Column:
    """Column form of file_format: a key with another suffix fails the query."""
    k = F.lower(F.col(key) if isinstance(key, str) else key)
    expr = None
    for suffix, fmt in SUPPORTED_FORMATS.items():
        cond = k.endswith(suffix)
        expr = F.when(cond, F.lit(fmt)) if expr is None else expr.when(cond, F.lit(fmt))
    return expr.otherwise(
        F.raise_error(F.concat(F.lit("Unsupported bronze file format: "), k))
    )


def scan_by_extension(spark: SparkSession, path: str, fmt: str | None = None, file_columns_only: bool = False) -> DataFrame:
    """Read a bronze file with the reader its suffix selects.

    Folders carry no suffix, so pass `fmt` for them. With `file_columns_only`,
    folder names such as year=2016 add no columns.
    """
    fmt = fmt or file_format(path)
    reader = spark.read.option("recursiveFileLookup", file_columns_only)
    if fmt == "csv":
        return reader.option("header", True).option("inferSchema", False).csv(path)
    if fmt == "parquet":
        return reader.parquet(path)
    raise ValueError(f"Unsupported bronze file format: {fmt}")


def plain_path() -> Column:
    """The path of a row's file as readers take it; Spark gives it with escaped characters."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def text_layouts(spark: SparkSession, path: str | list[str], name: str) -> dict[tuple[str, ...], list[str]]:
    """The different headers of the text files below some paths, each with its files.

    A header is a line that holds the column name `name`, which no value does. Finding
    them reads the text once; only headers and file names reach the driver.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path)
    heads = lines.where(F.col("value").contains(name)).select("value", plain_path().alias("file")).groupBy("value").agg(F.collect_set("file").alias("files"))
    return {tuple(next(csv.reader([row["value"]]))): sorted(row["files"]) for row in heads.collect()}


def scan_by_header(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Headered text files in which the same columns may stand in different orders, all as strings.

    Spark takes one header for all files of a read, so files are read by header and put
    together by column name. A column that some files lack is null in their rows.
    """
    layouts = text_layouts(spark, path, name)
    if len(layouts) < 2:
        return scan_by_extension(spark, path, "csv", file_columns_only=True)
    found = None
    for _, files in sorted(layouts.items()):
        part = spark.read.option("header", True).option("recursiveFileLookup", True).csv(files)
        found = part if found is None else found.unionByName(part, allowMissingColumns=True)
    return found


def scan_optional(
    spark: SparkSession, path: str, schema: T.StructType | str | None = None, fmt: str = "parquet"
) -> DataFrame | None:
    """Read a stored table, or return None when its folder does not exist.

    Only a missing path is treated as absence; every other storage error
    propagates. With a `schema`, an existing folder without data files reads as
    an empty table; without one, its schema cannot be known and reading fails.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.load(path)
    except AnalysisException as exc:
        if _is_missing_path(exc):
            return None
        raise


def _is_missing_path(exc: AnalysisException) -> bool:
    cond = exc.getCondition() or ""
    return cond == "PATH_NOT_FOUND" or "Path does not exist" in str(exc)


def with_file_metadata(df: DataFrame, root: str | None = None) -> DataFrame:
    """Attach the object key and landing time of each row's file.

    A landing layout that keeps them as `source_file=` / `landed_at=` folders
    already provides both columns; otherwise they come from the file's path
    (from `root` on, when given) and modification time.
    """
    if S.SOURCE_FILE not in df.columns:
        path = F.col("_metadata.file_path")
        key = path if root is None else F.substring_index(path, root.rstrip("/") + "/", -1)
        df = df.withColumn(S.SOURCE_FILE, key)
    if S.LANDED_AT not in df.columns:
        df = df.withColumn(S.LANDED_AT, F.col("_metadata.file_modification_time"))
    return df


def read_landed_bronze(spark: SparkSession, path: str, fmt: str, root: str | None = None) -> DataFrame:
    """Bronze rows with their file metadata (`source_file`, `landed_at`)."""
    if fmt == "csv":
        df = scan_csv(spark, path)
    else:
        df = scan_parquet(spark, path)
    return with_file_metadata(df, root)
