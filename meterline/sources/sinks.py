"""Writers for the silver and gold layers.

No writer funnels a table through one task. Partitioned writes first ask for
a rebalance by the partition columns: adaptive execution then splits
oversized partitions and merges small ones, so each output folder gets a few
evenly sized files instead of one file per task and partition, and a month
holding a large share of the rows is still written by many tasks. Whole-table
writes skip that extra shuffle: their rows come out of a shuffle that adaptive
execution already coalesces, or straight from input splits. maxRecordsPerFile
bounds any single file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterline import schemas as S

DEFAULT_MAX_RECORDS_PER_FILE = 5_000_000
# A compressed text file is read by one task, so it holds fewer rows.
TEXT_MAX_RECORDS_PER_FILE = 1_000_000


def write_silver(df: DataFrame, path: str, max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE) -> None:
    """Replace the silver folder with the rows of `df` as Parquet."""
    (
        df.write.mode("overwrite")
        .option("maxRecordsPerFile", max_records_per_file)
        .parquet(path)
    )


def write_partitions_replacing(
    df: DataFrame,
    path: str,
    partition_cols: list[str],
    max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE,
    together: bool = False,
) -> None:
    """Write `df` partitioned by `partition_cols`, replacing only the partitions it holds.

    Other partitions stored under `path` stay untouched (dynamic overwrite). Rows that
    already lie `together`, few partitions to a task, are written where they are.
    """
    (
        (df if together else df.hint("rebalance", *partition_cols)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def append_facts(
    df: DataFrame, path: str, max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE, together: bool = False
) -> None:
    """Append trip facts partitioned by pickup year and month; nothing is deduplicated.

    Rows whose months already lie `together` are written where they are.
    """
    (
        (df if together else df.hint("rebalance", *S.FACT_PARTITIONS)).write.mode("append")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(*S.FACT_PARTITIONS)
        .parquet(path)
    )


def overwrite_table(df: DataFrame, path: str, max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE) -> None:
    """Replace a whole unpartitioned table."""
    df.write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file).parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to an unpartitioned table."""
    df.write.mode("append").parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Headered comma-separated text, compressed with gzip; values are written verbatim (no trimming)."""
    (
        df.write.mode("overwrite")
        .option("compression", "gzip")
        .option("maxRecordsPerFile", TEXT_MAX_RECORDS_PER_FILE)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
