"""Shared layers stored once per session: silver and the feature table.

Many queries start from the same cleaned silver or feature table. Computing
them inside every plan would scan the raw text columns again for each branch
(completeness depends on all of them, so no scan can be pruned), once per
dimension and once for the facts. Writing the layer once to the shared work
folder and reading it back lets every later plan read only the columns it
needs, the way the stored silver and gold layers serve the jobs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.session import scratch_path

_STORED: dict[tuple, str] = {}


def table_version(spark: SparkSession, base_dir: str, table: str) -> tuple:
    """What tells one state of a stored table from another: its files' number, paths, times and lengths. No file is opened."""
    path = f"{base_dir.rstrip('/')}/{table}.parquet"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    state = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()
    return (spark.sparkContext.applicationId, path, *state)


def stored_layer(spark: SparkSession, base_dir: str, table: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The layer `name` derived from one table in `base_dir`, written once per session and again once the table's files change."""
    key = (*table_version(spark, base_dir, table), name)
    path = _STORED.get(key)
    if path is None:
        path = scratch_path(spark, name)
        build().write.parquet(path)
        _STORED[key] = path
    return spark.read.parquet(path)
