"""New and replaced files of a folder, each version noted once, for streams to follow.

Spark's file stream knows a file by its path alone, so one replaced in place is never
read again. Here every version of a file (path, modification time, length) becomes a
row of a log, and streams read the log. A batch then names exactly the files it has
to load, however large the folder is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.sources.readers import scan_optional

ARRIVAL_SCHEMA = "path string, modified timestamp, bytes long"
# Files that one batch loads at most.
FILES_AT_ONCE = 1000


def note_arrivals(spark: SparkSession, folder: str, log: str, suffixes: tuple[str, ...] = (".csv", ".parquet")) -> None:
    """Append the file versions below `folder` that the log lacks. Other suffixes are passed over; case does not matter.

    Only the folder is listed; no file is opened. A file still being written is noted
    again once it has its final length and time. One writer at a time per log.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    ending = "(?i)(" + "|".join(s.replace(".", r"\.") for s in suffixes) + ")$"
    found = files.where(F.col("path").rlike(ending)).select("path", F.col("modificationTime").alias("modified"), F.col("length").alias("bytes"))
    known = scan_optional(spark, log, ARRIVAL_SCHEMA)
    if known is not None:
        found = found.join(known, ["path", "modified", "bytes"], "left_anti")
        if found.isEmpty():
            return
    # One row a file: few enough for one task, which keeps the log's files at full size.
    found.coalesce(1).write.mode("append").option("maxRecordsPerFile", FILES_AT_ONCE).parquet(log)


def arrival_stream(spark: SparkSession, log: str) -> DataFrame:
    """The log as a stream whose batches hold at most FILES_AT_ONCE files."""
    return spark.readStream.schema(ARRIVAL_SCHEMA).option("maxFilesPerTrigger", 1).parquet(log)
