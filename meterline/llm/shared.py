"""Intermediate tables in the folder that all executors share, and lookups that move few texts."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FILTER_BITS = 1 << 23
SMALL_ROWS = 2_000_000


def shared_folder(spark) -> None:
    """Use the cluster's checkpoint folder; only where none is set (a local session), make one."""
    if spark.sparkContext.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if not spark.sparkContext.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            import tempfile

            folder = tempfile.mkdtemp(prefix="checkpoints-")
        spark.sparkContext.setCheckpointDir(folder)


def stored(frame: DataFrame) -> DataFrame:
    """Write a frame to the shared checkpoint folder, so that lost executors recompute nothing before it."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stored_table(frame: DataFrame) -> DataFrame:
    """As `stored`, as a compressed table: smaller for lists of numbers, but rows may come back in other partitions."""
    shared_folder(frame.sparkSession)
    path = f"{frame.sparkSession.sparkContext.getCheckpointDir()}/table-{uuid.uuid4().hex}"
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def small_side(ids: DataFrame) -> DataFrame:
    """A stored table of two or three numbers a row, hinted for broadcast where it holds at most SMALL_ROWS rows."""
    return F.broadcast(ids) if ids.count() <= SMALL_ROWS else ids


def likely_rows(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id may be among `ids`: all that are, and a few others.

    The ids become a bit set of one megabyte, whatever their number, so a join that
    follows shuffles the wanted texts instead of all.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(_FILTER_BITS))
    slots = ids.select(slot.alias("slot")).groupBy(F.expr("slot div 32").alias("word"))
    words = slots.agg(F.expr("bit_or(shiftleft(1L, cast(slot % 32 as int)))").alias("bits"))
    found = words.toPandas()
    bits = np.zeros(_FILTER_BITS // 32, dtype=np.int64)
    bits[found["word"].to_numpy(dtype=np.int64)] = found["bits"].to_numpy(dtype=np.int64)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(batch.num_columns - 1).to_numpy()
            wanted = (bits[at // 32] >> (at % 32)) & 1
            yield batch.select(range(batch.num_columns - 1)).filter(pa.array(wanted.astype(bool)))

    return docs.withColumn("slot", slot).mapInArrow(keep, docs.schema)
