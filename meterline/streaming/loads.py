"""Incremental bronze -> silver -> gold with Structured Streaming.

Files are picked up as they land; progress lives in a checkpoint, so a
restart neither loses nor repeats a file. Each bronze file is a load with its
own sub-partition in silver and gold, and every write replaces whole load
partitions, so a redelivered or replayed file replaces its earlier output
instead of adding to it. No watermark is used: a late trip simply lands in its
pickup month, and nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meterline import schemas as S
from meterline.operators import cleaning, star
from meterline.plans.jobs import LOAD_ID, load_id
from meterline.session import use_wall_clock
from meterline.sources import sinks
from meterline.sources.readers import path_exists, plain_path, text_layouts
from meterline.streaming.arrivals import ARRIVAL_SCHEMA, FILES_AT_ONCE, arrival_stream, note_arrivals

# A landing folder keeps each delivery's metadata in its path:
# <root>/landed_at=<time>/source_file=<object key>/<files>.
LANDING_METADATA = [
    T.StructField(S.LANDED_AT, T.TimestampType(), True),
    T.StructField(S.SOURCE_FILE, T.StringType(), True),
]

SILVER_LOAD_SCHEMA = T.StructType(
    [T.StructField(S.SOURCE_FILE, T.StringType(), True)]
    + list(S.SILVER_SCHEMA.fields)
    + [T.StructField(LOAD_ID, T.StringType(), True)]
)


def landing_schema(trip_schema: T.StructType | None = None) -> T.StructType:
    """Trip columns (all strings for text exports by default) plus the landing metadata."""
    trips = trip_schema or S.BRONZE_CSV_SCHEMA
    return T.StructType(list(trips.fields) + LANDING_METADATA)


def _object_key(path: Column) -> Column:
    """The key that a landed file's source_file folder names, or else its path, from `bronze/` on if it has that part."""
    named = F.regexp_extract(path, f"/{S.SOURCE_FILE}=([^/]*)/", 1)
    own = F.regexp_replace(path, "^file:/+", "file:///")
    plain = F.when(own.contains("/bronze/"), F.concat(F.lit("bronze/"), F.substring_index(own, "/bronze/", -1))).otherwise(own)
    return F.when(named != "", F.url_decode(F.replace(named, F.lit("+"), F.lit("%2B")))).otherwise(plain)


def _read_landed(spark: SparkSession, landing_root: str, files: list[str], fmt: str, trip_schema: T.StructType | None) -> DataFrame:
    """The rows of some landed files, with their object key and landing time.

    Text files are matched by their headers, whatever the order of their columns.
    Where folders do not name the landing time, it is the file's modification time.
    """
    schema = landing_schema(trip_schema)
    layouts = text_layouts(spark, files, S.BRONZE_TRIP_COLUMNS[0]) if fmt == "csv" else {tuple(schema.names): files}
    declared = {field.name: field for field in schema.fields}
    found = spark.createDataFrame([], schema)
    metadata = {S.SOURCE_FILE: _object_key(plain_path()), S.LANDED_AT: F.col("_metadata.file_modification_time")}
    for header, own in sorted(layouts.items()):
        names = [*(n for n in header if n not in metadata), *metadata]
        layout = T.StructType([declared.get(name, T.StructField(name, T.StringType(), True)) for name in names])
        rows = spark.read.option("basePath", landing_root).option("header", True).format(fmt).schema(layout).load(own)
        kept = [n for n in schema.names if n in names]
        found = found.unionByName(
            rows.select(*(F.coalesce(n, metadata[n]).alias(n) if n in metadata else F.col(n) for n in kept)), allowMissingColumns=True
        )
    return found


def write_silver_loads(touched: DataFrame, landed: DataFrame, silver_root: str) -> None:
    """Clean the files named in `touched` from all that has `landed` of them, and replace their silver loads.

    Every load also gets a marker, a row without a source file. Where no complete row is
    left, it empties the load and tells later jobs so.
    """
    # A few rows a file, kept so that the landed text is not read again for each use.
    deliveries = landed.select(S.SOURCE_FILE, S.LANDED_AT).distinct().checkpoint()
    # One row for each of at most FILES_AT_ONCE touched files.
    latest = landed.join(F.broadcast(cleaning.latest_deliveries(deliveries)), [S.SOURCE_FILE, S.LANDED_AT], "left_semi")
    silver = cleaning.clean_per_file(latest, replace_redeliveries=False).withColumn(LOAD_ID, load_id())
    out = silver.unionByName(touched.select(load_id().alias(LOAD_ID)), allowMissingColumns=True)
    sinks.write_partitions_replacing(out, silver_root, [LOAD_ID])


def stream_to_silver(
    spark: SparkSession,
    landing_root: str,
    silver_root: str,
    checkpoint: str,
    fmt: str = "csv",
    trip_schema: T.StructType | None = None,
) -> StreamingQuery:
    """Start cleaning bronze files into silver as they land; runs until caught up.

    Text landings are read with every trip column a string; for typed landings
    pass their `trip_schema` (such as TYPED_BRONZE_SCHEMA), whose extra columns
    take part in the checks and pass through. Repeats are removed within a file
    only. A file delivered again, or replaced in place, replaces its own silver
    load, so batch boundaries and restarts do not change the result.
    """
    use_wall_clock(spark)
    log = f"{checkpoint.rstrip('/')}/arrivals"
    note_arrivals(spark, landing_root, log, suffixes=("",))

    def write(batch: DataFrame, _: int) -> None:
        session = batch.sparkSession
        keyed = lambda files: files.select("path", _object_key(F.col("path")).alias(S.SOURCE_FILE)).distinct()
        # Parts of one delivery may arrive in different batches, so all parts of a touched file are read.
        parts = keyed(session.read.schema(ARRIVAL_SCHEMA).parquet(log)).join(F.broadcast(keyed(batch).select(S.SOURCE_FILE).distinct()), S.SOURCE_FILE, "left_semi")
        # Only the parts of at most FILES_AT_ONCE touched files come to the driver.
        files = {row["path"]: row[S.SOURCE_FILE] for row in parts.collect() if path_exists(session, row["path"])}
        if files:
            touched = session.createDataFrame([(key,) for key in sorted(set(files.values()))], f"{S.SOURCE_FILE} string")
            write_silver_loads(touched, _read_landed(session, landing_root, sorted(files), fmt, trip_schema), silver_root)

    return (
        arrival_stream(spark, log).writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def fold_loads_into_gold(spark: SparkSession, batch: DataFrame, silver_root: str, gold_root: str) -> None:
    """Fold every load touched by a batch into gold: dimensions first, then the load's facts.

    A load may span batches, so each touched load is re-read whole from silver
    (partition pruning on the load id). Facts are stored by load, then pickup
    year and month. A load whose stored months all reappear is replaced with
    one partition-replacing write; a load that lost a month (a corrected
    redelivery) has its whole folder rewritten, so no old fact of it survives.
    """
    # At most one load id for each of the FILES_AT_ONCE files of a batch.
    touched = [r[LOAD_ID] for r in batch.select(LOAD_ID).distinct().collect()]
    if not touched:
        return
    loads = (
        spark.read.schema(SILVER_LOAD_SCHEMA)
        .parquet(silver_root)
        .where(F.col(LOAD_ID).isin(touched) & F.col(S.SOURCE_FILE).isNotNull())
    )
    star.merge_dimensions(spark, loads.select(*S.SILVER_COLUMNS), gold_root)
    facts = star.fact_trips(loads, keep=[LOAD_ID])
    fact_root = f"{gold_root}/fact_trips"
    shrinking = _loads_losing_months(spark, fact_root, facts, touched)
    for load in shrinking:
        part = facts.where(F.col(LOAD_ID) == load).drop(LOAD_ID)
        part.write.mode("overwrite").partitionBy("year", "month").parquet(f"{fact_root}/{LOAD_ID}={load}")
    rest = facts.where(~F.col(LOAD_ID).isin(shrinking)) if shrinking else facts
    # A silver file holds one load, and a load few months, so the facts need no shuffle.
    sinks.write_partitions_replacing(rest, fact_root, [LOAD_ID, "year", "month"], together=True)


def _loads_losing_months(spark: SparkSession, fact_root: str, facts: DataFrame, touched: list[str]) -> list[str]:
    """Touched loads with a stored (year, month) that their new facts no longer have.

    Only partition columns are read of the stored facts, and new facts only of loads
    that were stored before; the result is bounded by the loads of one batch.
    """
    from meterline.sources.readers import scan_optional

    stored = scan_optional(spark, fact_root)
    if stored is None:
        return []
    old = stored.select(LOAD_ID, "year", "month").where(F.col(LOAD_ID).isin(touched)).distinct()
    again = [r[LOAD_ID] for r in old.select(LOAD_ID).distinct().collect()]
    if not again:
        return []
    new = facts.where(F.col(LOAD_ID).isin(again)).select(
        F.col(LOAD_ID).alias("n_load"), F.col("year").alias("n_year"), F.col("month").alias("n_month")
    ).distinct()
    cond = (
        F.col(LOAD_ID).eqNullSafe(F.col("n_load"))
        & F.col("year").eqNullSafe(F.col("n_year"))
        & F.col("month").eqNullSafe(F.col("n_month"))
    )
    lost = old.join(new, cond, "left_anti").select(LOAD_ID).distinct()
    return [r[LOAD_ID] for r in lost.collect()]


def stream_to_gold(spark: SparkSession, silver_root: str, gold_root: str, checkpoint: str) -> StreamingQuery:
    """Start folding new silver files into the gold store; runs until caught up."""
    use_wall_clock(spark)
    stream = (
        spark.readStream.schema(SILVER_LOAD_SCHEMA)
        .option("ignoreMissingFiles", True)
        .option("maxFilesPerTrigger", FILES_AT_ONCE)
        .parquet(silver_root)
        # A batch only names its loads; their rows are read from silver.
        .select(LOAD_ID)
    )
    return (
        stream.writeStream.foreachBatch(lambda df, _: fold_loads_into_gold(spark, df, silver_root, gold_root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_gold_facts(spark: SparkSession, gold_root: str) -> DataFrame:
    """The load-partitioned fact table, as its 27 fact columns."""
    return spark.read.parquet(f"{gold_root}/fact_trips").select(*S.FACT_COLUMNS)


def read_silver_loads(spark: SparkSession, silver_root: str) -> DataFrame:
    """Per-load silver without its load id (extra export columns included when present)."""
    return spark.read.parquet(silver_root).where(F.col(S.SOURCE_FILE).isNotNull()).drop(LOAD_ID)
