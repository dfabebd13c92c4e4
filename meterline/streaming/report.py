"""A gold report that stays current while trip files land: bronze to silver to gold to report.

Every bronze file has its own part in silver, in the facts and in the report, and a
new version of the file replaces all three. The report is a sum over the files' shares,
so a batch costs what its files hold, not what the store holds, and neither the order
of files nor restarts change it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterline import schemas as S
from meterline.operators import cleaning, star
from meterline.operators.joins import small_side
from meterline.plans.jobs import EMPTIED, LOAD_ID, load_id, write_mirrored
from meterline.session import use_wall_clock
from meterline.sources import readers, sinks
from meterline.streaming.arrivals import arrival_stream, note_arrivals

SHARE_KEYS = ["year", "month", "payment_type", "is_rush_hour"]


def _object_key(path: Column, bronze_root: str) -> Column:
    """'bronze/' and the file's path below the bronze folder."""
    bare = re.sub(r"^\w+:(//[^/]*)?", "", bronze_root.rstrip("/"))
    return F.concat(F.lit("bronze/"), F.substring_index(path, f"{bare}/", -1))


def clean_files(spark: SparkSession, paths: list[str], bronze_root: str) -> DataFrame:
    """Silver rows of some bronze files, each cleaned alone, with source_file.

    Text files are matched by header. Typed files keep their types; the surcharge of
    newer exports takes part in the checks, and is missing where a file lacks it.
    """
    text = [p for p in paths if readers.file_format(p) == "csv"]
    typed = [p for p in paths if readers.file_format(p) == "parquet"]
    # What folder names say is no content.
    plain, parts = spark.read.option("recursiveFileLookup", True), []
    for _, files in sorted(readers.text_layouts(spark, text, S.BRONZE_TRIP_COLUMNS[0]).items()) if text else []:
        parts.append(plain.option("header", True).csv(files))
    if typed:
        rows = plain.option("mergeSchema", True).parquet(*typed)
        held = {c.lower() for c in rows.columns}
        lacking = [f for f in S.TYPED_BRONZE_SCHEMA.fields if f.name.lower() not in held]
        parts.append(rows.select("*", "_metadata", *(F.lit(None).cast(f.dataType).alias(f.name) for f in lacking)))
    silver = spark.createDataFrame([], S.SILVER_SCHEMA).withColumn(S.SOURCE_FILE, F.lit(None).cast("string"))
    for rows in parts:
        content = [c for c in rows.columns if c != "_metadata"]
        keyed = rows.select(*content, _object_key(readers.plain_path(), bronze_root).alias(S.SOURCE_FILE))
        silver = silver.unionByName(cleaning.clean_per_file(keyed, replace_redeliveries=False).select(*silver.columns))
    return silver


def fold_files(spark: SparkSession, keys: list[str], silver_root: str, gold_root: str) -> None:
    """Fold the silver of some bronze files into gold: dimensions, then facts, then the files' shares of the report.

    Facts lie by file, pickup year and month. A month that a file no longer has gets a
    row marked `emptied` in place of its old facts.
    """
    own = F.col(LOAD_ID).isin(*(load_id(F.lit(key)) for key in keys))
    silver = spark.read.parquet(silver_root).where(own & ~F.col(EMPTIED)).select(*S.SILVER_COLUMNS, LOAD_ID)
    star.merge_dimensions(spark, silver.select(*S.SILVER_COLUMNS), gold_root)

    facts = star.fact_trips(silver, keep=[LOAD_ID]).withColumn(EMPTIED, F.lit(False))
    shares = facts.groupBy(LOAD_ID, *SHARE_KEYS).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.sum("tip_percentage").alias("tips"),
        F.count("tip_percentage").alias("tipped"),
    ).checkpoint()
    # The shares, a few rows a file, also tell which months each file has now.
    months, fact_root = [LOAD_ID, "year", "month"], f"{gold_root}/fact_trips"
    out, stored = facts, readers.scan_optional(spark, fact_root)
    if stored is not None:
        now = shares.select(*(F.col(c).alias(f"new_{c}") for c in months)).distinct()
        same = [F.col(c).eqNullSafe(F.col(f"new_{c}")) for c in months]
        lost = stored.where(own).select(*months).distinct().join(now, same, "left_anti").withColumn(EMPTIED, F.lit(True))
        # What is read here is replaced next.
        out = facts.unionByName(lost.checkpoint(), allowMissingColumns=True)
    sinks.write_partitions_replacing(out, fact_root, months)

    # A share without trips for every file, so that a file left without facts is replaced too.
    none = spark.createDataFrame([(key, 0) for key in keys], "key string, trips long").select(load_id("key").alias(LOAD_ID), "trips")
    sinks.write_partitions_replacing(shares.unionByName(none, allowMissingColumns=True), f"{gold_root}/report_shares", [LOAD_ID])


def keep_report(spark: SparkSession, bronze_root: str, silver_root: str, gold_root: str, checkpoint: str) -> StreamingQuery:
    """Start loading the new and replaced files of a bronze folder up to the report; runs until caught up.

    Files lie as <bronze_root>/year=Y/month=MM/<name>.csv or .parquet. A file deleted
    before it is loaded is passed over; deleting a loaded file leaves its rows.
    """
    use_wall_clock(spark)
    log = f"{checkpoint.rstrip('/')}/arrivals"
    note_arrivals(spark, bronze_root, log)

    def load(batch: DataFrame, _: int) -> None:
        session = batch.sparkSession
        # At most FILES_AT_ONCE rows, as the log's files are cut to that size.
        found = batch.select("path", _object_key(F.col("path"), bronze_root).alias("key")).distinct().collect()
        files = {row["path"]: row["key"] for row in found if readers.path_exists(session, row["path"])}
        if files:
            keys = sorted(files.values())
            silver = clean_files(session, sorted(files), bronze_root)
            write_mirrored(silver, session.createDataFrame([(k,) for k in keys], f"{S.SOURCE_FILE} string"), silver_root)
            fold_files(session, keys, silver_root, gold_root)

    stream = arrival_stream(spark, log)
    return stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def current_report(spark: SparkSession, gold_root: str) -> DataFrame:
    """Trips, revenue and mean tip percentage per pickup month, payment label and rush-hour flag, from the files' shares."""
    shares = spark.read.parquet(f"{gold_root}/report_shares").where("trips > 0")
    payments = spark.read.schema(S.PAYMENT_DIM.schema()).parquet(f"{gold_root}/dim_payment")
    joined = shares.join(small_side(payments), "payment_type", "left")
    return joined.groupBy("year", "month", "payment_name", "is_rush_hour").agg(
        F.sum("trips").alias("trips"),
        F.sum("revenue").alias("revenue"),
        (F.sum("tips") / F.nullif(F.sum("tipped"), F.lit(0))).alias("avg_tip_percentage"),
    )
