"""Deliveries processed together, and stored layers that follow their table; rows are built here."""

from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from meterline import schemas as S
from meterline.operators import cleaning
from meterline.plans import jobs, trips
from meterline.session import scratch_path
from test_operators import RAW_SCHEMA, raw_row


def test_deliveries_cleaned_together_equal_one_by_one(spark):
    # A file, the same file again with one row less, and another file with equal rows.
    deliveries = [
        ("bronze/year=2016/month=1/a.csv", datetime(2016, 2, 1), [raw_row(), raw_row(), raw_row(VendorID="2")]),
        ("bronze/year=2016/month=1/a.csv", datetime(2016, 2, 2), [raw_row()]),
        ("bronze/year=2016/month=2/b.csv", datetime(2016, 3, 1), [raw_row(), raw_row(VendorID=None)]),
    ]
    landed = f"{RAW_SCHEMA}, {S.SOURCE_FILE} string, {S.LANDED_AT} timestamp"
    frames = [spark.createDataFrame([(*row, key, at) for row in rows], landed) for key, at, rows in deliveries]
    every = frames[0].union(frames[1]).union(frames[2])
    stores = {}
    for name, batches in (("together", [every]), ("singly", frames)):
        facts, gold, silver = (scratch_path(spark, f"{name}-{part}") for part in ("facts", "gold", "silver"))
        for batch in batches:
            jobs.append_delivery_facts(spark, batch, facts)
            jobs.merge_delivery_dimensions(spark, batch, gold)
            jobs.mirror_to_silver(spark, batch, silver)
        tables = spark.read.parquet(facts), jobs.code_dimensions_long(spark, gold), jobs.mirrored_silver(spark, silver)
        stores[name] = [Counter(tuple(row) for row in table.collect()) for table in tables]
    assert stores["together"] == stores["singly"]
    assert [sum(rows.values()) for rows in stores["together"]] == [4, 4, 2]


def test_cleaned_rows_are_computed_once_to_be_written(spark):
    full, empty = "bronze/year=2016/month=1/a.csv", "bronze/year=2016/month=2/b.csv"
    path, seen = scratch_path(spark, "mirror-once"), spark.sparkContext.accumulator(0)

    def key(value):
        seen.add(1)
        return value

    landed = f"{RAW_SCHEMA}, {S.SOURCE_FILE} string"
    files = spark.createDataFrame([(full,), (empty,)], f"{S.SOURCE_FILE} string")
    for left in ([full, full, empty], [full]):  # then the second file is left without a row
        rows = spark.createDataFrame([(*raw_row(fare_amount=str(i)), file) for i, file in enumerate(left)], landed)
        silver = cleaning.clean_per_file(rows, replace_redeliveries=False)
        before = seen.value
        jobs.write_mirrored(silver.withColumn(S.SOURCE_FILE, F.udf(key).asNondeterministic()(S.SOURCE_FILE)), files, path)
        assert seen.value - before == len(left)
        months = Counter(row["month"] for row in jobs.mirrored_silver(spark, path).collect())
        assert months == Counter(1 if file == full else 2 for file in left)


def test_a_stored_layer_follows_its_table(spark, tmp_path):
    table = str(tmp_path / "trip_raw.parquet")
    landed = spark.createDataFrame([raw_row()], RAW_SCHEMA)
    landed.write.parquet(table)
    assert trips.silver_trips(spark, str(tmp_path)).count() == 1
    landed.union(spark.createDataFrame([raw_row(VendorID="2")], RAW_SCHEMA)).write.mode("append").parquet(table)
    assert trips.silver_trips(spark, str(tmp_path)).count() == 2
