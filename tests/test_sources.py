"""Readers and writers: suffix choice, optional tables, landed files with their metadata."""

import pytest
from pyspark.sql import functions as F

from table_checks import data_dir
from meterline import schemas as S
from meterline.plans import jobs
from meterline.session import scratch_path
from meterline.sources import readers
from meterline.sources.readers import read_table


@pytest.mark.parametrize(
    "key, fmt",
    [("bronze/year=2016/month=01/a.csv", "csv"), ("bronze/a.CSV", "csv"), ("x/b.Parquet", "parquet")],
)
def test_file_format_by_suffix(key, fmt):
    assert readers.file_format(key) == fmt


def test_unsupported_suffix_fails(spark):
    with pytest.raises(ValueError):
        readers.file_format("bronze/a.json")
    df = spark.createDataFrame([("bronze/a.csv",), ("bronze/b.json",)], "source_file string")
    with pytest.raises(Exception):
        df.select(readers.format_of("source_file")).collect()


def test_scan_optional_missing_and_present(spark):
    assert readers.scan_optional(spark, scratch_path(spark, "absent")) is None
    present = readers.scan_optional(spark, f"{data_dir('sf0.001')}/service_areas.parquet")
    assert present.count() == 9
    with pytest.raises(Exception) as failure:
        readers.scan_optional(spark, f"{data_dir('sf0.001')}/trip_raw.parquet", fmt="no_such_format")
    assert "no_such_format" in str(failure.value)


def test_landed_files_keep_key_and_time(spark):
    root = scratch_path(spark, "landing-test")
    raw = read_table(spark, data_dir("sf0.001"), "trip_raw")
    raw.write.partitionBy(S.LANDED_AT, S.SOURCE_FILE).option("header", True).csv(root)
    landed = readers.read_landed_bronze(spark, root, "csv")
    want = raw.groupBy(S.SOURCE_FILE).count().collect()
    got = landed.groupBy(S.SOURCE_FILE).count().collect()
    assert sorted(want) == sorted(got)
    plain = scratch_path(spark, "plain-test")
    raw.select(*S.BRONZE_TRIP_COLUMNS).limit(10).write.option("header", True).csv(plain)
    files = readers.read_landed_bronze(spark, plain, "csv", root=plain)
    row = files.select(S.SOURCE_FILE, S.LANDED_AT).first()
    assert row[S.SOURCE_FILE].startswith("part-") and row[S.SOURCE_FILE].endswith(".csv")
    assert row[S.LANDED_AT] is not None


def test_mirror_partitions_rejects_keys_outside_bronze(spark):
    raw = read_table(spark, data_dir("sf0.001"), "trip_raw").limit(5)
    bad = raw.withColumn(S.SOURCE_FILE, F.lit("silver/year=2016/month=01/x.csv"))
    with pytest.raises(Exception):
        jobs.mirror_to_silver(spark, bad, scratch_path(spark, "mirror-bad"))


def test_mirrored_file_is_emptied_by_a_delivery_without_complete_rows(spark):
    raw = read_table(spark, data_dir("sf0.001"), "trip_raw").dropna().limit(5)
    silver = scratch_path(spark, "mirror-emptied")
    first, other = (raw.withColumn(S.SOURCE_FILE, F.lit(f"bronze/year=2016/month=01/{name}.csv")) for name in "ab")
    jobs.mirror_to_silver(spark, first.union(other), silver)
    before = jobs.mirrored_silver(spark, silver).count()
    jobs.mirror_to_silver(spark, first.withColumn(S.BRONZE_TRIP_COLUMNS[0], F.lit(None).cast("string")), silver)
    assert jobs.mirrored_silver(spark, silver).count() * 2 == before > 0


def test_scan_optional_empty_folder_with_schema(spark):
    path = scratch_path(spark, "empty-dim")
    schema = S.VENDOR_DIM.schema()
    spark.createDataFrame([], schema).write.parquet(path)
    got = readers.scan_optional(spark, path, schema)
    assert got is not None and got.count() == 0


def test_text_export_is_compressed_and_reads_back_equal(spark, tmp_path):
    rows = spark.createDataFrame([(i % 7, i / 7, " a, b") for i in range(200)], "k int, x double, label string")
    back = jobs.feature_csv_roundtrip(spark, rows, str(tmp_path / "export"))
    assert back.schema.simpleString() == rows.schema.simpleString()
    assert sorted(back.collect()) == sorted(rows.collect())
    assert {p.suffix for p in (tmp_path / "export").glob("part-*")} == {".gz"}
