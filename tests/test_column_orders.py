"""Bronze text files whose columns stand in different orders, in batch and stream."""

from meterline import schemas as S
from meterline.plans import jobs
from meterline.session import scratch_path
from meterline.sources.readers import read_table
from meterline.streaming import loads

from table_checks import data_dir


def two_orders(spark):
    """A folder with two files of the same kind, one with its columns reversed, and the rows of both."""
    root = scratch_path(spark, "orders")
    raw = read_table(spark, data_dir("sf0.001"), "trip_raw").select(*S.BRONZE_TRIP_COLUMNS).na.drop().distinct().limit(40)
    rows = spark.createDataFrame(raw.collect(), raw.schema)
    first = rows.limit(20)
    parts = [first, rows.exceptAll(first)]
    for part, names, month in zip(parts, (S.BRONZE_TRIP_COLUMNS, S.BRONZE_TRIP_COLUMNS[::-1]), ("01", "02 a+b"), strict=True):
        part.select(*names).coalesce(1).write.option("header", True).csv(f"{root}/bronze/year=2016/month={month}")
    return f"{root}/bronze", root, parts


def cleaned(spark, frame, root):
    frame.coalesce(1).write.option("header", True).csv(f"{root}/plain")
    jobs.bronze_to_silver(spark, f"{root}/plain", f"{root}/expected", "csv")
    return sorted(map(str, jobs.read_silver(spark, f"{root}/expected").select(*S.SILVER_COLUMNS).collect()))


def test_column_orders_do_not_matter(spark):
    bronze, root, parts = two_orders(spark)
    expected = cleaned(spark, parts[0].unionByName(parts[1]), root)
    assert expected
    jobs.bronze_to_silver(spark, bronze, f"{root}/silver", "csv")
    assert sorted(map(str, jobs.read_silver(spark, f"{root}/silver").select(*S.SILVER_COLUMNS).collect())) == expected
    loads.stream_to_silver(spark, bronze, f"{root}/streamed", f"{root}/progress").awaitTermination()
    assert sorted(map(str, loads.read_silver_loads(spark, f"{root}/streamed").select(*S.SILVER_COLUMNS).collect())) == expected
