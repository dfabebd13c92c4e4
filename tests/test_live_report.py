"""The report kept from landing files, and the store of serving models, on small rows built here."""

from collections import Counter
import os

from pyspark.sql import functions as F

from meterline import schemas as S
from meterline.models import fare, serving
from meterline.operators import cleaning, star
from meterline.plans.trips import report_by_month_payment_rush
from meterline.session import scratch_path
from meterline.streaming import report

from test_operators import RAW_SCHEMA, raw_row
from test_profiles_models import model_rows

HEADER = S.BRONZE_TRIP_COLUMNS


def write(path, rows, header=HEADER):
    """A text export with its columns in the order of `header`."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    lines = [",".join("" if row[HEADER.index(c)] is None else row[HEADER.index(c)] for c in header) for row in rows]
    with open(path, "w") as file:
        file.write("\n".join([",".join(header), *lines]) + "\n")


def rounded(frame):
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in frame.collect())


def test_the_report_follows_new_replaced_and_emptied_files(spark):
    bronze = f"{scratch_path(spark, 'r')}/bronze"
    silver, gold, progress = (scratch_path(spark, f"r-{n}") for n in ("silver", "gold", "progress"))
    a, b = f"{bronze}/year=2016/month=02/a.csv", f"{bronze}/year=2016/month=03/b c+d.CSV"
    march = {"tpep_pickup_datetime": "2016-03-01 00:10:00", "tpep_dropoff_datetime": "2016-03-01 00:20:00"}

    def check(*files):
        query = report.keep_report(spark, bronze, silver, gold, progress)
        query.awaitTermination()
        assert query.exception() is None
        facts = None
        for rows in files:
            part = star.fact_trips(cleaning.clean_trips(spark.createDataFrame(rows, RAW_SCHEMA)))
            facts = part if facts is None else facts.unionByName(part)
        expected = report_by_month_payment_rush(facts, star.dim_payment(facts))
        assert rounded(report.current_report(spark, gold)) == rounded(expected)
        stored = spark.read.parquet(f"{gold}/fact_trips").where("not emptied").select(*S.FACT_COLUMNS)
        assert rounded(stored) == rounded(facts.select(*S.FACT_COLUMNS))

    first = [raw_row(), raw_row(), raw_row(fare_amount="9.0"), raw_row(**march)]
    write(a, first)
    write(f"{bronze}/year=2016/month=02/notes.txt", first)
    check(first)
    second = [raw_row(), raw_row(passenger_count=None), raw_row(payment_type="2")]
    write(b, second, HEADER[::-1])
    check(first, second)
    check(first, second)  # a restart without new files
    write(a, first[2:3])  # replaced in place, its March trip gone
    check(first[2:3], second)
    write(a, [raw_row(passenger_count=None)])  # replaced again, without a complete row
    check(second)


def test_only_a_better_model_takes_over(spark):
    store = scratch_path(spark, "serving")
    rows = model_rows(spark, n=80)
    retrain = lambda old, new, place=store: serving.retrain(old, new, place, fare.linear_pipeline(rows))
    first = {r["model"]: r for r in retrain(rows.limit(0), rows).collect()}
    assert list(first) == ["retrained"] and first["retrained"]["serving"]
    assert first["retrained"]["train_rows"] + first["retrained"]["test_rows"] == 80

    def files():
        return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(store) for f in names}

    before, folder = files(), serving.serving_folder(spark, store)
    # Old rows with senseless fares teach the retrained model nothing.
    spoiled = rows.withColumn("fare_amount", F.lit(500.0)).unionByName(rows.withColumn("fare_amount", F.lit(900.0)))
    worse = {r["model"]: r for r in retrain(spoiled, rows).collect()}
    assert worse["current"]["serving"] and not worse["retrained"]["serving"] and worse["current"]["rmse"] < worse["retrained"]["rmse"]
    assert worse["current"]["train_rows"] == first["retrained"]["train_rows"]
    assert files() == before and serving.serving_folder(spark, store) == folder

    dearer = rows.withColumn("fare_amount", F.col("fare_amount") + 300)
    better = {r["model"]: r["serving"] for r in retrain(dearer, dearer).collect()}
    assert better == {"current": False, "retrained": True} and serving.serving_folder(spark, store) > folder
    assert before.items() <= files().items()
    assert retrain(rows.limit(0), rows.limit(0), scratch_path(spark, "empty")).count() == 0
