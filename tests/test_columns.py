import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from meterline import schemas as S
from meterline.functions import columns as C


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [("1.0", 1), ("1.7", 1), ("-1.7", -1), ("x", None), ("99999999999", None), (" 1", 1), ("1e2", 100), ("n/a", None), (None, None)],
)
def test_lenient_int(spark, text, expected):
    assert one(spark, C.to_int_lenient("s"), text) == expected


@pytest.mark.parametrize("text, expected", [("$12.50", None), ("N/A", None), (" 12.5 ", 12.5), ("0", 0.0), ("\t12.5\x0b\n", 12.5), ("12d \t", None), (" 1.F\n", None)])
def test_lenient_double(spark, text, expected):
    assert one(spark, C.to_double_lenient("s"), text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2016-02-01 08:00:00", datetime(2016, 2, 1, 8, 0, 0)),
        ("2016-02-01T08:00:00", datetime(2016, 2, 1, 8, 0, 0)),
        ("02/01/2016 08:00:00", None),
        ("2016-02-31 08:00:00", None),
        ("2015-11-31 10:00:00", None),
    ],
)
def test_lenient_timestamp(spark, text, expected):
    assert one(spark, C.to_timestamp_lenient("s"), text) == expected


def test_trip_id_known_value(spark):
    df = spark.createDataFrame(
        [(1, datetime(2016, 2, 1, 8, 0), datetime(2016, 2, 1, 8, 15), 12.0, 3.0)],
        "vendor_id int, pickup_datetime timestamp, dropoff_datetime timestamp, fare_amount double, trip_distance_miles double",
    )
    got = df.select(C.trip_id().alias("id")).first()["id"]
    assert got == "2572d97ba121469052fd47daac464415e39bb86d949b324d88facb3fe7635ac3"


def test_trip_id_skips_nulls_and_prints_doubles_like_the_jvm(spark):
    df = spark.createDataFrame(
        [(None, 1e7, 0.0005)], "vendor_id int, fare_amount double, trip_distance_miles double"
    ).select(
        F.concat_ws("|", C.double_text("fare_amount"), C.double_text("trip_distance_miles")).alias("t")
    )
    assert df.first()["t"] == "1.0E7|5.0E-4"


def test_calendar_parts(spark):
    df = spark.createDataFrame([(datetime(2016, 2, 7, 12, 0),)], "t timestamp")
    r = df.select(
        C.date_key("t").alias("k"), C.weekday("t").alias("w"), C.is_weekend("t").alias("e"),
        C.weekday_name("t").alias("name"),
    ).first()
    assert (r["k"], r["w"], r["e"], r["name"]) == (20160207, 1, True, "Sunday")


def test_decode_labels_default_for_null_and_unknown(spark):
    df = spark.createDataFrame([(None,), (5,), (7,), (99,)], "c int")
    pay = [r[0] for r in df.select(C.decode_label("c", S.PAYMENT_NAMES, S.PAYMENT_DEFAULT)).collect()]
    vend = [r[0] for r in df.select(C.decode_label("c", S.VENDOR_NAMES, S.VENDOR_DEFAULT)).collect()]
    assert pay == ["Other", "Unknown", "Other", "Other"]
    assert vend == ["Unknown"] * 4


def test_divisions_guarded(spark):
    df = spark.createDataFrame([(10.0, 0.0, 1.0), (10.0, -1.0, -2.0)], "a double, b double, c double")
    rows = df.select(
        C.fare_per_mile("a", "b").alias("fpm"), C.tip_percentage("c", "b").alias("tip"), C.est_speed("a", "b").alias("sp")
    ).collect()
    for r in rows:
        assert r["fpm"] is None and r["tip"] is None and r["sp"] == 0.0


def test_rush_hours(spark):
    df = spark.createDataFrame([(h,) for h in (6, 7, 9, 10, 15, 16, 19, 20)], "h int")
    got = [r[0] for r in df.select(C.is_rush_hour("h")).collect()]
    assert got == [False, True, True, False, False, True, True, False]


def test_distances_on_the_documented_request(spark):
    df = spark.createDataFrame([(40.758896, -73.98513, 40.73061, -73.935242)], "a double, b double, c double, d double")
    r = df.select(
        C.manhattan_degrees("a", "b", "c", "d").alias("md"),
        C.manhattan_miles("a", "b", "c", "d").alias("mm"),
        C.haversine_miles("a", "b", "c", "d").alias("h1"),
        C.haversine_miles("a", "b", "c", "d", radius=S.EARTH_RADIUS_MILES_SERVING).alias("h2"),
        C.haversine_miles("c", "d", "a", "b").alias("h1r"),
    ).first()
    assert round(r["md"], 6) == 0.078174
    assert round(r["mm"], 6) == 3.954942
    assert round(r["h1"], 6) == 3.259537
    assert round(r["h2"], 6) == 3.261813
    assert math.isclose(r["h1"], r["h1r"], rel_tol=1e-12)


def test_micro_degrees(spark):
    df = spark.createDataFrame([(40.758896,), (-73.98513,), (-73.9851304,), (None,)], "x double")
    got = [r[0] for r in df.select(C.micro_degrees("x")).collect()]
    assert got == [40758896, -73985130, -73985130, None]


def test_hash_uniform_is_independent_of_partitioning(spark):
    df = spark.range(2000).select(F.col("id").cast("double").alias("x"))
    a = df.select("x", C.hash_uniform(42, ["x"], "s").alias("u"))
    b = df.repartition(7).select("x", C.hash_uniform(42, ["x"], "s").alias("u"))
    assert sorted(a.collect()) == sorted(b.collect())
    us = [r["u"] for r in a.collect()]
    assert 0.0 <= min(us) and max(us) < 1.0
