"""Cleaning, star schema, features and quotes on small hand-built tables with odd rows."""

import json
import math
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from meterline import schemas as S
from meterline.operators import cleaning, features, quotes, star
from meterline.session import scratch_path
from meterline.sources import sinks

RAW_SCHEMA = ", ".join(f"{c} string" for c in S.BRONZE_TRIP_COLUMNS)


def raw_row(**over):
    base = {
        "VendorID": "1",
        "tpep_pickup_datetime": "2016-02-01 08:00:00",
        "tpep_dropoff_datetime": "2016-02-01 08:15:00",
        "passenger_count": "1",
        "trip_distance": "3.0",
        "pickup_longitude": "-73.98",
        "pickup_latitude": "40.75",
        "RateCodeID": "1",
        "store_and_fwd_flag": "N",
        "dropoff_longitude": "-73.95",
        "dropoff_latitude": "40.77",
        "payment_type": "1",
        "fare_amount": "12.0",
        "extra": "0.5",
        "mta_tax": "0.5",
        "tip_amount": "2.0",
        "tolls_amount": "0",
        "improvement_surcharge": "0.3",
        "total_amount": "15.3",
    }
    base.update(over)
    return tuple(base[c] for c in S.BRONZE_TRIP_COLUMNS)


def test_clean_trips_keeps_textually_distinct_rows_and_drops_nulls(spark):
    rows = [
        raw_row(),
        raw_row(),  # exact repeat
        raw_row(fare_amount="12.00"),  # same value, different text
        raw_row(passenger_count=None),  # incomplete
        raw_row(passenger_count="n/a"),  # converts to null, kept
    ]
    silver = cleaning.clean_trips(spark.createDataFrame(rows, RAW_SCHEMA))
    assert silver.columns == S.SILVER_COLUMNS
    assert silver.count() == 3
    facts = star.fact_trips(silver).where(F.col("passenger_count").isNotNull())
    ids = {r["trip_id"] for r in facts.collect()}
    assert len(ids) == 1  # '12.0' and '12.00' hash alike


def test_extra_columns_take_part_and_pass_through(spark):
    schema = RAW_SCHEMA + ", congestion_surcharge double"
    rows = [raw_row() + (2.5,), raw_row() + (None,), raw_row() + (float("nan"),)]
    silver = cleaning.clean_trips(spark.createDataFrame(rows, schema))
    assert silver.columns == S.SILVER_COLUMNS + ["congestion_surcharge"]
    assert silver.count() == 1


def test_drop_incomplete_nan_and_infinity(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (float("inf"),), (None,)], "x double")
    assert sorted(r[0] for r in cleaning.drop_incomplete(df).collect()) == [1.0, float("inf")]


def test_per_file_cleaning_replaces_redeliveries(spark):
    schema = f"{S.SOURCE_FILE} string, {S.LANDED_AT} timestamp, " + RAW_SCHEMA
    a, b = "bronze/year=2016/month=02/a.csv", "bronze/year=2016/month=02/b.csv"
    t1, t2 = datetime(2016, 3, 1), datetime(2016, 3, 2)
    rows = [
        (a, t1) + raw_row(),
        (a, t1) + raw_row(fare_amount="9.0"),
        (a, t2) + raw_row(),  # redelivery of a without the 9.0 row
        (b, t1) + raw_row(),  # equal trip in another file stays
        (b, t1) + raw_row(),
    ]
    out = cleaning.clean_per_file(spark.createDataFrame(rows, schema))
    got = sorted((r[S.SOURCE_FILE], r["fare_amount"]) for r in out.collect())
    assert got == [(a, 12.0), (b, 12.0)]


def _silver(spark, rows):
    return cleaning.clean_trips(spark.createDataFrame(rows, RAW_SCHEMA))


def test_dimensions_and_star_join_keep_every_fact(spark):
    silver = _silver(
        spark,
        [raw_row(), raw_row(VendorID="x", fare_amount="7"), raw_row(VendorID="4", payment_type="7", RateCodeID="99")],
    )
    dims = star.dimensions(silver)
    vendors = sorted((r[0] is None, r[1]) for r in dims["dim_vendor"].collect())
    assert vendors == [(False, "Creative Mobile Technologies"), (False, "Unknown"), (True, "Unknown")]
    joined = star.star_from_silver(silver)
    assert joined.count() == silver.count()
    null_vendor = joined.where(F.col("vendor_id").isNull()).first()
    assert null_vendor["vendor_name"] is None  # equality never matches the null-key dimension row
    odd = joined.where(F.col("vendor_id") == 4).first()
    assert (odd["payment_name"], odd["rate_code_name"]) == ("Other", "Other")


def test_merge_dimension_is_idempotent_and_keeps_stored_rows(spark):
    path = scratch_path(spark, "dim-test")
    schema = S.VENDOR_DIM.schema()
    first = spark.createDataFrame([(1, "Creative Mobile Technologies"), (None, "Unknown")], schema)
    assert star.merge_dimension(spark, first, path, "vendor_id", schema) == 2
    assert star.merge_dimension(spark, first, path, "vendor_id", schema) == 0
    later = spark.createDataFrame([(1, "changed"), (2, "VeriFone Inc"), (None, "Unknown")], schema)
    assert star.merge_dimension(spark, later, path, "vendor_id", schema) == 1
    stored = sorted((r[0] if r[0] is not None else -1, r[1]) for r in spark.read.parquet(path).collect())
    assert stored == [(-1, "Unknown"), (1, "Creative Mobile Technologies"), (2, "VeriFone Inc")]


def feature_rows(spark, rows):
    schema = (
        "passenger_count int, duration_minutes double, trip_distance_miles double, fare_amount double, "
        "pickup_latitude double, pickup_longitude double, dropoff_latitude double, dropoff_longitude double"
    )
    return spark.createDataFrame(rows, schema)


def test_filter_bounds(spark):
    ok = (1, 10.0, 2.0, 10.0, 40.7, -74.0, 40.7, -74.0)
    cases = [
        ok,
        (0, 10.0, 2.0, 10.0, 40.7, -74.0, 40.7, -74.0),
        (7, 10.0, 2.0, 10.0, 40.7, -74.0, 40.7, -74.0),
        (6, 0.5, 2.0, 10.0, 40.7, -74.0, 40.7, -74.0),
        (6, 10.0, 100.0, 10.0, 40.7, -74.0, 40.7, -74.0),
        (6, 10.0, 2.0, float("nan"), 40.7, -74.0, 40.7, -74.0),
        (6, 10.0, 2.0, 10.0, 40.5, -74.5, 41.0, -72.5),
        (6, 10.0, 2.0, 10.0, 0.0, 0.0, 40.7, -74.0),
    ]
    df = feature_rows(spark, cases)
    assert features.filter_passengers(df).count() == 6
    assert features.filter_plausible(df).count() == 5
    assert features.filter_bbox(df).count() == 7


def test_sample_and_split_are_repeatable_across_partitionings(spark):
    df = spark.range(20000).select((F.col("id") * 0.37).alias("a"), (F.col("id") % 13).alias("b"))
    s1 = sorted(features.sample_rows(df).collect())
    s2 = sorted(features.sample_rows(df.repartition(11)).collect())
    assert s1 == s2
    n = 20000
    assert abs(len(s1) - 0.05 * n) <= 4 * math.sqrt(0.0475 * n) + 1
    t = features.split_train_test(df).where("split = 'test'").count()
    assert abs(t - 0.2 * n) <= 4 * math.sqrt(0.16 * n) + 1


# Boundary points of the request polygon, (lat, lon).
@pytest.mark.parametrize(
    "lat, lon, inside",
    [
        (40.477399, -74.0, True),  # south edge
        (40.7, -74.25909, True),  # west edge
        (40.917577, -74.0, False),  # north edge
        (40.7, -73.700272, False),  # east edge
        (40.49, -74.0, True),
        (40.7, -73.0, False),
        (None, -74.0, None),
    ],
)
def test_geofence_edges(spark, lat, lon, inside):
    df = spark.createDataFrame(
        [(1, lat, lon, 40.7, -74.0)], "request_id long, pickup_latitude double, pickup_longitude double, dropoff_latitude double, dropoff_longitude double"
    )
    assert quotes.geofence_flags(df).first()["pickup_inside"] == inside


def test_point_in_stored_rings(spark):
    square = [{"lat": 0.0, "lon": 0.0}, {"lat": 0.0, "lon": 1.0}, {"lat": 1.0, "lon": 1.0}, {"lat": 1.0, "lon": 0.0}]
    closed = square + [square[0]]
    two = square[:2]
    df = spark.createDataFrame(
        [(0.5, 0.5, square), (0.5, 0.5, closed), (0.5, 0.5, two), (1.5, 0.5, square)],
        "lat double, lon double, ring array<struct<lat double, lon double>>",
    )
    got = [r[0] for r in df.select(quotes.point_in_ring(F.col("lat"), F.col("lon"), F.col("ring"))).collect()]
    assert got == [True, True, False, False]


def requests_df(spark, rows):
    schema = (
        "request_id long, requested_at timestamp, pickup_latitude double, pickup_longitude double, "
        "dropoff_latitude double, dropoff_longitude double, vendor_name string, rate_code_name string"
    )
    return spark.createDataFrame(rows, schema)


def test_request_validation_reasons(spark):
    t = datetime(2016, 2, 7, 9, 0)
    df = requests_df(
        spark,
        [
            (1, t, 40.7, -74.0, 40.75, -73.98, "VeriFone Inc", "JFK"),
            (2, t, None, -190.5, 91.2, float("nan"), "", None),
            (3, t, 40.7, -74.0, 40.75, -73.0, " VeriFone Inc", "jfk"),
        ],
    )
    got = {r["request_id"]: (r["errors"], r["valid"]) for r in quotes.validate_requests(df).collect()}
    assert got[1] == ([], True)
    assert got[2][0] == [
        "pickup_latitude_missing",
        "pickup_longitude_out_of_range",
        "dropoff_latitude_out_of_range",
        "dropoff_longitude_out_of_range",
        "vendor_name_empty",
        "rate_code_name_missing",
    ]
    assert got[3] == ([], True)
    dom = {r["request_id"]: r["errors"] for r in quotes.validate_domain(df).collect()}
    assert dom[3] == ["dropoff_outside_area", "vendor_unknown", "rate_code_unknown"]


def test_extract_and_attach_routes(spark):
    good = {"code": "Ok", "routes": [{"distance": 1609.344, "duration": 300.0, "geometry": {"coordinates": [[-74.0, 40.7], [-73.98, 40.75]]}}]}
    no_geom = {"routes": [{"distance": 100.0}]}
    replies = spark.createDataFrame(
        [
            (1, 40700000, -74000000, 40750000, -73980000, datetime(2016, 1, 1), json.dumps(good)),
            (2, 40700000, -74000000, 40750000, -73980000, datetime(2016, 1, 2), '{"routes": [{"distance": 5'),
            (3, 1, 2, 3, 4, datetime(2016, 1, 1), json.dumps({"routes": []})),
            (4, 5, 6, 7, 8, datetime(2016, 1, 1), json.dumps(no_geom)),
            (5, 9, 9, 9, 9, datetime(2016, 1, 1), None),
        ],
        "reply_id long, pickup_lat_e6 long, pickup_lon_e6 long, dropoff_lat_e6 long, dropoff_lon_e6 long, fetched_at timestamp, body string",
    )
    routes = quotes.extract_routes(replies)
    got = {r["reply_id"]: r for r in routes.collect()}
    assert set(got) == {1, 4}  # the later reply is cut off, so the earlier usable one wins
    assert got[4]["geometry"] == [] and got[4]["duration_seconds"] is None
    reqs = requests_df(
        spark,
        [
            (1, datetime(2016, 2, 7), 40.7000004, -74.0, 40.75, -73.98, "VeriFone Inc", "JFK"),
            (2, datetime(2016, 2, 7), 40.71, -74.0, 40.75, -73.98, "VeriFone Inc", "JFK"),
            (3, datetime(2016, 2, 7), None, -74.0, 40.75, -73.98, "VeriFone Inc", "JFK"),
        ],
    )
    att = {r["request_id"]: r for r in quotes.attach_routes(reqs, routes).collect()}
    assert att[1]["route_found"] and att[1]["distance_meters"] == 1609.344
    assert not att[2]["route_found"] and not att[3]["route_found"]
    pts = quotes.route_points(routes).where("seq = 2").first()
    assert (pts["lat"], pts["lon"]) == (40.75, -73.98)
    speed = {r["pickup_lat_e6"]: r for r in quotes.route_duration_speed(routes, 12.0).collect()}
    assert math.isclose(speed[40700000]["speed_mph"], 12.0, rel_tol=1e-6)
    assert math.isclose(speed[5]["duration_minutes"], 100 * S.MILES_PER_METRE / 12.0 * 60)


def test_duplicate_trip_ids_match_brute_force(spark):
    from meterline.operators import reports

    rows = [
        raw_row(),
        raw_row(fare_amount="12.00"),  # hashes like the first, same values: a copy in silver terms
        raw_row(tip_amount="3.0"),  # same id, different row
        raw_row(VendorID="2"),
        raw_row(VendorID="2", tolls_amount="-0"),  # -0.0 and 0.0 compare equal
    ]
    facts = star.fact_trips(cleaning.clean_trips(spark.createDataFrame(rows, RAW_SCHEMA)))
    got = sorted(tuple(r) for r in reports.duplicate_trip_ids(facts).collect())
    by_row = facts.groupBy(*facts.columns).count()
    want = sorted(
        tuple(r)
        for r in by_row.groupBy("trip_id")
        .agg(F.sum("count").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where("rows >= 2")
        .collect()
    )
    assert got == want and len(got) == 2


def test_requests_and_trips_share_feature_definitions(spark):
    ends = (40.758896, -73.98513, 40.73061, -73.935242)
    trip = spark.createDataFrame(
        [(ends[0], ends[1], ends[2], ends[3], 3.0, 10.0, 8)],
        "pickup_latitude double, pickup_longitude double, dropoff_latitude double, dropoff_longitude double, "
        "trip_distance_miles double, duration_minutes double, pickup_hour int",
    )
    request = spark.createDataFrame(
        [(7, datetime(2016, 2, 7, 8, 0)) + ends + ("VeriFone Inc", "JFK", 3.0 / S.MILES_PER_METRE)],
        "request_id long, requested_at timestamp, pickup_latitude double, pickup_longitude double, "
        "dropoff_latitude double, dropoff_longitude double, vendor_name string, rate_code_name string, distance_meters double",
    )
    t = features.engineered_features(trip).first()
    r = quotes.request_features(request).first()
    assert (t["manhattan_dist"], t["haversine_dist"]) == (r["manhattan_dist"], r["haversine_dist"])
    assert math.isclose(r["trip_distance_miles"], 3.0, rel_tol=1e-12) and r["weekday"] == 1


def test_busy_and_missing_route_keys_keep_every_request(spark):
    t = datetime(2016, 2, 7)
    hot_end = (40.7, -74.0, 40.75, -73.98)
    rows = [(i, t) + hot_end + ("VeriFone Inc", "JFK") for i in range(60)]
    rows += [(100 + i, t, 40.7 + i * 1e-3, -74.0, 40.75, -73.98, "VeriFone Inc", "JFK") for i in range(20)]
    rows += [(200 + i, t, None, -74.0, 40.75, -73.98, "VeriFone Inc", "JFK") for i in range(30)]
    rows += [(300, t, 40.7, -74.0, 40.75, None, "VeriFone Inc", "JFK")]
    reqs = requests_df(spark, rows)
    routes = spark.createDataFrame(
        [(40700000, -74000000, 40750000, -73980000, 1000.0, 60.0, [[-74.0, 40.7]]),
         (40705000, -74000000, 40750000, -73980000, 2000.0, None, [])],
        "pickup_lat_e6 long, pickup_lon_e6 long, dropoff_lat_e6 long, dropoff_lon_e6 long, "
        "distance_meters double, duration_seconds double, geometry array<array<double>>",
    )
    joined = quotes.attach_routes(reqs, routes)
    got = {r["request_id"]: r for r in joined.collect()}
    assert joined.count() == len(got) == 111 and got[0]["distance_meters"] == 1000.0 and got[105]["distance_meters"] == 2000.0
    assert not any(got[i]["route_found"] or got[i]["distance_meters"] for i in (101, 200, 229, 300))


def test_repeats_are_not_looked_for_before_rows_are_dealt_out(spark):
    rows = spark.range(100).selectExpr("id % 7 AS a", "CAST(id % 2 AS double) AS b")
    found = cleaning.dedup_rows(rows)
    assert found.count() == 14
    before_exchange = found._jdf.queryExecution().sparkPlan().toString().split("hashpartitioning", 1)[1]
    assert "Aggregate" not in before_exchange


def test_facts_are_dealt_out_by_month_before_their_columns_are_derived(spark):
    rows = [
        raw_row(),
        raw_row(fare_amount="12.00"),
        raw_row(tpep_pickup_datetime="n/a"),
        raw_row(tpep_pickup_datetime="2016-03-01 00:10:00"),
        raw_row(tpep_pickup_datetime="2015-12-31 23:50:00"),
    ]
    silver = cleaning.clean_trips(spark.createDataFrame(rows, RAW_SCHEMA))
    silver = silver.unionByName(silver)  # repeated trips stay repeated
    facts = star.facts_by_month(silver)
    assert facts.columns == S.FACT_COLUMNS
    assert Counter(map(tuple, facts.collect())) == Counter(map(tuple, star.fact_trips(silver).collect()))
    assert len(set(facts.where("year is null").collect())) == 1
    derived, moved = facts._jdf.queryExecution().optimizedPlan().toString().split("RebalancePartitions", 1)
    assert "sha2" in derived and "sha2" not in moved

    path = scratch_path(spark, "facts-by-month")
    sinks.append_facts(facts, path, together=True)
    stored = spark.read.parquet(path).select(*S.FACT_COLUMNS)
    assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, facts.collect()))
