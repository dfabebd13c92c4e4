"""Streaming loads and quotes on small landed files built here."""

from collections import Counter
import os
from datetime import datetime

from pyspark.sql import functions as F

from meterline import schemas as S
from meterline.operators import cleaning, star
from meterline.session import scratch_path
from meterline.streaming import loads

from test_operators import RAW_SCHEMA, raw_row

LANDED_SCHEMA = f"{RAW_SCHEMA}, {S.LANDED_AT} timestamp, {S.SOURCE_FILE} string"
A = "bronze/year=2016/month=02/a.csv"
B = "bronze/year=2016/month=03/b.CSV"


def land(spark, root, rows):
    (
        spark.createDataFrame(rows, LANDED_SCHEMA)
        .write.mode("append")
        .option("header", True)
        .partitionBy(S.LANDED_AT, S.SOURCE_FILE)
        .csv(root)
    )


def frozen(df):
    return Counter(tuple(r) for r in df.collect())


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_streams_replace_redelivered_files_and_survive_restarts(spark):
    t1, t2, t3 = datetime(2016, 3, 1), datetime(2016, 3, 2), datetime(2016, 4, 1)
    first = [
        raw_row() + (t1, A),
        raw_row() + (t1, A),  # repeat inside the file
        raw_row(fare_amount="9.0") + (t1, A),
        raw_row(tpep_pickup_datetime="2016-02-29 23:59:59") + (t1, A),
        raw_row(tpep_pickup_datetime="2016-03-01 00:10:00", tpep_dropoff_datetime="2016-03-01 00:20:00") + (t1, A),
    ]
    second = [
        raw_row() + (t2, B),  # equal trip in another file stays
        raw_row(passenger_count=None) + (t2, B),  # incomplete
    ]
    redelivery = [raw_row() + (t3, A)]  # a corrected file a: one trip only, its March trip gone
    root, silver, gold = (scratch_path(spark, n) for n in ("s-land", "s-silver", "s-gold"))
    cp_s, cp_g = scratch_path(spark, "s-cp-s"), scratch_path(spark, "s-cp-g")

    land(spark, root, first)
    run(loads.stream_to_silver(spark, root, silver, cp_s))
    run(loads.stream_to_gold(spark, silver, gold, cp_g))
    land(spark, root, second)
    run(loads.stream_to_silver(spark, root, silver, cp_s))
    run(loads.stream_to_silver(spark, root, silver, cp_s))  # idle restart
    run(loads.stream_to_gold(spark, silver, gold, cp_g))
    silver_rows = loads.read_silver_loads(spark, silver)
    assert sorted(r[S.SOURCE_FILE] for r in silver_rows.collect()) == [A, A, A, A, B]
    assert loads.read_gold_facts(spark, gold).count() == 5

    land(spark, root, redelivery)
    run(loads.stream_to_silver(spark, root, silver, cp_s))
    run(loads.stream_to_gold(spark, silver, gold, cp_g))
    silver_rows = loads.read_silver_loads(spark, silver)
    assert sorted(r[S.SOURCE_FILE] for r in silver_rows.collect()) == [A, B]
    batch = cleaning.clean_per_file(spark.createDataFrame(first + second + redelivery, LANDED_SCHEMA))
    assert frozen(silver_rows) == frozen(batch)
    facts = loads.read_gold_facts(spark, gold)
    assert frozen(facts) == frozen(star.fact_trips(batch.drop(S.SOURCE_FILE)))
    assert facts.where(F.col("month") == 3).count() == 0  # the lost month left nothing behind
    vendors = spark.read.parquet(f"{gold}/dim_vendor").collect()
    assert [r["vendor_id"] for r in vendors] == [1]


def test_a_delivery_in_several_parts_keeps_every_row(spark):
    t1, t2 = datetime(2016, 3, 1), datetime(2016, 3, 2)
    root, silver, gold = (scratch_path(spark, n) for n in ("p-land", "p-silver", "p-gold"))
    cp_s, cp_g = scratch_path(spark, "p-cp-s"), scratch_path(spark, "p-cp-g")

    def catch_up():
        run(loads.stream_to_silver(spark, root, silver, cp_s))
        run(loads.stream_to_gold(spark, silver, gold, cp_g))
        return loads.read_silver_loads(spark, silver).count(), loads.read_gold_facts(spark, gold).count()

    land(spark, root, [raw_row(fare_amount=f"{i}.5") + (t1, A) for i in range(1, 6)])
    assert catch_up() == (5, 5)
    land(spark, root, [raw_row(fare_amount=f"{i}.5") + (t1, A) for i in range(6, 11)])  # the delivery's second part
    land(spark, root, [raw_row() + (t1, B)])
    assert catch_up() == (11, 11)
    land(spark, root, [raw_row(passenger_count=None) + (t2, A)])  # delivered again, without a complete row
    assert catch_up() == (1, 1)


def test_landed_rows_are_read_once_to_choose_and_once_to_clean(spark):
    silver, seen = scratch_path(spark, "once-silver"), spark.sparkContext.accumulator(0)

    def key(value):
        seen.add(1)
        return value

    times = [datetime(2016, 3, day) for day in (1, 3, 2)]
    rows = [raw_row(fare_amount=f"{at.day}.0") + (at, A) for at in times]
    rows += [raw_row() + (times[0], B), raw_row(passenger_count=None) + (times[1], B)]  # the later delivery has no complete row
    landed = spark.createDataFrame(rows, LANDED_SCHEMA).withColumn(S.SOURCE_FILE, F.udf(key).asNondeterministic()(S.SOURCE_FILE))
    loads.write_silver_loads(spark.createDataFrame([(A,), (B,)], f"{S.SOURCE_FILE} string"), landed, silver)
    assert seen.value == 2 * len(rows)
    found = loads.read_silver_loads(spark, silver).collect()
    assert [(r[S.SOURCE_FILE], r["fare_amount"]) for r in found] == [(A, 3.0)]


def test_plain_bronze_folders_stream_with_the_key_of_each_file(spark):
    root = f"{scratch_path(spark, 'plain')}/bronze"
    rows = spark.createDataFrame([raw_row(), raw_row(fare_amount="9.0")], RAW_SCHEMA)
    rows.coalesce(1).write.option("header", True).csv(f"{root}/year=2016/month=02")
    silver, cp = scratch_path(spark, "plain-silver"), scratch_path(spark, "plain-cp")
    run(loads.stream_to_silver(spark, root, silver, cp))
    found = loads.read_silver_loads(spark, silver).collect()
    assert len(found) == 2 and all(r[S.SOURCE_FILE].startswith("bronze/year=2016/month=02/") for r in found)


def test_a_file_replaced_in_place_replaces_its_rows(spark):
    root = f"{scratch_path(spark, 'replaced')}/bronze"
    os.makedirs(f"{root}/year=2016/month=02")
    silver, cp = scratch_path(spark, "replaced-silver"), scratch_path(spark, "replaced-cp")
    for fares, names in ((["7.0", "8.0", "9.0"], S.BRONZE_TRIP_COLUMNS), (["5.5"], S.BRONZE_TRIP_COLUMNS[::-1])):
        rows = [dict(zip(S.BRONZE_TRIP_COLUMNS, raw_row(fare_amount=fare), strict=True)) for fare in fares]
        with open(f"{root}/year=2016/month=02/a.csv", "w") as file:
            file.write("\n".join([",".join(names), *(",".join(row[n] for n in names) for row in rows)]) + "\n")
        run(loads.stream_to_silver(spark, root, silver, cp))
        found = loads.read_silver_loads(spark, silver).collect()
        assert sorted(r["fare_amount"] for r in found) == [float(f) for f in fares]
        assert {r[S.SOURCE_FILE] for r in found} == {A}


def test_typed_landings_stream_with_their_extra_columns(spark):
    from meterline import schemas

    typed = [
        (1, datetime(2016, 2, 1, 8, 0), datetime(2016, 2, 1, 8, 15), 1.0, 3.0, 1.0, "N", -73.98, 40.75, -73.95, 40.77,
         1, 12.0, 0.5, 0.5, 2.0, 0.0, 0.3, 15.3, 2.5),
    ]
    rows = (
        [t + (datetime(2016, 3, 1), "bronze/year=2016/month=02/t.parquet") for t in typed * 2]
        + [typed[0][:-1] + (None, datetime(2016, 3, 1), "bronze/year=2016/month=02/t.parquet")]  # no surcharge
        + [typed[0][:4] + (float("nan"),) + typed[0][5:] + (datetime(2016, 3, 1), "bronze/year=2016/month=02/t.parquet")]
    )
    schema = schemas.TYPED_BRONZE_SCHEMA.simpleString()[len("struct<"):-1].replace(":", " ")
    landed = spark.createDataFrame(rows, f"{schema}, {S.LANDED_AT} timestamp, {S.SOURCE_FILE} string")
    root, silver, cp = scratch_path(spark, "t-land"), scratch_path(spark, "t-silver"), scratch_path(spark, "t-cp")
    landed.write.partitionBy(S.LANDED_AT, S.SOURCE_FILE).parquet(root)
    run(loads.stream_to_silver(spark, root, silver, cp, fmt="parquet", trip_schema=schemas.TYPED_BRONZE_SCHEMA))
    out = loads.read_silver_loads(spark, silver)
    assert out.columns == [S.SOURCE_FILE] + S.SILVER_COLUMNS + ["congestion_surcharge"]
    assert frozen(out) == frozen(cleaning.clean_per_file(landed))
    assert out.count() == 1


def test_quote_stream_quotes_each_request_once(spark):
    from meterline.models import fare
    from meterline.streaming import quotes as quote_stream

    from test_profiles_models import model_rows

    model = fare.linear_pipeline(model_rows(spark, n=60)).fit(model_rows(spark, n=60))
    model_root = scratch_path(spark, "q-models")
    model.write().save(f"{model_root}/gradient_boosting")
    routes_path = scratch_path(spark, "q-routes")
    spark.createDataFrame(
        [(40700000, -74000000, 40750000, -73980000, 3000.0, 600.0, [[-74.0, 40.7], [-73.98, 40.75]])],
        "pickup_lat_e6 long, pickup_lon_e6 long, dropoff_lat_e6 long, dropoff_lon_e6 long, "
        "distance_meters double, duration_seconds double, geometry array<array<double>>",
    ).write.parquet(routes_path)
    t = datetime(2016, 2, 7, 9, 0)
    first = [(1, t, t, 40.7, -74.0, 40.75, -73.98, "VeriFone Inc", "JFK"),
             (2, t, t, None, -74.0, 40.75, -73.98, "VeriFone Inc", "JFK"),
             (4, t, t, float("nan"), -74.0, 40.75, -73.98, "VeriFone Inc", "JFK"),
             (5, t, t, 40.7, float("inf"), 1e300, -73.98, "VeriFone Inc", "JFK")]
    later = [(1, t, t, 40.7, -74.0, 40.75, -73.98, "VeriFone Inc", "JFK"),  # the same request delivered again
             (3, t, datetime(2016, 2, 7, 9, 30), 40.7, -74.0, 40.75, -73.98, "", "JFK")]
    incoming, out, cp = scratch_path(spark, "q-in"), scratch_path(spark, "q-out"), scratch_path(spark, "q-cp")
    for rows in (first, later):
        spark.createDataFrame(rows, quote_stream.REQUEST_SCHEMA).write.mode("append").parquet(incoming)
        run(quote_stream.stream_quotes(spark, incoming, routes_path, model_root, out, cp))
    got = {r["request_id"]: r for r in spark.read.parquet(out).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5] and spark.read.parquet(out).count() == 5
    assert got[4]["errors"] and got[5]["errors"] and got[4]["predicted_fare"] is None
    assert got[1]["errors"] == [] and got[1]["predicted_fare"] is not None and got[1]["currency"] == "USD"
    assert got[2]["errors"] == ["pickup_latitude_missing"] and got[2]["predicted_fare"] is None
    assert got[3]["errors"] == ["vendor_name_empty"]
