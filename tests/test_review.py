"""Reports on quotes and the fare model, and rows that cleaning cannot use."""

from pyspark.sql import functions as F

from meterline.operators import cleaning
from meterline.plans import profiles, review
from meterline.sources.readers import read_table
from table_checks import data_dir


def test_quarantine_holds_what_silver_cannot_use(spark):
    raw = read_table(spark, data_dir("odd"), "trip_raw")
    kept = profiles.quarantine_trips(spark, data_dir("odd"))
    assert kept.columns == [*raw.columns, "errors"] and kept.count() > 0
    whole = cleaning.drop_incomplete(cleaning.standardize_trips(cleaning.drop_incomplete(raw, cleaning.trip_columns(raw))))
    assert kept.count() + whole.count() == raw.count()
    assert kept.drop("errors").exceptAll(raw).count() == 0


def test_distance_between_distributions(spark):
    taken = spark.createDataFrame([(float(i), "a") for i in range(10)], "x double, c string")
    asked = spark.createDataFrame([(float(i), "a" if i < 10 else "b") for i in range(5, 15)], "x double, c string")
    found = {r["input"]: (round(r["distance"], 9), r["unseen"]) for r in review.distribution_distance(taken, asked, ["x"], ["c"]).collect()}
    assert found == {"x": (0.5, 5), "c": (0.5, 5)}
    nothing = review.distribution_distance(taken, asked.where("false"), ["x"], ["c"]).collect()
    assert sorted(tuple(r) for r in nothing) == [("c", None, None), ("x", None, None)]


def test_quotes_and_areas_keep_their_laws(spark):
    base = data_dir("sf0.001")
    months = review.quote_accuracy(spark, base).collect()
    taken = read_table(spark, base, "quoted_trips").where(F.abs("fare_amount") < float("inf")).count()
    assert sum(r["trips"] for r in months) == taken and sum(r["quoted"] for r in months) > 0
    areas = review.fare_model_by_area(spark, base).collect()
    assert len(areas) == read_table(spark, base, "service_areas").count()
    for r in [*months, *areas]:
        assert r["rmse"] is None or r["rmse"] >= abs(r["bias"]) - 1e-9
    assert all((r["rmse"] is None) == (r["trips"] == 0) for r in areas)
