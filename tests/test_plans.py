"""Physical plans: no Python in the hot path, pushed filters, pruned scans, no cross joins."""

import pytest

from table_checks import data_dir
from meterline.plans import profiles, requests, trips


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [trips.gold_report, trips.trip_features, requests.attach_routes, requests.requests_by_area, profiles.density_curve],
    ids=lambda q: q.__name__,
)
def test_no_python_evaluation_and_no_cross_join(spark, query):
    text = plan_text(query(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text


def test_features_scan_reads_only_needed_columns(spark):
    from meterline.sources.readers import read_table

    df = read_table(spark, data_dir("sf0.001"), "quote_requests").where("request_id > 10").select("request_id")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(request_id), GreaterThan(request_id,10)]" in text
    assert "ReadSchema: struct<request_id:bigint>" in text


def test_requests_and_replies_are_each_read_once(spark):
    for query in (requests.attach_routes, requests.request_features):
        plan = query(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation [") == 2 and "ResolvedHint" not in plan


def test_star_join_broadcasts_every_dimension(spark):
    df = trips.star_join(spark, data_dir("sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    text = plan_text(df)
    assert text.count("BroadcastHashJoin") == 4
    assert "SortMergeJoin" not in text


def test_month_filters_prune_fact_partitions(spark):
    from meterline.operators import star
    from meterline.session import scratch_path
    from meterline.sources import sinks

    path = scratch_path(spark, "facts-plan")
    sinks.append_facts(star.fact_trips(trips.silver_trips(spark, data_dir("sf0.001"))), path)
    df = spark.read.parquet(path).where("year = 2016 AND month = 2").select("trip_id")
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(year" in text and "(month#" in text
    assert "ReadSchema: struct<trip_id:string>" in text
