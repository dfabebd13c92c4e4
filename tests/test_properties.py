"""Property tests: generated inputs, each checked against a plain Python statement of the rule."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meterline.functions import columns as C
from meterline.operators import quantiles

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

coords = st.tuples(
    st.floats(-89.9, 89.9), st.floats(-179.9, 179.9), st.floats(-89.9, 89.9), st.floats(-179.9, 179.9)
)


@SETTINGS
@given(st.lists(coords, min_size=1, max_size=40))
def test_distances_are_symmetric(spark, points):
    df = spark.createDataFrame(points, "a double, b double, c double, d double")
    rows = df.select(
        C.haversine_miles("a", "b", "c", "d").alias("h"),
        C.haversine_miles("c", "d", "a", "b").alias("hr"),
        C.manhattan_degrees("a", "b", "c", "d").alias("m"),
        C.manhattan_degrees("c", "d", "a", "b").alias("mr"),
    ).collect()
    for r in rows:
        assert math.isclose(r["h"], r["hr"], rel_tol=1e-9, abs_tol=1e-9)
        assert r["m"] == r["mr"]
        assert 0.0 <= r["h"] <= math.pi * 3956.0 + 1e-6


def python_int(text):
    """The integer rule stated in Python: numeric value truncated toward zero, null beyond 32 bits."""
    try:
        value = float(text.strip())
    except ValueError:
        return None
    if math.isnan(value) or math.isinf(value):
        return None
    whole = math.trunc(value)
    return whole if -(2**31) <= whole < 2**31 else None


numeric_text = st.one_of(
    st.integers(-(2**40), 2**40).map(str),
    st.floats(-1e12, 1e12, allow_nan=False).map(lambda x: f"{x:.3f}"),
    st.floats(-1e12, 1e12, allow_nan=False).map(repr),
    st.sampled_from(["n/a", "", " 7 ", "1e2", "-0", "$3"]),
)


@SETTINGS
@given(st.lists(numeric_text, min_size=1, max_size=40))
def test_lenient_integers_follow_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(C.to_int_lenient("s")).collect()]
    assert got == [python_int(t) for t in texts]


@SETTINGS
@given(st.lists(st.integers(-50, 50), min_size=1, max_size=300), st.data())
def test_order_statistics_match_sorting(spark, values, data):
    ranks = data.draw(st.lists(st.integers(1, len(values)), min_size=1, max_size=5))
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = quantiles.order_statistics(df, "v", ranks, accuracy=20, collect_limit=8)
    ordered = sorted(float(v) for v in values)
    assert got == {r: ordered[r - 1] for r in set(ranks)}
