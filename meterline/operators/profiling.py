"""Whole-table profiles of the feature table.

Every profile is computed over all rows with distributed aggregates; only
per-column summaries (a handful of numbers) ever reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.operators import quantiles as Q


def unpivot_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Long form (column_name, v) of numeric columns, nulls skipped."""
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], columns, "column_name", "v"
    )
    return long.where(F.col("v").isNotNull())


def column_stats(long: DataFrame) -> DataFrame:
    """Per column: n, min, max and sample standard deviation (tiny: one row per column)."""
    return long.groupBy("column_name").agg(
        F.count("v").alias("n"),
        F.min("v").alias("lo"),
        F.max("v").alias("hi"),
        F.stddev_samp("v").alias("s"),
    )


def _grid(stats: DataFrame, points: int, name: str) -> DataFrame:
    return stats.select("*", F.explode(F.sequence(F.lit(1), F.lit(points))).alias(name))


def histogram(df: DataFrame, columns: list[str], bins: int = 60) -> DataFrame:
    """Equal-width bins between each column's minimum and maximum, empty bins included.

    Bin i covers [lo + (i-1)w, lo + iw); the maximum falls in the last bin.
    A constant column gives one bin holding every value.
    """
    long = unpivot_values(df, columns)
    stats = F.broadcast(column_stats(long).withColumn("w", (F.col("hi") - F.col("lo")) / bins))
    v, lo, w = F.col("v"), F.col("lo"), F.col("w")
    raw = F.floor((v - lo) / w).cast("int") + 1
    # Settle values that rounding put next to an edge against the edges as reported.
    fixed = (
        F.when(v < lo + (raw - 1) * w, raw - 1).when(v >= lo + raw * w, raw + 1).otherwise(raw)
    )
    bin_of = F.when(w == 0, F.lit(1)).otherwise(F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)))
    counts = (
        long.join(stats, "column_name")
        .select("column_name", bin_of.alias("bin"))
        .groupBy("column_name", "bin")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    grid = _grid(stats, bins, "bin").where((F.col("w") > 0) | (F.col("bin") == 1))
    b = F.col("bin")
    return (
        grid.join(counts, ["column_name", "bin"], "left")
        .select(
            "column_name",
            "bin",
            F.when(w == 0, lo).otherwise(lo + (b - 1) * w).alias("lower"),
            F.when(w == 0, F.col("hi")).otherwise(lo + b * w).alias("upper"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        )
    )


# Beyond this many bandwidths a Gaussian term underflows to 0.0 in double
# precision (exp(-745) is the smallest positive double), so skipping those
# terms gives the same sums as adding every value to every point.
KERNEL_REACH = 39.0


def density_curve(df: DataFrame, columns: list[str], points: int = 200, bins: int = 60) -> DataFrame:
    """Gaussian kernel density on `points` evenly spaced x from min to max, scaled to histogram counts.

    Bandwidth h = s n^(-1/5) (s the sample deviation). density = n w f(x) with
    w the width of one of `bins` histogram bins. Values are first counted per
    distinct value; each distinct value then feeds only the grid points within
    reach of its kernel, so the work is bounded per value and no table is
    crossed with the grid. Columns with fewer than two values or s = 0 give no rows.
    """
    long = unpivot_values(df, columns)
    stats = column_stats(long).where((F.col("n") >= 2) & (F.col("s") > 0) & (F.col("hi") > F.col("lo")))
    stats = F.broadcast(
        stats.select(
            "column_name",
            "n",
            "lo",
            "hi",
            (F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h"),
            ((F.col("hi") - F.col("lo")) / (points - 1)).alias("step"),
            ((F.col("hi") - F.col("lo")) / bins).alias("w"),
        )
    )
    by_value = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("c"))
    v, lo, h, step = F.col("v"), F.col("lo"), F.col("h"), F.col("step")
    first = F.greatest(F.ceil((v - KERNEL_REACH * h - lo) / step).cast("int") + 1, F.lit(1))
    last = F.least(F.floor((v + KERNEL_REACH * h - lo) / step).cast("int") + 1, F.lit(points))
    x = lo + (F.col("point") - 1) * step
    z = (x - v) / h
    norm = 1.0 / math.sqrt(2.0 * math.pi)
    terms = (
        by_value.join(stats, "column_name")
        .where(first <= last)
        .select("column_name", "c", "v", "lo", "h", "step", F.explode(F.sequence(first, last)).alias("point"))
        .select("column_name", "point", (F.col("c") * F.lit(norm) * F.exp(-0.5 * z * z)).alias("k"))
        .groupBy("column_name", "point")
        .agg(F.sum("k").alias("k"))
    )
    grid = _grid(stats, points, "point")
    return grid.join(terms, ["column_name", "point"], "left").select(
        "column_name",
        "point",
        (lo + (F.col("point") - 1) * step).alias("x"),
        (F.col("w") / h * F.coalesce(F.col("k"), F.lit(0.0))).alias("density"),
    )


def approx_medians(df: DataFrame, columns: list[str], accuracy: int = Q.APPROX_ACCURACY) -> DataFrame:
    """Sketch medians: values whose rank is within n/accuracy of ceil(n/2)."""
    long = unpivot_values(df, columns)
    spark = df.sparkSession
    known = long.groupBy("column_name").agg(F.percentile_approx("v", 0.5, accuracy).alias("median"))
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(known, "column_name", "left").select("column_name", F.col("median").cast("double"))


def medians(df: DataFrame, columns: list[str], stored: bool = False) -> DataFrame:
    """Exact medians (mean of the two middle values for an even count); null for an empty column.

    The input is read several times, so it is checkpointed first unless it is
    `stored` already.
    """
    base = df.select(*columns) if stored else df.select(*columns).checkpoint(eager=True)
    rows = []
    for c in columns:
        q = Q.interpolated_quantiles(base, c, [0.5])
        rows.append((c, None if q is None else float(q[0])))
    return df.sparkSession.createDataFrame(rows, "column_name string, median double")


def category_counts(df: DataFrame, columns: list[str], null_label: str = "Unknown") -> DataFrame:
    """Rows per label of each categorical column; a null label counts as `null_label`."""
    long = df.select(*[F.coalesce(F.col(c), F.lit(null_label)).alias(c) for c in columns]).unpivot(
        [], columns, "column_name", "label"
    )
    return long.groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("rows"))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r for every pair (col_a, col_b) with col_b at or before col_a.

    Pairwise complete rows; null for zero variance or fewer than two rows.
    Two aggregation passes: per-column counts, means and extremes, then sums
    of mean-shifted values and products (shifting first keeps the sums free of
    cancellation). Pairs of columns without nulls share their per-column sums;
    only pairs involving a column with nulls need masked sums. The handful of
    sums then give r on the driver.
    """
    k = len(columns)
    x = [F.col(c).cast("double") for c in columns]
    first = df.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count(x[i]).alias(f"n{i}") for i in range(k)],
        *[F.avg(x[i]).alias(f"a{i}") for i in range(k)],
        *[F.min(x[i]).alias(f"lo{i}") for i in range(k)],
        *[F.max(x[i]).alias(f"hi{i}") for i in range(k)],
    ).first()
    n = first["n"]
    nullable = [first[f"n{i}"] < n for i in range(k)]
    d = [x[i] - F.lit(float(first[f"a{i}"] or 0.0)) for i in range(k)]
    aggs = []
    for i in range(k):
        aggs += [F.sum(d[i]).alias(f"s{i}"), F.sum(d[i] * d[i]).alias(f"q{i}")]
    for i in range(k):
        for j in range(i):
            if not (nullable[i] or nullable[j]):
                aggs.append(F.sum(d[i] * d[j]).alias(f"p{i}_{j}"))
                continue
            m = x[i].isNotNull() & x[j].isNotNull()
            aggs += [
                F.count_if(m).alias(f"mn{i}_{j}"),
                F.sum(F.when(m, d[i])).alias(f"ms{i}_{j}"),
                F.sum(F.when(m, d[j])).alias(f"mt{i}_{j}"),
                F.sum(F.when(m, d[i] * d[i])).alias(f"mq{i}_{j}"),
                F.sum(F.when(m, d[j] * d[j])).alias(f"mr{i}_{j}"),
                F.sum(d[i] * d[j]).alias(f"p{i}_{j}"),
                F.min(F.when(m, x[i])).alias(f"ilo{i}_{j}"),
                F.max(F.when(m, x[i])).alias(f"ihi{i}_{j}"),
                F.min(F.when(m, x[j])).alias(f"jlo{i}_{j}"),
                F.max(F.when(m, x[j])).alias(f"jhi{i}_{j}"),
            ]
    second = df.agg(*aggs).first() if n else None
    rows = []
    for i, a in enumerate(columns):
        for j in range(i + 1):
            rows.append((a, columns[j], _pearson(first, second, i, j, nullable)))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, r double")


def _pearson(first, second, i, j, nullable):
    if second is None:
        return None
    if i == j:
        varies = first[f"n{i}"] >= 2 and first[f"lo{i}"] != first[f"hi{i}"]
        return 1.0 if varies else None
    if not (nullable[i] or nullable[j]):
        n = first["n"]
        si, sj, qi, qj = second[f"s{i}"], second[f"s{j}"], second[f"q{i}"], second[f"q{j}"]
        varies = first[f"lo{i}"] != first[f"hi{i}"] and first[f"lo{j}"] != first[f"hi{j}"]
    else:
        key = f"{i}_{j}"
        n = second[f"mn{key}"]
        si, sj, qi, qj = second[f"ms{key}"], second[f"mt{key}"], second[f"mq{key}"], second[f"mr{key}"]
        varies = second[f"ilo{key}"] != second[f"ihi{key}"] and second[f"jlo{key}"] != second[f"jhi{key}"]
    if n is None or n < 2 or not varies:
        return None
    sxx = qi - si * si / n
    syy = qj - sj * sj / n
    sxy = second[f"p{i}_{j}"] - si * sj / n
    if sxx <= 0 or syy <= 0:
        return None
    return max(-1.0, min(1.0, sxy / math.sqrt(sxx * syy)))


def box_summary(df: DataFrame, columns: list[str], k: float = 1.5, stored: bool = False) -> DataFrame:
    """Interpolated quartiles and median, whiskers at the last values inside the fences, outlier counts.

    Quantiles come from exact order statistics per column; whiskers and
    outlier counts of all columns then come from one aggregation pass. The input
    is checkpointed first unless it is `stored` already.
    """
    base = df.select(*columns) if stored else df.select(*columns).checkpoint(eager=True)
    quart = {}
    for c in columns:
        q = Q.interpolated_quantiles(base, c, [0.25, 0.5, 0.75])
        if q is not None:
            quart[c] = [float(x) for x in q]
    if not quart:
        return df.sparkSession.createDataFrame([], BOX_SCHEMA)
    aggs = []
    for i, (c, (q1, _, q3)) in enumerate(quart.items()):
        lower, upper = Q.iqr_fences(q1, q3, k)
        v = F.col(c)
        aggs += [
            F.min(F.when(v >= lower, v)).alias(f"lw{i}"),
            F.max(F.when(v <= upper, v)).alias(f"uw{i}"),
            F.count_if(v.isNotNull() & ((v < lower) | (v > upper))).alias(f"out{i}"),
        ]
    r = base.agg(*aggs).first()
    rows = [
        (c, q1, med, q3, r[f"lw{i}"], r[f"uw{i}"], int(r[f"out{i}"]))
        for i, (c, (q1, med, q3)) in enumerate(quart.items())
    ]
    return df.sparkSession.createDataFrame(rows, BOX_SCHEMA)


BOX_SCHEMA = (
    "column_name string, q1 double, median double, q3 double, "
    "lower_whisker double, upper_whisker double, outliers bigint"
)


def quartiles(df: DataFrame, columns: list[str], accuracy: int = Q.APPROX_ACCURACY) -> DataFrame:
    """Sketch quartiles of each column in one pass; empty input gives no rows."""
    long = unpivot_values(df, columns)
    return long.groupBy("column_name").agg(
        F.percentile_approx("v", [0.25, 0.75], accuracy).alias("q")
    ).select("column_name", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"))


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and columns of each named table, one aggregate per table, unioned."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
