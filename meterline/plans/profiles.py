"""Profiles, quality reports and lineage over the whole feature table and landed trips.

Each query function takes a session and the folder holding the stored tables.
The *_SQL constants restate exact results in plain SQL over the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline import schemas as S
from meterline.operators import cleaning, profiling, quantiles, reports, star
from meterline.plans import trips
from meterline.session import use_wall_clock
from meterline.sources.readers import read_table


def histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """60 equal-width bins of fare, distance, duration and speed over the feature table."""
    return profiling.histogram(trips.trip_features(spark, base_dir), S.PROFILE_COLUMNS)


def density_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian kernel density of fare, distance, duration and speed, scaled to histogram counts."""
    return profiling.density_curve(trips.trip_features(spark, base_dir), S.PROFILE_COLUMNS)


def medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact medians of fare, distance, duration and speed."""
    return profiling.medians(trips.trip_features(spark, base_dir), S.PROFILE_COLUMNS, stored=True)


def approx_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch medians of fare, distance, duration and speed, for tables too large to sort."""
    return profiling.approx_medians(trips.trip_features(spark, base_dir), S.PROFILE_COLUMNS)


def category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows per vendor, payment and rate-code label (null as Unknown)."""
    return profiling.category_counts(
        trips.trip_features(spark, base_dir), ["vendor_name", "payment_name", "rate_code_name"]
    )


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric feature columns (lower triangle)."""
    return profiling.correlation_matrix(trips.trip_features(spark, base_dir), S.CORRELATION_COLUMNS)


def box_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot numbers of fare, distance, duration and speed."""
    return profiling.box_summary(trips.trip_features(spark, base_dir), S.PROFILE_COLUMNS, stored=True)


def quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch quartiles of the six trimming columns over the feature table."""
    return profiling.quartiles(trips.trip_features(spark, base_dir), S.TRIM_COLUMNS)


def trim_iqr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows inside the interquartile fences of sketch quartiles, column after column."""
    kept, _ = quantiles.trim_iqr(trips.trip_features(spark, base_dir), S.TRIM_COLUMNS, stored=True)
    return kept


def trim_iqr_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """As trim_iqr, with exact quartiles."""
    kept, _ = quantiles.trim_iqr(trips.trip_features(spark, base_dir), S.TRIM_COLUMNS, exact=True, stored=True)
    return kept


def trim_fences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit of the exact trimming: per step, rows entering and leaving, quartiles and fences."""
    kept, steps = quantiles.trim_iqr(trips.trip_features(spark, base_dir), S.TRIM_COLUMNS, exact=True, stored=True)
    rows_out = [s["rows_in"] for s in steps[1:]] + [kept.count()]
    data = [
        (i + 1, s["column_name"], s["rows_in"], s["q1"], s["q3"], s["lower"], s["upper"], out)
        for i, (s, out) in enumerate(zip(steps, rows_out))
    ]
    return spark.createDataFrame(
        data,
        "step int, column_name string, rows_in bigint, q1 double, q3 double, lower double, upper double, rows_out bigint",
    )


def table_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and columns of the stored inputs, silver, facts and the feature table."""
    use_wall_clock(spark)
    tables = {t: read_table(spark, base_dir, t) for t in ("trip_raw", "trip_typed", "quote_requests", "route_replies", "service_areas")}
    silver = trips.silver_trips(spark, base_dir)
    tables["silver"] = silver
    tables["fact_trips"] = star.fact_trips(silver)
    tables["trip_features"] = trips.trip_features(spark, base_dir)
    return profiling.table_counts(tables)


def quality_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows surviving each validation stage, and their share."""
    use_wall_clock(spark)
    return reports.quality_funnel(read_table(spark, base_dir, "trip_raw"))


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per bronze file: silver rows picked up before or after its folder month."""
    use_wall_clock(spark)
    return reports.late_arrivals(read_table(spark, base_dir, "trip_raw"))


def duplicate_trip_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trip ids shared by several fact rows, with how many distinct rows share each."""
    return reports.duplicate_trip_ids(trips.fact_trips(spark, base_dir))


def load_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per bronze file: deliveries, raw, silver and fact rows, and the months its facts land in."""
    use_wall_clock(spark)
    return reports.load_lineage(read_table(spark, base_dir, "trip_raw"))


def scan_by_extension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reader, rows and columns per bronze file of the text and typed landings."""
    use_wall_clock(spark)
    return reports.scan_report(
        {
            "csv": read_table(spark, base_dir, "trip_raw"),
            "parquet": read_table(spark, base_dir, "trip_typed"),
        }
    )


def feature_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature table written as headered text under the shared work folder and read back."""
    from meterline.plans.jobs import feature_csv_roundtrip as roundtrip
    from meterline.session import scratch_path

    return roundtrip(spark, trips.trip_features(spark, base_dir), scratch_path(spark, "features-csv"))


STORED_TABLES = ["trip_raw", "trip_typed", "quote_requests", "route_replies", "service_areas", "fact_trips"]


def stored_tables(spark: SparkSession, base_dir: str, names: list[str] = STORED_TABLES) -> DataFrame:
    """Whether each named table is stored under `base_dir`, and its rows when it is.

    A missing folder is reported as absent; any other storage error fails the query.
    """
    from pyspark.sql import functions as F

    from meterline.sources.readers import scan_optional

    parts = []
    for name in names:
        df = scan_optional(spark, f"{base_dir.rstrip('/')}/{name}.parquet")
        if df is None:
            parts.append(spark.createDataFrame([(name, False, None)], "table_name string, present boolean, rows bigint"))
        else:
            parts.append(
                df.agg(F.count(F.lit(1)).alias("rows")).select(
                    F.lit(name).alias("table_name"), F.lit(True).alias("present"), "rows"
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def per_file_silver(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver cleaned file by file (repeats removed within a file, redeliveries replacing)."""
    use_wall_clock(spark)
    return cleaning.clean_per_file(read_table(spark, base_dir, "trip_raw"))


def quarantine_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw trip rows that cleaning cannot use, stored apart from silver with their reasons, to mend and deliver again."""
    from meterline.session import scratch_path

    use_wall_clock(spark)
    path = scratch_path(spark, "quarantine")
    cleaning.broken_trips(read_table(spark, base_dir, "trip_raw")).write.parquet(path)
    return spark.read.parquet(path)


# The same results stated in SQL (DuckDB dialect) ------------------------------

_PROFILE_LONG = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS v FROM features WHERE {c} IS NOT NULL"
    for c in S.PROFILE_COLUMNS
)

HISTOGRAM_SQL = f"""
WITH features AS ({trips.TRIP_FEATURES_SQL}),
long AS ({_PROFILE_LONG}),
stats AS (SELECT column_name, min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 60 AS w FROM long GROUP BY column_name),
grid AS (
    SELECT s.*, b.bin FROM stats s, (SELECT unnest(range(1, 61)) AS bin) b
    WHERE s.w > 0 OR b.bin = 1
)
SELECT g.column_name, CAST(g.bin AS INTEGER) AS bin,
    CASE WHEN g.w = 0 THEN g.lo ELSE g.lo + (g.bin - 1) * g.w END AS lower,
    CASE WHEN g.w = 0 THEN g.hi ELSE g.lo + g.bin * g.w END AS upper,
    (SELECT count(*) FROM long l WHERE l.column_name = g.column_name AND (
        g.w = 0
        OR (l.v >= g.lo + (g.bin - 1) * g.w AND l.v < g.lo + g.bin * g.w)
        OR (g.bin = 60 AND l.v >= g.lo + 60 * g.w)
        OR (g.bin = 1 AND l.v < g.lo))) AS rows
FROM grid g
"""

MEDIANS_SQL = f"""
WITH features AS ({trips.TRIP_FEATURES_SQL}), long AS ({_PROFILE_LONG}),
names AS (SELECT unnest([{", ".join(f"'{c}'" for c in S.PROFILE_COLUMNS)}]) AS column_name)
SELECT n.column_name, m.median FROM names n
LEFT JOIN (SELECT column_name, quantile_cont(v, 0.5) AS median FROM long GROUP BY column_name) m USING (column_name)
"""

CATEGORY_COUNTS_SQL = f"""
WITH features AS ({trips.TRIP_FEATURES_SQL})
SELECT column_name, label, count(*) AS rows FROM (
    {" UNION ALL ".join(f"SELECT '{c}' AS column_name, coalesce({c}, 'Unknown') AS label FROM features" for c in ("vendor_name", "payment_name", "rate_code_name"))}
) GROUP BY ALL
"""


def _corr_select() -> str:
    parts = []
    cols = S.CORRELATION_COLUMNS
    for i, a in enumerate(cols):
        for j in range(i + 1):
            b = cols[j]
            x, y = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
            if i == j:
                r = f"CASE WHEN regr_sxx({x}, {y}) > 0 THEN 1.0 END"
            else:
                r = (
                    f"CASE WHEN regr_sxx({x}, {y}) > 0 AND regr_syy({x}, {y}) > 0 THEN "
                    f"greatest(-1.0, least(1.0, regr_sxy({x}, {y}) / sqrt(regr_sxx({x}, {y}) * regr_syy({x}, {y})))) END"
                )
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {r} AS r FROM features")
    return " UNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = f"""
WITH features AS ({trips.TRIP_FEATURES_SQL})
{_corr_select()}
"""

BOX_SUMMARY_SQL = f"""
WITH features AS ({trips.TRIP_FEATURES_SQL}), long AS ({_PROFILE_LONG}),
q AS (
    SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
    FROM long GROUP BY column_name
), f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT f.column_name, f.q1, f.median, f.q3,
    min(CASE WHEN l.v >= f.lf THEN l.v END) AS lower_whisker,
    max(CASE WHEN l.v <= f.uf THEN l.v END) AS upper_whisker,
    count(CASE WHEN l.v < f.lf OR l.v > f.uf THEN 1 END) AS outliers
FROM f JOIN long l USING (column_name)
GROUP BY f.column_name, f.q1, f.median, f.q3
"""

DENSITY_CURVE_SQL = f"""
WITH features AS ({trips.TRIP_FEATURES_SQL}), long AS ({_PROFILE_LONG}),
stats AS (
    SELECT column_name, count(*) AS n, min(v) AS lo, max(v) AS hi, stddev_samp(v) AS s FROM long GROUP BY column_name
), params AS (
    SELECT *, s * pow(n, -0.2) AS h, (hi - lo) / 199 AS step, (hi - lo) / 60 AS w FROM stats
    WHERE n >= 2 AND s > 0 AND hi > lo
), grid AS (
    SELECT p.*, g.point, p.lo + (g.point - 1) * p.step AS x FROM params p, (SELECT unnest(range(1, 201)) AS point) g
)
SELECT g.column_name, CAST(g.point AS INTEGER) AS point, g.x,
    g.w / g.h * sum(exp(-0.5 * pow((g.x - l.v) / g.h, 2)) / sqrt(2 * pi())) AS density
FROM grid g JOIN long l USING (column_name)
GROUP BY g.column_name, g.point, g.x, g.w, g.h
"""


def _trim_exact_sql() -> str:
    ctes = [f"t0 AS ({trips.TRIP_FEATURES_SQL})"]
    for i, c in enumerate(S.TRIM_COLUMNS):
        prev, cur = f"t{i}", f"t{i + 1}"
        ctes.append(
            f"""r{i} AS (SELECT {c} AS v, row_number() OVER (ORDER BY {c}) AS rk, count(*) OVER () AS n FROM {prev}),
q{i} AS (SELECT max(CASE WHEN rk = greatest(1, CAST(ceil(0.25 * n) AS BIGINT)) THEN v END) AS q1,
               max(CASE WHEN rk = greatest(1, CAST(ceil(0.75 * n) AS BIGINT)) THEN v END) AS q3 FROM r{i}),
{cur} AS (SELECT {prev}.* FROM {prev}, q{i}
    WHERE {c} >= q1 - 1.5 * (q3 - q1) AND {c} <= q3 + 1.5 * (q3 - q1))"""
        )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM t{len(S.TRIM_COLUMNS)}"


TRIM_IQR_EXACT_SQL = _trim_exact_sql()


def _trim_fences_sql() -> str:
    chain = _trim_exact_sql().rsplit("SELECT * FROM", 1)[0]
    steps = " UNION ALL ".join(
        f"""SELECT {i + 1} AS step, '{c}' AS column_name, (SELECT count(*) FROM t{i}) AS rows_in, q1, q3,
            q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper, (SELECT count(*) FROM t{i + 1}) AS rows_out
        FROM q{i}"""
        for i, c in enumerate(S.TRIM_COLUMNS)
    )
    return chain + steps


TRIM_FENCES_SQL = _trim_fences_sql()

QUALITY_FUNNEL_SQL = f"""
WITH raw AS (SELECT * FROM trip_raw),
silver AS ({trips.SILVER_SQL}),
c AS (
    SELECT
        (SELECT count(*) FROM raw) AS bronze,
        (SELECT count(*) FROM raw WHERE {" AND ".join(f"{c} IS NOT NULL" for c in S.BRONZE_TRIP_COLUMNS)}) AS complete,
        (SELECT count(*) FROM silver) AS dist,
        (SELECT count(*) FROM silver WHERE {" AND ".join(f"{c} IS NOT NULL" for c in S.SILVER_COLUMNS)}) AS typed
)
SELECT 'bronze' AS stage, bronze AS rows, bronze / bronze AS share FROM c
UNION ALL SELECT 'complete', complete, complete / bronze FROM c
UNION ALL SELECT 'distinct', dist, dist / bronze FROM c
UNION ALL SELECT 'typed', typed, typed / bronze FROM c
"""

# Silver cleaned file by file; only each file's latest delivery counts.
PER_FILE_SILVER_SQL = f"""
WITH latest AS (
    SELECT * FROM trip_raw r
    WHERE landed_at = (SELECT max(landed_at) FROM trip_raw x WHERE x.source_file = r.source_file)
)
SELECT source_file,
    {trips.SILVER_CONVERSION_SQL}
FROM (
    SELECT DISTINCT source_file, {", ".join(S.BRONZE_TRIP_COLUMNS)} FROM latest
    WHERE {" AND ".join(f"{c} IS NOT NULL" for c in S.BRONZE_TRIP_COLUMNS)}
)
"""

LATE_ARRIVALS_SQL = f"""
WITH silver AS ({PER_FILE_SILVER_SQL}),
files AS (
    SELECT DISTINCT source_file,
        CAST(nullif(regexp_extract(source_file, 'year=(\\d+)', 1), '') AS INTEGER) AS folder_year,
        CAST(nullif(regexp_extract(source_file, 'month=(\\d+)', 1), '') AS INTEGER) AS folder_month
    FROM trip_raw
)
SELECT f.source_file, f.folder_year, f.folder_month,
    count(s.source_file) AS silver_rows,
    count(CASE WHEN s.pickup_datetime < make_timestamp(f.folder_year, f.folder_month, 1, 0, 0, 0) THEN 1 END) AS late_rows,
    count(CASE WHEN s.source_file IS NOT NULL AND (s.pickup_datetime IS NULL
        OR s.pickup_datetime >= make_timestamp(f.folder_year, f.folder_month, 1, 0, 0, 0) + INTERVAL 1 MONTH) THEN 1 END) AS off_rows
FROM files f LEFT JOIN silver s USING (source_file)
GROUP BY ALL
"""

DUPLICATE_TRIP_IDS_SQL = f"""
WITH facts AS ({trips.FACT_TRIPS_SQL}),
by_row AS (SELECT trip_id, count(*) AS n FROM facts GROUP BY ALL)
SELECT trip_id, sum(n) AS rows, count(*) AS distinct_rows FROM by_row GROUP BY trip_id HAVING sum(n) >= 2
"""

LOAD_LINEAGE_SQL = f"""
WITH silver AS ({PER_FILE_SILVER_SQL}),
b AS (
    SELECT source_file, CAST(count(DISTINCT landed_at) AS INTEGER) AS deliveries, count(*) AS bronze_rows,
        max(landed_at) AS last_landed_at
    FROM trip_raw GROUP BY source_file
),
s AS (
    SELECT source_file, count(*) AS silver_rows,
        CAST(count(DISTINCT (year(pickup_datetime), month(pickup_datetime))) AS INTEGER) AS fact_months
    FROM silver GROUP BY source_file
)
SELECT b.source_file, b.deliveries, b.bronze_rows, b.last_landed_at,
    coalesce(s.silver_rows, 0) AS silver_rows, coalesce(s.silver_rows, 0) AS fact_rows,
    coalesce(s.fact_months, 0) AS fact_months
FROM b LEFT JOIN s USING (source_file)
"""

FEATURE_CSV_ROUNDTRIP_SQL = trips.TRIP_FEATURES_SQL

SCAN_BY_EXTENSION_SQL = """
SELECT source_file, 'csv' AS format, count(*) AS rows, 19 AS columns FROM trip_raw GROUP BY source_file
UNION ALL
SELECT source_file, 'parquet' AS format, count(*) AS rows, 20 AS columns FROM trip_typed GROUP BY source_file
"""

TABLE_COUNTS_SQL = f"""
SELECT 'trip_raw' AS table_name, count(*) AS rows, 21 AS columns FROM trip_raw
UNION ALL SELECT 'trip_typed', count(*), 21 FROM trip_typed
UNION ALL SELECT 'quote_requests', count(*), 9 FROM quote_requests
UNION ALL SELECT 'route_replies', count(*), 7 FROM route_replies
UNION ALL SELECT 'service_areas', count(*), 4 FROM service_areas
UNION ALL SELECT 'silver', count(*), 19 FROM ({trips.SILVER_SQL})
UNION ALL SELECT 'fact_trips', count(*), 27 FROM ({trips.SILVER_SQL})
UNION ALL SELECT 'trip_features', count(*), 21 FROM ({trips.TRIP_FEATURES_SQL})
"""
