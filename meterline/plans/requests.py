"""Quote-request queries over the stored requests, router replies and service areas.

Each query function takes a session and the folder holding the stored tables.
The *_SQL constants restate the results in plain SQL over the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import schemas as S
from meterline.operators import nearby, quotes
from meterline.session import use_wall_clock
from meterline.sources.readers import read_table

# Average road speed assumed when a stored route carries no usable duration.
DEFAULT_AVG_SPEED_MPH = 12.0
# How far a stored route may begin and end from a request that it stands in for.
MAX_ROUTE_GAP_MILES = 0.25


def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    use_wall_clock(spark)
    return quotes.dedup_requests(read_table(spark, base_dir, "quote_requests"))


def validate_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reasons each distinct request is rejected, without failing the job."""
    return quotes.validate_requests(_requests(spark, base_dir))


def geofence_polygon(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each request's ends lie inside the request boundary polygon."""
    return quotes.geofence_flags(_requests(spark, base_dir))


def validate_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request validation extended with city and code-table checks."""
    return quotes.validate_domain(_requests(spark, base_dir))


def requests_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct requests picked up and dropped off inside each stored service area."""
    areas = read_table(spark, base_dir, "service_areas")
    return quotes.requests_by_area(_requests(spark, base_dir), areas)


def extract_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The route table: one usable stored route per end-point key."""
    use_wall_clock(spark)
    return quotes.extract_routes(read_table(spark, base_dir, "route_replies"))


def attach_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct request with its stored route, if any."""
    routed = quotes.attach_routes(_requests(spark, base_dir), extract_routes(spark, base_dir))
    return routed.select("request_id", "route_found", "distance_meters", "geometry")


def request_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model inputs of every valid request that has a stored route."""
    reqs = _requests(spark, base_dir).where(F.size(quotes.field_errors()) == 0)
    routed = quotes.attach_routes(reqs, extract_routes(spark, base_dir)).where("route_found")
    return quotes.request_features(routed)


def route_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored route's points in order, latitude first."""
    return quotes.route_points(extract_routes(spark, base_dir))


def route_duration_speed(spark: SparkSession, base_dir: str, avg_speed_mph: float = DEFAULT_AVG_SPEED_MPH) -> DataFrame:
    """Duration in minutes and mean speed in mph of every stored route."""
    return quotes.route_duration_speed(extract_routes(spark, base_dir), avg_speed_mph)


def nearest_routes(spark: SparkSession, base_dir: str, max_miles: float = MAX_ROUTE_GAP_MILES) -> DataFrame:
    """The closest stored route of every valid request without one of its own, so that it can still be quoted."""
    routes = extract_routes(spark, base_dir)
    valid = _requests(spark, base_dir).where(F.size(quotes.field_errors()) == 0)
    unrouted = valid.select("request_id", *nearby.ENDS, *quotes.request_route_key()).join(routes.select(*S.ROUTE_KEY), S.ROUTE_KEY, "left_anti")
    return nearby.nearest_routes(unrouted, routes, max_miles)


# The same results stated in SQL (DuckDB dialect) ------------------------------

_FIELD_ERRORS_SQL = "list_filter([" + ", ".join(
    (
        f"CASE WHEN {f} IS NULL THEN '{f}_missing' "
        f"WHEN isnan({f}) OR {f} < {lo} OR {f} > {hi} THEN '{f}_out_of_range' END"
    )
    if f.endswith("itude")
    else f"CASE WHEN {f} IS NULL THEN '{f}_missing' WHEN length({f}) = 0 THEN '{f}_empty' END"
    for f, (lo, hi) in (
        (f, quotes.LAT_RANGE if f.endswith("latitude") else quotes.LON_RANGE) for f in S.REQUEST_FIELDS
    )
) + "], lambda x: x IS NOT NULL)"

VALIDATE_REQUESTS_SQL = f"""
SELECT request_id, {_FIELD_ERRORS_SQL} AS errors, len({_FIELD_ERRORS_SQL}) = 0 AS valid
FROM (SELECT DISTINCT * FROM quote_requests)
"""


def _sql_inside(lat: str, lon: str, vertices) -> str:
    n = len(vertices)
    terms = []
    for i in range(n):
        xi, yi = vertices[i]
        xj, yj = vertices[i - 1]
        terms.append(
            f"CASE WHEN (({yi} > {lon}) <> ({yj} > {lon})) AND "
            f"({lat} < ({xj} - {xi}) * ({lon} - {yi}) / ({yj} - {yi} + 1e-7) + {xi}) THEN 1 ELSE 0 END"
        )
    return f"CASE WHEN {lat} IS NULL OR {lon} IS NULL THEN NULL ELSE ({' + '.join(terms)}) % 2 = 1 END"


GEOFENCE_POLYGON_SQL = f"""
SELECT request_id,
    {_sql_inside("pickup_latitude", "pickup_longitude", S.REQUEST_BOUNDARY)} AS pickup_inside,
    {_sql_inside("dropoff_latitude", "dropoff_longitude", S.REQUEST_BOUNDARY)} AS dropoff_inside
FROM (SELECT DISTINCT * FROM quote_requests)
"""


def _sql_outside(end: str) -> str:
    lat, lon = f"{end}_latitude", f"{end}_longitude"
    return (
        f"CASE WHEN {lat} IS NOT NULL AND {lon} IS NOT NULL AND NOT isnan({lat}) AND NOT isnan({lon}) "
        f"AND {lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180 "
        f"AND NOT ({_sql_inside(lat, lon, S.REQUEST_BOUNDARY)}) THEN '{end}_outside_area' END"
    )


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


_DOMAIN_EXTRA_SQL = (
    "list_filter(["
    + _sql_outside("pickup")
    + ", "
    + _sql_outside("dropoff")
    + f", CASE WHEN length(vendor_name) > 0 AND vendor_name NOT IN ({_sql_list(S.KNOWN_VENDOR_NAMES)}) THEN 'vendor_unknown' END"
    + f", CASE WHEN length(rate_code_name) > 0 AND rate_code_name NOT IN ({_sql_list(S.KNOWN_RATE_CODE_NAMES)}) THEN 'rate_code_unknown' END"
    + "], lambda x: x IS NOT NULL)"
)

VALIDATE_DOMAIN_SQL = f"""
SELECT request_id, errors, len(errors) = 0 AS valid FROM (
    SELECT request_id, list_concat({_FIELD_ERRORS_SQL}, {_DOMAIN_EXTRA_SQL}) AS errors
    FROM (SELECT DISTINCT * FROM quote_requests)
)
"""

# The route table: first route of the latest usable reply per end-point key.
EXTRACT_ROUTES_SQL = """
WITH parsed AS (
    SELECT pickup_lat_e6, pickup_lon_e6, dropoff_lat_e6, dropoff_lon_e6, reply_id, fetched_at,
        try_cast(json_extract(try(body::JSON), '$.routes[0].distance') AS DOUBLE) AS distance_meters,
        json_type(try(body::JSON), '$.routes[0].distance') AS distance_type,
        try_cast(json_extract(try(body::JSON), '$.routes[0].duration') AS DOUBLE) AS duration_seconds,
        coalesce(try_cast(json_extract(try(body::JSON), '$.routes[0].geometry.coordinates') AS DOUBLE[][]), []::DOUBLE[][]) AS geometry
    FROM route_replies
), usable AS (
    SELECT * FROM parsed WHERE distance_meters IS NOT NULL AND distance_type IN ('DOUBLE', 'UBIGINT', 'BIGINT')
)
SELECT pickup_lat_e6, pickup_lon_e6, dropoff_lat_e6, dropoff_lon_e6,
    distance_meters, duration_seconds, geometry, reply_id, fetched_at
FROM usable
QUALIFY row_number() OVER (
    PARTITION BY pickup_lat_e6, pickup_lon_e6, dropoff_lat_e6, dropoff_lon_e6
    ORDER BY fetched_at DESC, reply_id DESC) = 1
"""

_KEYED_REQUESTS_SQL = """
SELECT *,
    CAST(round(pickup_latitude * 1000000) AS BIGINT) AS pickup_lat_e6,
    CAST(round(pickup_longitude * 1000000) AS BIGINT) AS pickup_lon_e6,
    CAST(round(dropoff_latitude * 1000000) AS BIGINT) AS dropoff_lat_e6,
    CAST(round(dropoff_longitude * 1000000) AS BIGINT) AS dropoff_lon_e6
FROM (SELECT DISTINCT * FROM quote_requests)
"""

ATTACH_ROUTES_SQL = f"""
WITH routes AS ({EXTRACT_ROUTES_SQL}), req AS ({_KEYED_REQUESTS_SQL})
SELECT q.request_id, r.distance_meters IS NOT NULL AS route_found, r.distance_meters, r.geometry
FROM req q LEFT JOIN routes r USING (pickup_lat_e6, pickup_lon_e6, dropoff_lat_e6, dropoff_lon_e6)
"""


def _gap_sql(end: str) -> str:
    lat, lon = f"r.{end}_lat_e6 / 1e6", f"r.{end}_lon_e6 / 1e6"
    return (
        f"2 * {S.EARTH_RADIUS_MILES} * asin(least(1.0, sqrt(pow(sin(radians({lat} - q.{end}_latitude) / 2), 2) "
        f"+ cos(radians(q.{end}_latitude)) * cos(radians({lat})) * pow(sin(radians({lon} - q.{end}_longitude) / 2), 2))))"
    )


NEAREST_ROUTES_SQL = f"""
WITH routes AS ({EXTRACT_ROUTES_SQL}), unrouted AS (
    SELECT * FROM ({_KEYED_REQUESTS_SQL}) ANTI JOIN routes USING (pickup_lat_e6, pickup_lon_e6, dropoff_lat_e6, dropoff_lon_e6)
    WHERE len({_FIELD_ERRORS_SQL}) = 0
), near AS (
    SELECT q.request_id, r.reply_id, r.distance_meters, {_gap_sql("pickup")} AS first_gap, {_gap_sql("dropoff")} AS last_gap
    FROM unrouted q JOIN routes r
        ON abs(r.pickup_lat_e6 / 1e6 - q.pickup_latitude) < 0.01 AND abs(r.dropoff_lat_e6 / 1e6 - q.dropoff_latitude) < 0.01
), best AS (
    SELECT request_id, reply_id, first_gap + last_gap AS gap_miles, distance_meters FROM near
    WHERE first_gap <= {MAX_ROUTE_GAP_MILES} AND last_gap <= {MAX_ROUTE_GAP_MILES}
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY first_gap + last_gap, reply_id) = 1
)
SELECT request_id, reply_id, gap_miles, distance_meters FROM unrouted LEFT JOIN best USING (request_id)
"""

ROUTE_POINTS_SQL = f"""
WITH routes AS ({EXTRACT_ROUTES_SQL})
SELECT pickup_lat_e6, pickup_lon_e6, dropoff_lat_e6, dropoff_lon_e6,
    CAST(g.i AS INTEGER) AS seq, geometry[g.i][2] AS lat, geometry[g.i][1] AS lon
FROM routes, LATERAL (SELECT unnest(range(1, len(geometry) + 1)) AS i) g
"""

REQUEST_FEATURES_SQL = f"""
WITH routes AS ({EXTRACT_ROUTES_SQL}), req AS ({_KEYED_REQUESTS_SQL})
SELECT q.request_id,
    r.distance_meters * {S.MILES_PER_METRE} AS trip_distance_miles,
    q.pickup_longitude, q.pickup_latitude, q.dropoff_longitude, q.dropoff_latitude,
    abs(q.dropoff_latitude - q.pickup_latitude) + abs(q.dropoff_longitude - q.pickup_longitude) AS manhattan_dist,
    2 * {S.EARTH_RADIUS_MILES} * asin(least(1.0, sqrt(pow(sin(radians(q.dropoff_latitude - q.pickup_latitude) / 2), 2)
        + cos(radians(q.pickup_latitude)) * cos(radians(q.dropoff_latitude))
        * pow(sin(radians(q.dropoff_longitude - q.pickup_longitude) / 2), 2)))) AS haversine_dist,
    q.rate_code_name, q.vendor_name,
    CAST(dayofweek(q.requested_at) + 1 AS INTEGER) AS weekday,
    69 * abs(q.dropoff_latitude - q.pickup_latitude)
        + 53 * abs(q.dropoff_longitude - q.pickup_longitude) * cos(radians((q.pickup_latitude + q.dropoff_latitude) / 2)) AS manhattan_miles,
    2 * {S.EARTH_RADIUS_MILES_SERVING} * asin(least(1.0, sqrt(pow(sin(radians(q.dropoff_latitude - q.pickup_latitude) / 2), 2)
        + cos(radians(q.pickup_latitude)) * cos(radians(q.dropoff_latitude))
        * pow(sin(radians(q.dropoff_longitude - q.pickup_longitude) / 2), 2)))) AS haversine_serving
FROM req q JOIN routes r USING (pickup_lat_e6, pickup_lon_e6, dropoff_lat_e6, dropoff_lon_e6)
WHERE len({_FIELD_ERRORS_SQL.replace("pickup_", "q.pickup_").replace("dropoff_", "q.dropoff_").replace("vendor_name", "q.vendor_name").replace("rate_code_name", "q.rate_code_name")}) = 0
"""

ROUTE_DURATION_SPEED_SQL = f"""
WITH routes AS ({EXTRACT_ROUTES_SQL})
SELECT pickup_lat_e6, pickup_lon_e6, dropoff_lat_e6, dropoff_lon_e6, miles, duration_minutes,
    CASE WHEN duration_minutes > 0 THEN miles / (duration_minutes / 60) END AS speed_mph
FROM (
    SELECT *, distance_meters * {S.MILES_PER_METRE} AS miles,
        CASE WHEN duration_seconds > 0 THEN duration_seconds / 60
             ELSE distance_meters * {S.MILES_PER_METRE} / {DEFAULT_AVG_SPEED_MPH} * 60 END AS duration_minutes
    FROM routes
)
"""


def _sql_area_inside(lat: str, lon: str) -> str:
    # Even-odd rule over a stored ring (a list of {lat, lon} structs).
    return f"""(len(ring) >= 3 AND {lat} IS NOT NULL AND {lon} IS NOT NULL AND
        len(list_filter(range(1, len(ring) + 1), lambda i:
            ((ring[i].lon > {lon}) <> (ring[CASE WHEN i = 1 THEN len(ring) ELSE i - 1 END].lon > {lon}))
            AND {lat} < (ring[CASE WHEN i = 1 THEN len(ring) ELSE i - 1 END].lat - ring[i].lat)
                * ({lon} - ring[i].lon)
                / (ring[CASE WHEN i = 1 THEN len(ring) ELSE i - 1 END].lon - ring[i].lon + 1e-7) + ring[i].lat
        )) % 2 = 1)"""


REQUESTS_BY_AREA_SQL = f"""
WITH req AS (SELECT DISTINCT * FROM quote_requests)
SELECT a.area_id, a.area_name,
    (SELECT count(*) FROM req WHERE {_sql_area_inside("req.pickup_latitude", "req.pickup_longitude")}) AS pickups,
    (SELECT count(*) FROM req WHERE {_sql_area_inside("req.dropoff_latitude", "req.dropoff_longitude")}) AS dropoffs
FROM service_areas a
"""
