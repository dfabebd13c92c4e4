"""Fare-quote requests: validation, geofencing, stored road routes and model inputs.

Requests are whole tables (batch or stream), not single records: each check
becomes a column, and a bad request becomes a row with reasons instead of a
failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline import schemas as S
from meterline.functions import columns as C

LAT_RANGE = (-90.0, 90.0)
LON_RANGE = (-180.0, 180.0)


def dedup_requests(requests: DataFrame) -> DataFrame:
    """One row per request id (repeated deliveries are identical copies)."""
    return requests.dropDuplicates(["request_id"])


def _field_error(field: str) -> Column:
    c = F.col(field)
    missing = F.lit(f"{field}_missing")
    if field.endswith("latitude") or field.endswith("longitude"):
        lo, hi = LAT_RANGE if field.endswith("latitude") else LON_RANGE
        bad = F.isnan(c) | (c < lo) | (c > hi)
        return F.when(c.isNull(), missing).when(bad, F.lit(f"{field}_out_of_range"))
    return F.when(c.isNull(), missing).when(F.length(c) == 0, F.lit(f"{field}_empty"))


def field_errors() -> Column:
    """Reason codes for broken request fields, in field order."""
    return F.array_compact(F.array(*[_field_error(f) for f in S.REQUEST_FIELDS]))


def validate_requests(requests: DataFrame) -> DataFrame:
    """request_id, every reason the request is rejected, and whether it is valid."""
    return requests.select("request_id", field_errors().alias("errors")).withColumn(
        "valid", F.size("errors") == 0
    )


# Polygons -------------------------------------------------------------------------


def ring_literal(vertices: list[tuple[float, float]]) -> Column:
    """A ring of (lat, lon) vertices as an array<struct<lat, lon>> literal."""
    return F.array(
        *[F.struct(F.lit(float(lat)).alias("lat"), F.lit(float(lon)).alias("lon")) for lat, lon in vertices]
    )


def point_in_ring(lat: Column, lon: Column, ring: Column) -> Column:
    """Even-odd rule over the ring's edges (vertex i and the vertex before it).

    x is latitude and y longitude; an edge flips the state when the point's y
    lies between the edge's ends (half-open) and x lies left of the edge, with
    1e-7 added to the divisor. Rings of fewer than three points contain
    nothing; a null coordinate gives null.
    """
    n = F.size(ring)
    edges = F.transform(
        ring,
        lambda p, i: F.struct(
            p.alias("a"),
            F.element_at(ring, F.when(i == 0, n).otherwise(i)).alias("b"),
        ),
    )

    def crosses(e):
        xi, yi = e["a"]["lat"], e["a"]["lon"]
        xj, yj = e["b"]["lat"], e["b"]["lon"]
        return ((yi > lon) != (yj > lon)) & (lat < (xj - xi) * (lon - yi) / (yj - yi + F.lit(1e-7)) + xi)

    inside = (F.size(F.filter(edges, crosses)) % 2 == 1) & (n >= 3)
    return F.when(lat.isNull() | lon.isNull(), F.lit(None).cast("boolean")).otherwise(inside)


def geofence_flags(requests: DataFrame, boundary=S.REQUEST_BOUNDARY) -> DataFrame:
    """Whether each request's pickup and dropoff lie inside the request boundary."""
    ring = ring_literal(boundary)
    return requests.select(
        "request_id",
        point_in_ring(F.col("pickup_latitude"), F.col("pickup_longitude"), ring).alias("pickup_inside"),
        point_in_ring(F.col("dropoff_latitude"), F.col("dropoff_longitude"), ring).alias("dropoff_inside"),
    )


def _in_range(lat: Column, lon: Column) -> Column:
    return (
        lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
        & lat.between(*LAT_RANGE) & lon.between(*LON_RANGE)
    )


def domain_errors(boundary=S.REQUEST_BOUNDARY) -> Column:
    """Field errors, then city and code-table checks (exact name matching)."""
    ring = ring_literal(boundary)
    extra = []
    for end in ("pickup", "dropoff"):
        lat, lon = F.col(f"{end}_latitude"), F.col(f"{end}_longitude")
        outside = _in_range(lat, lon) & ~point_in_ring(lat, lon, ring)
        extra.append(F.when(outside, F.lit(f"{end}_outside_area")))
    for name, known, code in (
        ("vendor_name", S.KNOWN_VENDOR_NAMES, "vendor_unknown"),
        ("rate_code_name", S.KNOWN_RATE_CODE_NAMES, "rate_code_unknown"),
    ):
        c = F.col(name)
        extra.append(F.when((F.length(c) > 0) & ~c.isin(*known), F.lit(code)))
    return F.concat(field_errors(), F.array_compact(F.array(*extra)))


def validate_domain(requests: DataFrame, boundary=S.REQUEST_BOUNDARY) -> DataFrame:
    """request_id, field and domain rejection reasons, and whether the request is valid."""
    return requests.select("request_id", domain_errors(boundary).alias("errors")).withColumn(
        "valid", F.size("errors") == 0
    )


# Requests per service area ------------------------------------------------------


def area_lon_buckets(areas: DataFrame, cell: float) -> DataFrame:
    """Each area once per longitude cell its ring spans (a small table)."""
    lons = F.transform("ring", lambda p: p["lon"])
    lo = F.floor(F.array_min(lons) / cell).cast("bigint")
    hi = F.floor(F.array_max(lons) / cell).cast("bigint")
    return areas.select(
        "area_id", "ring", F.explode(F.sequence(lo, hi)).alias("lon_cell")
    )


def points_in_areas(points: DataFrame, lat: str, lon: str, areas: DataFrame, cell: float = 0.05) -> DataFrame:
    """Each point row paired with every area whose ring contains it (area_id added).

    Points only meet areas whose longitude span covers their longitude cell
    (an equi-join on the cell), and the polygon test runs on those pairs only.
    A point outside an area's longitude span can never be inside it, so the
    cells prune without changing any answer. Null coordinates match nothing.
    """
    from meterline.operators.joins import small_side

    # Broadcast after a row count: a longitude cell holding many points (a busy
    # pickup stand) then never meets a shuffle.
    buckets = small_side(area_lon_buckets(areas.where(F.size("ring") >= 3), cell))
    la, lo = F.col(lat), F.col(lon)
    keyed = points.where(la.isNotNull() & lo.isNotNull() & ~F.isnan(lo)).withColumn(
        "lon_cell", F.floor(lo / cell).cast("bigint")
    )
    hits = keyed.join(buckets, "lon_cell").where(point_in_ring(la, lo, F.col("ring")))
    return hits.drop("lon_cell", "ring")


def requests_by_area(requests: DataFrame, areas: DataFrame, cell: float = 0.05) -> DataFrame:
    """Distinct requests whose pickup, and whose dropoff, lies inside each area; every area listed."""
    reqs = dedup_requests(requests)
    out = areas.select("area_id", "area_name")
    for end, name in (("pickup", "pickups"), ("dropoff", "dropoffs")):
        pts = reqs.select("request_id", F.col(f"{end}_latitude").alias("lat"), F.col(f"{end}_longitude").alias("lon"))
        counts = points_in_areas(pts, "lat", "lon", areas, cell).groupBy("area_id").agg(
            F.count(F.lit(1)).alias(name)
        )
        out = out.join(counts, "area_id", "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("bigint"))
    return out


def fares_by_pickup_area(trips: DataFrame, areas: DataFrame, cell: float = 0.05) -> DataFrame:
    """Trips, mean fare and mean fare per mile by service area of pickup; every area listed."""
    pts = trips.select("fare_amount", "trip_distance_miles", "pickup_latitude", "pickup_longitude")
    hits = points_in_areas(pts, "pickup_latitude", "pickup_longitude", areas, cell)
    per_area = hits.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg(F.when(F.col("trip_distance_miles") > 0, F.col("fare_amount") / F.col("trip_distance_miles"))).alias(
            "avg_fare_per_mile"
        ),
    )
    return areas.select("area_id", "area_name", "area_kind").join(per_area, "area_id", "left").select(
        "area_id", "area_name", "area_kind",
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"), "avg_fare", "avg_fare_per_mile",
    )


# Stored router replies -------------------------------------------------------------

REPLY_SCHEMA = T.StructType(
    [
        T.StructField(
            "routes",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("distance", T.DoubleType()),
                        T.StructField("duration", T.DoubleType()),
                        T.StructField(
                            "geometry",
                            T.StructType(
                                [T.StructField("coordinates", T.ArrayType(T.ArrayType(T.DoubleType())))]
                            ),
                        ),
                    ]
                )
            ),
        )
    ]
)


def extract_routes(replies: DataFrame) -> DataFrame:
    """One usable route per end-point key: the first route of the latest usable reply.

    Usable: valid JSON with a non-empty routes list whose first route has a
    numeric distance. Latest: greatest fetched_at, then reply_id. Missing
    geometry gives an empty point list.
    """
    # As the only element of an array, so that text after the reply makes it invalid.
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), T.ArrayType(REPLY_SCHEMA), strict)
    first = F.when(F.size(parsed) == 1, F.try_element_at(F.get(parsed, F.lit(0))["routes"], F.lit(1)))
    parsed = replies.select(
        *S.ROUTE_KEY,
        "reply_id",
        "fetched_at",
        first["distance"].alias("distance_meters"),
        first["duration"].alias("duration_seconds"),
        F.coalesce(first["geometry"]["coordinates"], F.array().cast("array<array<double>>")).alias("geometry"),
    ).where(F.col("distance_meters").isNotNull())
    best = parsed.groupBy(*S.ROUTE_KEY).agg(
        F.max_by(
            F.struct("distance_meters", "duration_seconds", "geometry", "reply_id", "fetched_at"),
            F.struct("fetched_at", "reply_id"),
        ).alias("r")
    )
    return best.select(*S.ROUTE_KEY, "r.*")


def request_route_key(prefix: str = "") -> list[Column]:
    """Micro-degree key columns of a request's end points, rounded half away from zero."""
    return [
        C.micro_degrees(f"{prefix}pickup_latitude").alias("pickup_lat_e6"),
        C.micro_degrees(f"{prefix}pickup_longitude").alias("pickup_lon_e6"),
        C.micro_degrees(f"{prefix}dropoff_latitude").alias("dropoff_lat_e6"),
        C.micro_degrees(f"{prefix}dropoff_longitude").alias("dropoff_lon_e6"),
    ]


def attach_routes(requests: DataFrame, routes: DataFrame) -> DataFrame:
    """Each request with its stored route, in one left join on the rounded end-point key.

    Routes are unique per key, so each request stays one row. A request with a
    null coordinate has no key; it joins under a latitude that no route has,
    drawn from its id, so such requests spread over all tasks instead of
    meeting in one. A key that many requests share is split by adaptive skew
    handling, and a small route table is broadcast once Spark has measured it.
    """
    keyed = requests.select("*", *request_route_key())
    keyless = F.greatest(*(F.col(k).isNull() for k in S.ROUTE_KEY))
    nowhere = -F.lit(1_000_000_000) - F.pmod(F.xxhash64("request_id"), F.lit(1_000_000))
    first, *others = S.ROUTE_KEY
    left = keyed.withColumn("_join_key", F.when(keyless, nowhere).otherwise(F.col(first)))
    right = routes.select(
        F.col(first).alias("_join_key"),
        *(F.col(k).alias(f"_{k}") for k in others),
        "distance_meters", "duration_seconds", "geometry", F.lit(True).alias("_found"),
    )
    same = left["_join_key"] == right["_join_key"]
    for k in others:
        same = same & (F.col(k) == F.col(f"_{k}"))
    return left.join(right, same, "left").select(
        *keyed.columns, "distance_meters", "duration_seconds", "geometry", F.coalesce("_found", F.lit(False)).alias("route_found")
    )


def route_points(routes: DataFrame) -> DataFrame:
    """One row per stored route point, latitude first; seq counts from 1 in stored order."""
    return routes.select(*S.ROUTE_KEY, F.posexplode("geometry").alias("pos", "p")).select(
        *S.ROUTE_KEY,
        (F.col("pos") + 1).cast("int").alias("seq"),
        F.col("p")[1].alias("lat"),
        F.col("p")[0].alias("lon"),
    )


def route_duration_speed(routes: DataFrame, avg_speed_mph: float, keep: list[str] = S.ROUTE_KEY) -> DataFrame:
    """Trip minutes from the router's duration, else from distance at `avg_speed_mph`; mean speed in mph.

    `keep` columns (by default the route's key) are carried along unchanged.
    """
    miles = C.route_miles("distance_meters")
    d = F.col("duration_seconds")
    minutes = F.when(d.isNotNull() & (d > 0), d / 60.0).otherwise(miles / F.lit(float(avg_speed_mph)) * 60.0)
    return routes.select(*keep, miles.alias("miles"), minutes.alias("duration_minutes")).withColumn(
        "speed_mph",
        F.when(F.col("duration_minutes") > 0, F.col("miles") / (F.col("duration_minutes") / 60.0)),
    )


def request_features(routed: DataFrame, keep: list[str] = ()) -> DataFrame:
    """The ten model inputs of requests (training definitions) plus the serving variants.

    `keep` columns are carried along unchanged.
    """
    ends = ("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude")
    return routed.select(
        "request_id",
        C.route_miles("distance_meters").alias("trip_distance_miles"),
        "pickup_longitude",
        "pickup_latitude",
        "dropoff_longitude",
        "dropoff_latitude",
        C.manhattan_degrees(*ends).alias("manhattan_dist"),
        C.haversine_miles(*ends).alias("haversine_dist"),
        "rate_code_name",
        "vendor_name",
        C.weekday("requested_at").alias("weekday"),
        C.manhattan_miles(*ends).alias("manhattan_miles"),
        C.haversine_miles(*ends, radius=S.EARTH_RADIUS_MILES_SERVING).alias("haversine_serving"),
        *keep,
    )


def quotable_requests(requests: DataFrame, routes: DataFrame, dedup: bool = True) -> DataFrame:
    """Requests with their field errors and stored route; route_not_found added for valid ones."""
    reqs = dedup_requests(requests) if dedup else requests
    routed = attach_routes(reqs.withColumn("errors", field_errors()), routes)
    return routed.withColumn(
        "errors",
        F.when(
            (F.size("errors") == 0) & ~F.col("route_found"), F.array(F.lit("route_not_found"))
        ).otherwise(F.col("errors")),
    )


def quote_with_model(requests: DataFrame, routes: DataFrame, model, dedup: bool = True, keep: list[str] = ()) -> DataFrame:
    """Quote every distinct request: validate, attach the route, build features, predict, format.

    One pass over the requests (it also runs on a stream): rejected requests
    carry neutral model inputs through the model, and their outputs are nulled,
    so a bad request yields a row with its reasons rather than a failure.
    Fares and miles are rounded to 2 decimals; there is no minimum fare. `keep`
    columns of the attached route are carried along unchanged.
    """
    q = quotable_requests(requests, routes, dedup)
    ok = F.size("errors") == 0
    feats = request_features(q, keep=["errors", "geometry", *keep])
    filled = feats.select(
        "request_id",
        "errors",
        "geometry",
        *keep,
        *[F.when(ok, F.col(c)).otherwise(F.lit(0.0)).alias(c) for c in S.NUMERIC_FEATURES],
        *[F.col(c) for c in S.CATEGORICAL_FEATURES],
    )
    scored = model.transform(filled)
    return scored.select(
        "request_id",
        "errors",
        F.when(ok, F.round("prediction", 2)).alias("predicted_fare"),
        F.when(ok, F.round("trip_distance_miles", 2)).alias("trip_distance_miles"),
        F.lit(S.QUOTE_CURRENCY).alias("currency"),
        F.when(ok, F.col("geometry")).alias("route_geometry"),
        *keep,
    )


def rejection_counts(quotes: DataFrame) -> DataFrame:
    """Requests per rejection reason, plus 'accepted' for requests without errors."""
    reasons = quotes.select(
        F.explode(
            F.when(F.size("errors") == 0, F.array(F.lit("accepted"))).otherwise(F.array_distinct("errors"))
        ).alias("reason")
    )
    return reasons.groupBy("reason").agg(F.count(F.lit(1)).alias("requests"))
