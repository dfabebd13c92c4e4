"""Column expressions for trip records.

Each function maps Columns to a Column with built-in Spark expressions only, so
the work stays inside whole-stage code generation. Null inputs give null unless
a docstring says otherwise.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterline import schemas as S

ColumnLike = Column | str


def _c(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Lenient text conversion -----------------------------------------------------


def _trimmed(c: ColumnLike) -> Column:
    return F.btrim(_c(c).cast("string"), F.lit(" \t\n\r\f\v"))


def to_double_lenient(c: ColumnLike) -> Column:
    """Text to double; surrounding white space is ignored and non-numbers give null.

    A cast alone would read '12d' and '1f' as numbers with a type letter. It skips
    white space by itself, so the text is not trimmed first.
    """
    t = _c(c).cast("string")
    return F.when(~t.rlike(r"[0-9.][dDfF][ \t\n\r\f\x0B]*$"), t.try_cast("double"))


def to_int_lenient(c: ColumnLike) -> Column:
    """Text to a 32-bit integer through its numeric value, truncated toward zero.

    '1.7' gives 1, '-1.7' gives -1, '1e2' gives 100; values beyond 32 bits,
    NaN and non-numbers give null.
    """
    return to_double_lenient(c).try_cast("int")


def double_to_int(c: ColumnLike) -> Column:
    """Double (or integer) to 32-bit integer, truncated toward zero; null out of range."""
    return _c(c).cast("double").try_cast("int")


TIMESTAMP_PATTERNS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss"]


def to_timestamp_lenient(c: ColumnLike) -> Column:
    """Text to timestamp in 'yyyy-MM-dd HH:mm:ss', also with a T; anything else is null.

    Impossible dates such as 31 February give null.
    """
    t = _trimmed(c)
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(p)) for p in TIMESTAMP_PATTERNS])


# Keys and calendar -------------------------------------------------------------


def double_text(c: ColumnLike) -> Column:
    """A double as text: shortest round-trip digits, at least one decimal, scientific
    notation from 1e7 and below 1e-3 ('12.0', '1.0E7')."""
    return _c(c).cast("double").cast("string")


def trip_id(
    vendor_id: ColumnLike = "vendor_id",
    pickup: ColumnLike = "pickup_datetime",
    dropoff: ColumnLike = "dropoff_datetime",
    fare: ColumnLike = "fare_amount",
    miles: ColumnLike = "trip_distance_miles",
) -> Column:
    """Lower-case hex SHA-256 of five trip fields joined by '|', nulls skipped.

    Not unique: distinct trips can share all five fields.
    """
    parts = [
        _c(vendor_id).cast("string"),
        F.date_format(_c(pickup), "yyyy-MM-dd HH:mm:ss"),
        F.date_format(_c(dropoff), "yyyy-MM-dd HH:mm:ss"),
        double_text(fare),
        double_text(miles),
    ]
    return F.sha2(F.concat_ws("|", *parts), 256)


def date_key(ts: ColumnLike) -> Column:
    """Calendar date as the integer yyyyMMdd."""
    d = F.to_date(_c(ts))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def weekday(ts: ColumnLike) -> Column:
    """Day of week, 1 Sunday through 7 Saturday."""
    return F.dayofweek(_c(ts))


def weekday_name(ts: ColumnLike) -> Column:
    """English day name of a time ('Sunday' ... 'Saturday')."""
    return F.date_format(_c(ts), "EEEE")


def is_weekend(ts: ColumnLike) -> Column:
    """Saturday or Sunday."""
    return weekday(ts).isin(1, 7)


def decode_label(code: ColumnLike, names: dict[int, str], default: str) -> Column:
    """Code to label through a literal map; unmapped and null codes get the default."""
    mapping = F.create_map(*[x for k, v in sorted(names.items()) for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, _c(code)), F.lit(default))


# Trip measures -------------------------------------------------------------------


def duration_minutes(pickup: ColumnLike, dropoff: ColumnLike) -> Column:
    """(whole epoch seconds of dropoff minus pickup) / 60; negative when reversed."""
    return (F.unix_timestamp(_c(dropoff)) - F.unix_timestamp(_c(pickup))) / F.lit(60.0)


def fare_per_mile(fare: ColumnLike, miles: ColumnLike) -> Column:
    """fare / miles when miles > 0, else null."""
    return F.when(_c(miles) > 0, _c(fare) / _c(miles))


def tip_percentage(tip: ColumnLike, fare: ColumnLike) -> Column:
    """tip / fare x 100 when fare > 0, else null."""
    return F.when(_c(fare) > 0, _c(tip) / _c(fare) * 100.0)


RUSH_HOURS = [(7, 9), (16, 19)]


def is_rush_hour(hour: ColumnLike) -> Column:
    """Hour in 07-09 or 16-19, any day of the week."""
    h = _c(hour)
    cond = None
    for lo, hi in RUSH_HOURS:
        part = h.between(lo, hi)
        cond = part if cond is None else (cond | part)
    return cond


def manhattan_degrees(lat1, lon1, lat2, lon2) -> Column:
    """|dlat| + |dlon| in degrees (the training definition)."""
    return F.abs(_c(lat2) - _c(lat1)) + F.abs(_c(lon2) - _c(lon1))


def haversine_miles(lat1, lon1, lat2, lon2, radius: float = S.EARTH_RADIUS_MILES) -> Column:
    """Great-circle distance in miles; symmetric in the two ends.

    The asin argument is clamped to [0, 1] so rounding can never give NaN.
    """
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dlat = F.radians(_c(lat2) - _c(lat1))
    dlon = F.radians(_c(lon2) - _c(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).when(a < 0.0, F.lit(0.0)).otherwise(a)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(a))


def manhattan_miles(lat1, lon1, lat2, lon2) -> Column:
    """Serving variant: 69|dlat| + 53|dlon| cos(mean latitude)."""
    mean_lat = F.radians((_c(lat1) + _c(lat2)) / 2)
    return F.lit(69.0) * F.abs(_c(lat2) - _c(lat1)) + F.lit(53.0) * F.abs(
        _c(lon2) - _c(lon1)
    ) * F.cos(mean_lat)


def est_speed(miles: ColumnLike, minutes: ColumnLike) -> Column:
    """Miles per minute when minutes > 0, else 0 (also for a null duration)."""
    return F.when(_c(minutes) > 0, _c(miles) / _c(minutes)).otherwise(F.lit(0.0))


def hour_sin(hour: ColumnLike) -> Column:
    """sin(2 pi hour / 24)."""
    return F.sin(F.lit(2.0 * math.pi) * _c(hour) / 24.0)


def hour_cos(hour: ColumnLike) -> Column:
    """cos(2 pi hour / 24)."""
    return F.cos(F.lit(2.0 * math.pi) * _c(hour) / 24.0)


def route_miles(metres: ColumnLike) -> Column:
    """Metres to miles."""
    return _c(metres) * F.lit(S.MILES_PER_METRE)


def micro_degrees(c: ColumnLike) -> Column:
    """Degrees to integer micro-degrees, rounded half away from zero; null for NaN, infinite and huge values."""
    return F.round(_c(c) * F.lit(1_000_000.0), 0).try_cast("bigint")


def bool_to_int(c: ColumnLike) -> Column:
    """true 1, false 0, null stays null."""
    return _c(c).cast("int")


def row_fingerprint(df, columns: list[str] | None = None) -> Column:
    """SHA-256 of a canonical text of whole rows: equal rows, and only equal rows, share it.

    Values are canonicalised the way Spark compares rows: -0.0 equals 0.0,
    and times keep their microseconds.
    """
    from pyspark.sql import types as T

    parts = []
    for f in df.schema.fields:
        if columns is not None and f.name not in columns:
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(c == 0.0, F.lit(0.0)).otherwise(c)
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_micros(c.cast("timestamp"))
        parts.append(c.alias(f.name))
    return F.sha2(F.to_json(F.struct(*parts)), 256)


def hash_uniform(seed: int, cols: list[ColumnLike], salt: str = "") -> Column:
    """A repeatable value in [0, 1) from a seed and row values.

    Independent of partitioning and row order; equal rows get equal values.
    """
    h = F.xxhash64(F.lit(seed), F.lit(salt), *[_c(c) for c in cols])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))
