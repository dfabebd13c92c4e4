"""Bronze to silver: completeness, repeats and conversion of raw trip rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline import schemas as S
from meterline.functions import columns as C


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop every row with a null, or a NaN in a floating column, among `subset` (all columns by default).

    Infinity is not missing. Repeated rows keep their multiplicity.
    """
    return df.na.drop(how="any", subset=subset)


def dedup_rows(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """One row per distinct combination of `subset` (all columns by default); nulls equal nulls.

    Rows are dealt out before repeats are looked for. Most rows are distinct, so looking
    in each input split first would only fill memory with whole rows and spill them.
    """
    keys = subset or df.columns
    return df.repartition(*keys).dropDuplicates(keys)


def resolve(df: DataFrame, name: str) -> str:
    """The column of `df` matching `name` regardless of case."""
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    raise ValueError(f"Missing column {name} in {df.columns}")


def trip_columns(df: DataFrame) -> list[str]:
    """The 19 bronze trip columns of `df`, as spelled there."""
    return [resolve(df, c) for c in S.BRONZE_TRIP_COLUMNS]


def _convert(df: DataFrame, name: str, kind: str):
    col = F.col(name)
    dtype = df.schema[name].dataType
    if kind == "keep":
        return col
    if isinstance(dtype, T.StringType):
        return {
            "int": C.to_int_lenient,
            "double": C.to_double_lenient,
            "timestamp": C.to_timestamp_lenient,
        }[kind](col)
    if kind == "int":
        return C.double_to_int(col)
    if kind == "double":
        return col.cast("double")
    return col.cast("timestamp")


def standardize_trips(df: DataFrame, keep_before: list[str] = (), keep_after: list[str] = ()) -> DataFrame:
    """Rename and convert the 19 trip columns to the silver schema, row for row.

    Text converts leniently (white space ignored, non-numbers null, integers
    truncated toward zero and null beyond 32 bits, times with a space or a T);
    typed columns are cast. Names match regardless of case. `keep_before` and
    `keep_after` columns are copied unchanged around the silver columns.
    """
    converted = [
        _convert(df, resolve(df, bronze), kind).alias(silver) for bronze, silver, kind in S.SILVER_SPEC
    ]
    return df.select(
        *[F.col(c) for c in keep_before], *converted, *[F.col(c) for c in keep_after]
    )


def broken_trips(df: DataFrame) -> DataFrame:
    """Rows that cleaning would drop or silently blank, unchanged, with `errors`: one code per broken trip column.

    '<column>_missing' for a null (or NaN in a floating column), '<column>_unreadable'
    for text that converts to null. Repeated rows stay repeated; odd but readable
    values are no errors.
    """
    spec = {resolve(df, bronze): (bronze, kind) for bronze, _, kind in S.SILVER_SPEC}
    codes = []
    for name in (c for c in df.columns if c in spec):
        bronze, kind = spec[name]
        missing = F.col(name).isNull()
        if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
            missing |= F.isnan(name)
        unreadable = F.when(_convert(df, name, kind).isNull(), F.lit(f"{bronze}_unreadable"))
        codes.append(F.when(missing, F.lit(f"{bronze}_missing")).otherwise(unreadable))
    return df.withColumn("errors", F.array_compact(F.array(*codes))).where(F.size("errors") > 0)


def clean_trips(df: DataFrame, metadata: list[str] = (S.SOURCE_FILE, S.LANDED_AT)) -> DataFrame:
    """Bronze rows to silver: drop incomplete rows, drop repeats, convert.

    File metadata columns are not row content: they take no part in the checks
    and are not kept. Any other extra column (such as a surcharge added by newer
    exports) takes part in both checks and passes through after the silver columns.
    """
    content = [c for c in df.columns if c not in metadata]
    trips = set(trip_columns(df))
    extras = [c for c in content if c not in trips]
    rows = df.select(*content)
    rows = drop_incomplete(rows, content)
    rows = dedup_rows(rows, content)
    return standardize_trips(rows, keep_after=extras)


def latest_deliveries(df: DataFrame) -> DataFrame:
    """Keep each bronze file's latest delivery only: a redelivery replaces the earlier one.

    The per-file latest landing time is a partially aggregated summary (one
    row per file). It is broadcast when its row count is within the broadcast
    bound, so a file holding a large share of the rows is never gathered in
    one task; beyond the bound the join shuffles and adaptive skew handling
    splits a large file.
    """
    from meterline.operators.joins import small_side

    latest = df.groupBy(S.SOURCE_FILE).agg(F.max(S.LANDED_AT).alias(S.LANDED_AT))
    return df.join(small_side(latest), [S.SOURCE_FILE, S.LANDED_AT], "left_semi")


def clean_per_file(df: DataFrame, replace_redeliveries: bool = True) -> DataFrame:
    """Clean each bronze file on its own: repeats are removed within a file only.

    Output: source_file, the 19 silver columns, then any extra columns of newer
    exports (which take part in both checks, as in a batch). With
    `replace_redeliveries`, only the latest delivery of each file counts.
    """
    return _clean_within(latest_deliveries(df) if replace_redeliveries else df, [S.SOURCE_FILE])


def clean_per_delivery(df: DataFrame) -> DataFrame:
    """Clean every delivery (a source_file with its landed_at) on its own, all in one pass: repeats are removed within a delivery only.

    Output: source_file, landed_at, the 19 silver columns, then any extra columns.
    """
    return _clean_within(df, [S.SOURCE_FILE, S.LANDED_AT])


def _clean_within(df: DataFrame, group: list[str]) -> DataFrame:
    content = [c for c in df.columns if c not in (S.SOURCE_FILE, S.LANDED_AT)]
    trips = set(trip_columns(df))
    extras = [c for c in content if c not in trips]
    rows = df.select(*group, *content)
    rows = drop_incomplete(rows, content)
    rows = dedup_rows(rows, [*group, *content])
    return standardize_trips(rows, keep_before=group, keep_after=extras)


def dedup_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One arbitrary row per business key (use when rows sharing a key are copies)."""
    return df.dropDuplicates(keys)
