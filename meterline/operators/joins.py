"""Join helpers: broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that a join may broadcast.
BROADCAST_MAX_ROWS = 200_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """`df` hinted for broadcast when it holds at most `max_rows` rows.

    Counting is one cheap job for the small tables this is meant for
    (dimensions, per-file summaries); it reads at most max_rows + 1 rows of the
    result. Larger tables are returned unhinted, so the planner falls back to a
    shuffled join (with adaptive skew splitting).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
