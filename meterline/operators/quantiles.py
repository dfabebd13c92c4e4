"""Quantiles and interquartile trimming.

Exact order statistics are found without sorting the table and without
gathering a column in one task: each round takes a sketch-based estimate
around the wanted rank, counts the rows below and inside a window that must
hold the answer, and narrows to that window. Once a window holds at most
`collect_limit` rows, its distinct values with their counts (a bounded
aggregate) settle the rank exactly. Each round shrinks the window by about
accuracy / 4, so a trillion rows take three or four rounds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000
COLLECT_LIMIT = 20_000
APPROX_ACCURACY = 100  # relative rank error 1/100


def _window_filter(v, lo, hi, lo_open=False, hi_open=False):
    cond = v.isNotNull()
    if lo is not None:
        cond = cond & ((v > F.lit(lo)) if lo_open else (v >= F.lit(lo)))
    if hi is not None:
        cond = cond & ((v < F.lit(hi)) if hi_open else (v <= F.lit(hi)))
    return cond


class _Window:
    """Value range between lo and hi (None: unbounded; ends may be excluded) known to
    hold a rank, with the counts below and inside it."""

    def __init__(self, total: int):
        self.lo = None
        self.hi = None
        self.lo_open = False
        self.hi_open = False
        self.below = 0
        self.inside = total
        self.value = None

    def filter(self, v):
        return _window_filter(v, self.lo, self.hi, self.lo_open, self.hi_open)

    def contains(self, x) -> bool:
        if self.lo is not None and (x < self.lo or (self.lo_open and x == self.lo)):
            return False
        if self.hi is not None and (x > self.hi or (self.hi_open and x == self.hi)):
            return False
        return True


def order_statistics(
    df: DataFrame,
    column: str,
    ranks: list[int],
    accuracy: int = DEFAULT_ACCURACY,
    collect_limit: int = COLLECT_LIMIT,
    total: int | None = None,
) -> dict[int, float]:
    """Exact values at 1-based ascending `ranks` among the non-null values of `column`.

    All ranks narrow together: each round is one sketch job and one counting
    job, whatever the number of ranks. A window stops narrowing once it holds
    at most `collect_limit` rows, or when it cannot shrink (a heavily repeated
    value); windows are then settled from their distinct values and counts,
    which stay few even when one value fills most of a window. `df` should be
    persisted or checkpointed by the caller: it is scanned a few times.
    """
    v = F.col("v")
    values = df.select(F.col(column).alias("v")).where(v.isNotNull())
    if total is None:
        total = values.count()
    wanted = sorted({r for r in ranks if 1 <= r <= total})
    if not wanted:
        return {}
    windows = {r: _Window(total) for r in wanted}
    margin = 2.0 / accuracy
    while True:
        active = [r for r in wanted if windows[r].value is None and windows[r].inside > collect_limit]
        if not active:
            break
        plans = {}
        sketches = []
        for i, r in enumerate(active):
            w = windows[r]
            q = (r - w.below) / w.inside
            fr = [max(0.0, q - margin), min(1.0, q + margin)]
            plans[r] = fr
            sketches.append(F.percentile_approx(F.when(w.filter(v), v), fr, accuracy).alias(f"q{i}"))
        est = values.agg(*sketches).first()
        counts = []
        proposals = {}
        for i, r in enumerate(active):
            w = windows[r]
            fr, got = plans[r], est[f"q{i}"]
            new_lo = got[0] if fr[0] > 0.0 else w.lo
            new_hi = got[1] if fr[1] < 1.0 else w.hi
            proposals[r] = (new_lo, new_hi)
            below = F.count_if(w.filter(v) & (v < F.lit(new_lo))) if new_lo is not None else F.lit(0)
            counts += [
                below.alias(f"b{i}"),
                F.count_if(w.filter(v) & _window_filter(v, new_lo, new_hi)).alias(f"n{i}"),
                F.count_if(w.filter(v) & (v == F.lit(w.lo))).alias(f"e{i}") if w.lo is not None else F.lit(0).alias(f"e{i}"),
                F.count_if(w.filter(v) & (v == F.lit(w.hi))).alias(f"f{i}") if w.hi is not None else F.lit(0).alias(f"f{i}"),
            ]
        got = values.agg(*counts).first()
        for i, r in enumerate(active):
            w = windows[r]
            nb, ni = w.below + got[f"b{i}"], got[f"n{i}"]
            if nb < r <= nb + ni and ni < w.inside:
                w.lo, w.hi = proposals[r]
                w.lo_open = w.hi_open = False
                w.below, w.inside = nb, ni
                continue
            # No progress: the window's ends are heavily repeated values (or the
            # sketch missed its bound). Answer from an end block, or step inside them.
            at_lo, at_hi = got[f"e{i}"], got[f"f{i}"]
            if at_lo and r <= w.below + at_lo:
                w.value = w.lo
            elif at_hi and r > w.below + w.inside - at_hi:
                w.value = w.hi
            else:
                w.below += at_lo
                w.inside -= at_lo + at_hi
                w.lo_open = w.lo_open or at_lo > 0
                w.hi_open = w.hi_open or at_hi > 0
                if not at_lo and not at_hi:
                    margin *= 2  # the sketch missed: widen before the next round
    return _settle(values, windows)


def _settle(values: DataFrame, windows: dict[int, _Window]) -> dict[int, float]:
    """Read each open window's distinct values with their counts (one small job) and pick the ranks."""
    v = F.col("v")
    out = {r: w.value for r, w in windows.items() if w.value is not None}
    pending = {r: w for r, w in windows.items() if w.value is None}
    if not pending:
        return out
    cond = None
    for w in pending.values():
        c = w.filter(v)
        cond = c if cond is None else (cond | c)
    pairs = [(row["v"], row["count"]) for row in values.where(cond).groupBy("v").count().collect()]
    pairs.sort(key=lambda p: p[0])
    for r, w in pending.items():
        seen = w.below
        for value, count in pairs:
            if not w.contains(value):
                continue
            seen += count
            if r <= seen:
                out[r] = value
                break
    return out


def discrete_rank(p: float, n: int) -> int:
    """Rank (1-based) of the smallest value with at least a share p of rows at or below it."""
    return max(1, math.ceil(p * n - 1e-9))


def exact_quartiles(df: DataFrame, column: str, total: int | None = None) -> tuple[float, float] | None:
    """Exact quartiles without interpolation (q1 at rank ceil(n/4), q3 at ceil(3n/4))."""
    values = df.where(F.col(column).isNotNull())
    n = values.count() if total is None else total
    if n == 0:
        return None
    r1, r3 = discrete_rank(0.25, n), discrete_rank(0.75, n)
    got = order_statistics(values, column, [r1, r3], total=n)
    return got[r1], got[r3]


def interpolated_quantiles(df: DataFrame, column: str, probabilities: list[float]) -> list[float] | None:
    """Quantiles by linear interpolation at position (n - 1)p of the sorted values."""
    values = df.where(F.col(column).isNotNull())
    n = values.count()
    if n == 0:
        return None
    needed = []
    for p in probabilities:
        pos = (n - 1) * p
        needed += [math.floor(pos) + 1, math.ceil(pos) + 1]
    got = order_statistics(values, column, needed, total=n)
    out = []
    for p in probabilities:
        pos = (n - 1) * p
        lo_v, hi_v = got[math.floor(pos) + 1], got[math.ceil(pos) + 1]
        frac = pos - math.floor(pos)
        out.append(lo_v + (hi_v - lo_v) * frac if frac else lo_v)
    return out


def approx_quartiles(df: DataFrame, column: str, accuracy: int = APPROX_ACCURACY) -> tuple[float, float] | None:
    """Sketch quartiles: actual values whose rank is within n/accuracy of the target."""
    q = df.agg(F.percentile_approx(column, [0.25, 0.75], accuracy).alias("q")).first()["q"]
    if q is None or len(q) == 0:
        return None
    return q[0], q[1]


def iqr_fences(q1: float, q3: float, k: float = 1.5) -> tuple[float, float]:
    """The fences q1 - k IQR and q3 + k IQR."""
    iqr = q3 - q1
    return q1 - k * iqr, q3 + k * iqr


def trim_iqr(
    df: DataFrame,
    columns: list[str],
    k: float = 1.5,
    exact: bool = False,
    with_counts: bool = False,
    stored: bool = False,
) -> tuple[DataFrame, list[dict]]:
    """Keep rows inside [q1 - k IQR, q3 + k IQR], column after column.

    Each column's quartiles use the rows surviving the columns before it. The
    input is read once per column, so it is checkpointed first unless `stored`
    says it already is a stored table; each step only adds a filter with
    literal fences. Returns the trimmed rows and, per step,
    the quartiles and fences (with the rows entering the step when exact or
    `with_counts`). Empty input stays empty; a constant column keeps every row.
    """
    current = df if stored else df.checkpoint(eager=True)
    fences = []
    for column in columns:
        rows_in = current.count() if (exact or with_counts) else None
        if exact:
            quartiles = exact_quartiles(current, column, total=rows_in)
        else:
            quartiles = approx_quartiles(current, column)
        step = {"column_name": column, "rows_in": rows_in, "q1": None, "q3": None, "lower": None, "upper": None}
        if quartiles is not None:
            lower, upper = iqr_fences(*quartiles, k=k)
            step.update(q1=quartiles[0], q3=quartiles[1], lower=lower, upper=upper)
            current = current.filter(F.col(column).between(lower, upper))
        fences.append(step)
    return current, fences
