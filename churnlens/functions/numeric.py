"""Numeric column functions: composite scores, right-closed bins, flags, ratios."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tenure buckets in years, right-closed: (-1,2], (2,5], (5,10], (10,100].
TENURE_EDGES = [-1, 2, 5, 10, 100]
TENURE_LABELS = ["0-2 yrs", "3-5 yrs", "6-10 yrs", "10+ yrs"]
# Age groups, right-closed: (0,25], (25,35], (35,45], (45,55], (55,100].
AGE_EDGES = [0, 25, 35, 45, 55, 100]
AGE_LABELS = ["<=25", "26-35", "36-45", "46-55", "56+"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def composite_score(cols: Sequence, lo: float, hi: float) -> Column:
    """Mean of the non-null values among ``cols`` rescaled to 0-1 by the scale bounds."""
    total = None
    count = None
    for c in cols:
        v = _col(c).cast("double")
        t = F.coalesce(v, F.lit(0.0))
        n = v.isNotNull().cast("int")
        total = t if total is None else total + t
        count = n if count is None else count + n
    mean = F.try_divide(total, count)
    return (mean - F.lit(float(lo))) / F.lit(float(hi - lo))


def cut(c, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed bins ``(edges[i], edges[i+1]]``; outside every bin gives null."""
    x = _col(c)
    out = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (x > F.lit(lo)) & (x <= F.lit(hi))
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out


def threshold_flag(c, at_most: float) -> Column:
    """1 if the value is at most ``at_most``, else 0; null gives 0."""
    return F.when(_col(c) <= F.lit(at_most), 1).otherwise(0)


def smoothed_ratio(num, den, add: float = 1.0) -> Column:
    """``num / (den + add)``; null if either is null or the divisor is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double") + F.lit(add))
