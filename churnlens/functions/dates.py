"""Date column functions: ordered multi-format parsing, ages and weekdays.

Parsing is pattern based rather than locale based: each supported format is a
regular expression with named parts.  A two-digit year is expanded with a
fixed pivot (69-99 are 19xx, 00-68 are 20xx), and a part combination that is
not a calendar date gives null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, January first, for the d-MMM-yyyy format.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec"]

# Supported formats: regex and the role of each captured group.
FORMATS = {
    "M/d/yyyy": (r"^(\d{1,2})/(\d{1,2})/(\d{4})$", ("m", "d", "y4")),
    "d-MMM-yyyy": (r"^(\d{1,2})-([A-Za-z]{3})-(\d{4})$", ("d", "mon", "y4")),
    "yyyy-MM-dd": (r"^(\d{4})-(\d{1,2})-(\d{1,2})$", ("y4", "m", "d")),
    "M/d/yy": (r"^(\d{1,2})/(\d{1,2})/(\d{2})$", ("m", "d", "y2")),
    "d/M/yy": (r"^(\d{1,2})/(\d{1,2})/(\d{2})$", ("d", "m", "y2")),
}

# Month-first order used for hire dates; failures become null.
HIRE_DATE_FORMATS = ("M/d/yyyy", "d-MMM-yyyy", "yyyy-MM-dd", "M/d/yy", "d/M/yy")

DEFAULT_PIVOT = 69


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _month_from_abbreviation(text: Column) -> Column:
    return F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.lower(text))


def parse_date(c, fmt: str, pivot: int = DEFAULT_PIVOT) -> Column:
    """Parse one format; no match or an impossible date gives null."""
    regex, roles = FORMATS[fmt]
    s = _col(c)
    parts = {}
    for i, role in enumerate(roles, start=1):
        parts[role] = F.regexp_extract(s, regex, i)
    if "mon" in parts:
        month = _month_from_abbreviation(parts["mon"]).cast("int")
    else:
        month = parts["m"].cast("int")
    day = parts["d"].cast("int")
    if "y4" in parts:
        year = parts["y4"].cast("int")
    else:
        yy = parts["y2"].cast("int")
        year = F.when(yy >= pivot, yy + 1900).otherwise(yy + 2000)
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when(s.rlike(regex), text.try_cast("date"))


def parse_mixed_dates(c, formats: Sequence[str] = HIRE_DATE_FORMATS,
                      pivot: int = DEFAULT_PIVOT) -> Column:
    """Trim, then keep the first format in ``formats`` that gives a valid date."""
    s = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.coalesce(*[parse_date(s, f, pivot) for f in formats])


def years_between(c, as_of: str) -> Column:
    """Whole years from a date to ``as_of``: days / 365.25, rounded half to even."""
    days = F.datediff(F.lit(as_of).cast("date"), _col(c))
    return F.bround(days / F.lit(365.25)).cast("int")


def weekday_name(c) -> Column:
    """Full English day name; null for a null date."""
    return F.date_format(_col(c), "EEEE")


def weekend_flag(c) -> Column:
    """1 for Saturday or Sunday, 0 otherwise, null for a null date."""
    return F.when(_col(c).isNotNull(), (F.weekday(_col(c)) >= 5).cast("int"))


def date_from_duration(years, as_of: str, jitter_days: Column | None = None) -> Column:
    """``as_of`` minus round-half-even(years * 365.25) days, plus optional jitter days."""
    back = F.bround(_col(years) * F.lit(365.25)).cast("int")
    d = F.date_sub(F.lit(as_of).cast("date"), back)
    if jitter_days is not None:
        d = F.date_add(d, jitter_days.cast("int"))
    return F.when(_col(years).isNotNull(), d)
