"""Scalar column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names in calendar order; January is 1.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# Plain decimal numbers. A cast alone would also take "Infinity", "12d" and "0x1p3".
DECIMAL_NUMBER = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Timestamp layouts found in the sensor exports: year first with dashes, day first with points.
YEAR_FIRST = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DAY_FIRST = r"^([0-9]{2})[.]([0-9]{2})[.]([0-9]{4}) "

# The panel calendar starts in November 2015 (period 0).
ORIGIN_YEAR, ORIGIN_MONTH = 2015, 11


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str) -> Column:
    """Text holding a decimal number, blanks around it aside, to double; anything else is null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("double"))


def parse_decimal_text(c: Column | str) -> Column:
    """Text holding a number with a decimal comma or point to double; anything else is null."""
    return parse_number(F.translate(_col(c), ",", "."))


def month_number(c: Column | str) -> Column:
    """English month name to 1..12, case-sensitive; any other text gives null."""
    pairs = []
    for i, name in enumerate(MONTH_NAMES, start=1):
        pairs += [F.lit(name), F.lit(i)]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def month_index(year: Column | str, month: Column | str,
                origin: tuple[int, int] = (ORIGIN_YEAR, ORIGIN_MONTH)) -> Column:
    """Months elapsed since ``origin``; November 2015 is 0 by default."""
    return ((_col(year) - origin[0]) * 12 + _col(month) - origin[1]).cast("int")


def parse_timestamp(c: Column | str) -> Column:
    """Wall-clock text in either export layout to ``timestamp_ntz``; anything else is null.

    No time zone takes part, so hours that the session's zone skips or repeats stay as written.
    """
    text = F.regexp_replace(_col(c), DAY_FIRST, "$3-$2-$1 ")
    return F.when(text.rlike(YEAR_FIRST), text.try_cast("timestamp_ntz"))


def calendar_hour(ts: Column | str) -> Column:
    """Hour of day, 0..23."""
    return F.hour(_col(ts)).cast("int")


def calendar_weekday(ts: Column | str) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(_col(ts)).cast("int")


def wall_seconds(ts: Column | str) -> Column:
    """Seconds since 1970 on the clock of a zone-less time or date, whatever the session's time zone."""
    ts = _col(ts).cast("timestamp_ntz")
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def clip(c: Column | str, lo: float | None, hi: float | None) -> Column:
    """Clamp to [lo, hi]; null stays null (``least``/``greatest`` would turn null into a bound)."""
    c = _col(c)
    out = c
    if lo is not None:
        out = F.when(c < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(c > F.lit(hi), F.lit(hi)).otherwise(out)
    return F.when(c.isNull(), F.lit(None)).otherwise(out).cast("double")


def even_edges(lo: float, hi: float, n_edges: int) -> list[float]:
    """``n_edges`` evenly spaced values from ``lo`` to ``hi``; edge i is lo + i*step, the last is hi."""
    if n_edges == 1:
        return [float(lo)]
    step = (hi - lo) / (n_edges - 1)
    edges = [lo + i * step for i in range(n_edges)]
    edges[-1] = float(hi)
    return [float(e) for e in edges]


def bucketize(c: Column | str, edges: Sequence[float]) -> Column:
    """Number of edges ``<=`` the value: 0 below the first edge, ``len(edges)`` from the last up.

    The edges are literals compared one by one, so a value equal to an edge always lands in the
    bin that starts there. Null stays null.
    """
    c = _col(c)
    count = sum((c >= F.lit(float(e))).cast("int") for e in edges)
    return F.when(c.isNull(), F.lit(None)).otherwise(count).cast("int")


def hash_rank_key(seed: Column | str | int, *parts: Column | str | int) -> Column:
    """Reproducible pseudo-random order key: the first 15 hex digits of md5('seed:part:...').

    15 hex digits fit a signed 64-bit integer, so the key sorts as a plain bigint.
    """
    items = [F.lit(str(seed)) if isinstance(seed, int) else _col(seed)]
    for p in parts:
        items.append(F.lit(str(p)) if isinstance(p, int) else _col(p).cast("string"))
    text = F.concat_ws(":", *items)
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def share_of(n: Column | str, share: float) -> Column:
    """floor(share * n + 0.5) computed in exact decimal arithmetic.

    In binary floating point 0.7 * 85 is 59.4999..., which would round a half-way quota down.
    """
    from decimal import Decimal
    n = _col(n).cast("decimal(38,0)")
    return F.floor(n * F.lit(Decimal(str(share))) + F.lit(Decimal("0.5"))).cast("long")
