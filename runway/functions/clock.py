"""Lenient clock times.

A time of day is text such as ``08:15:00``. It is read leniently: optional leading
white space, then three colon-separated integers ``h``, ``m``, ``s``, each
optionally negative and optionally preceded by white space after its colon; any
trailing text is ignored. The value is ``3600*h + 60*m + s`` seconds with no range
check, so ``24:00:00`` is 86400, ``25:61:00`` is 93660 and ``7:5:0`` is 25500.

A present time that does not fit makes the job fail rather than count as punctual.
The guard only fires on rows that reach the expression, so filters that select the
rows in scope must be applied first, as every job here does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lenient h:m:s prefix of a clock time.
CLOCK_PATTERN = r"^\s*(-?\d+):\s*(-?\d+):\s*(-?\d+)"

TIME_COLUMNS = ("sched_dep", "sched_arr", "actual_dep", "actual_arr")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(c: Column | str) -> Column:
    """True when the text is neither null nor ``''``."""
    col = _col(c)
    return col.isNotNull() & (col != "")


def all_present(*cols: Column | str) -> Column:
    cond = is_present(cols[0])
    for c in cols[1:]:
        cond = cond & is_present(c)
    return cond


def fits_clock(c: Column | str) -> Column:
    """True when the text starts with a lenient ``h:m:s`` that the delay jobs can read.

    Its numbers and its milliseconds must fit a 64-bit integer. The common ``dd:dd:dd``
    layout is recognised first without a regular expression; Spark evaluates the pattern
    only when that test is false.
    """
    col = _col(c)
    return is_canonical(col) | _bounded_seconds(col).isNotNull()


def _bounded_seconds(col: Column) -> Column:
    """Seconds by the lenient pattern; null when the text or a number doesn't fit."""
    h, m, s = (F.regexp_extract(col, CLOCK_PATTERN, i).try_cast("bigint") for i in (1, 2, 3))
    total = F.try_add(F.try_add(F.try_multiply(h, F.lit(3600)), F.try_multiply(m, F.lit(60))), s)
    return F.call_function("div", F.try_multiply(total, F.lit(1000)), F.lit(1000))


def readable_seconds(c: Column | str) -> Column:
    """Seconds after midnight, or null for whatever is missing or can't be read; never fails."""
    col = _col(c)
    h, m, s = (F.substring(col, start, 2).cast("bigint") for start in (1, 4, 7))
    return F.when(is_canonical(col), h * 3600 + m * 60 + s).otherwise(_bounded_seconds(col))


def pattern_seconds(c: Column | str) -> Column:
    """Seconds after midnight by the lenient pattern, or null when it does not fit."""
    col = _col(c)
    h, m, s = (
        F.regexp_extract(col, CLOCK_PATTERN, i).try_cast("bigint") for i in (1, 2, 3)
    )
    return h * 3600 + m * 60 + s


def is_canonical(c: Column | str) -> Column:
    """True for text starting with ``dd:dd:dd`` not followed by another digit.

    That is the common layout, and for it the lenient pattern reads exactly the
    three two-digit fields, so they can be cut out without a regular expression.
    """
    shape = F.translate(F.substring(_col(c), 1, 9), "0123456789", "0000000000")
    return (F.substring(shape, 1, 8) == "00:00:00") & (F.substring(shape, 9, 1) != "0")


def lenient_seconds(c: Column | str) -> Column:
    """Seconds after midnight, or null when the text does not fit."""
    col = _col(c)
    h, m, s = (F.substring(col, start, 2).cast("bigint") for start in (1, 4, 7))
    return F.when(is_canonical(col), h * 3600 + m * 60 + s).otherwise(pattern_seconds(col))


DAY_S = 24 * 60 * 60


def shortest_way(seconds: Column) -> Column:
    """A difference of two clock times, moved by whole days to above -12 up to 12 hours."""
    return F.lit(DAY_S // 2) - F.pmod(F.lit(DAY_S // 2) - seconds, F.lit(DAY_S))


def _unreadable(col: Column, name: str) -> Column:
    return F.raise_error(F.concat(F.lit(f"unreadable clock time in {name}: '"), col, F.lit("'")))


def present_clock_seconds(c: Column | str, label: str | None = None) -> Column:
    """Seconds after midnight of a time known to be present; unreadable text fails.

    For rows already filtered to present times (as the delay jobs do): skipping the
    presence test keeps the generated code small, which matters when four times are
    parsed per row.
    """
    col = _col(c)
    name = label or (c if isinstance(c, str) else "time")
    return F.coalesce(lenient_seconds(col), _unreadable(col, name))


def clock_seconds(c: Column | str, label: str | None = None) -> Column:
    """Seconds after midnight of a present time; an unreadable one fails the job.

    Missing times (null or ``''``) give null.
    """
    col = _col(c)
    name = label or (c if isinstance(c, str) else "time")
    return F.when(is_present(col), F.coalesce(lenient_seconds(col), _unreadable(col, name)))
