"""Calendar days in the two layouts of the on-time data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DD or MM/DD/YYYY, whole text.
DAY_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4})\z"
US_DAY_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def real_day(c: str) -> Column:
    """The date of a text ``YYYY-MM-DD`` or ``MM/DD/YYYY``; null if it isn't one or no such day exists."""
    col = F.col(c)
    year_first = F.when(F.substring(col, 3, 1) == "/", _year_first(col)).otherwise(col)
    return F.when(col.rlike(DAY_PATTERN), year_first.try_cast("date"))


def us_day(c: str) -> Column:
    """As :func:`real_day`, for ``MM/DD/YYYY`` alone."""
    col = F.col(c)
    return F.when(col.rlike(US_DAY_PATTERN), _year_first(col).try_cast("date"))


def _year_first(col: Column) -> Column:
    return F.concat_ws("-", F.substring(col, 7, 4), F.substring(col, 1, 2), F.substring(col, 4, 2))


def real_day_sql(col: str) -> str:
    """DuckDB expression: the same day."""
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({col} AS DATE) "
        f"ELSE {us_day_sql(col)} END"
    )


def us_day_sql(col: str) -> str:
    """DuckDB expression: the day of ``MM/DD/YYYY``."""
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"THEN TRY_CAST({col}[7:10] || '-' || {col}[1:2] || '-' || {col}[4:5] AS DATE) END"
    )
