"""Text expressions for keys and report lines.

Doubles are written as Spark casts them to text, which is Java's
``Double.toString``: the shortest decimal that reads back as the same double, with
at least one digit after the point, in E notation below 10^-3 or from 10^7
(``20.0``, ``18.333333333333332``, ``5.0E-4``, ``1.2345678E7``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def or_empty(c: Column | str) -> Column:
    """Read null text as ``''``."""
    return F.coalesce(_col(c), F.lit(""))


def double_text(c: Column | str) -> Column:
    """A double as report text (Java ``Double.toString`` layout)."""
    return _col(c).cast("double").cast("string")


def tsv_line(key: Column | str, value: Column) -> Column:
    """``key<TAB>value``; a null key reads as ``''``."""
    return F.concat(or_empty(key), F.lit("\t"), value)


def mean_line(name: Column | str, mean: Column | str) -> Column:
    """``name<TAB>mean`` for a mean in minutes."""
    return tsv_line(name, double_text(mean))


def count_line(key: Column | str, count: Column | str) -> Column:
    """``key<TAB>count`` with the count as a plain decimal integer."""
    return tsv_line(key, _col(count).cast("bigint").cast("string"))


def model_entry(entry: Column) -> Column:
    """``manufacturer model`` of a ranked-model struct."""
    return F.concat(or_empty(entry["manufacturer"]), F.lit(" "), or_empty(entry["model"]))


def model_entry_with_count(entry: Column) -> Column:
    """``manufacturer model (flights)`` of a ranked-model struct."""
    return F.concat(
        model_entry(entry), F.lit(" ("), entry["flights"].cast("string"), F.lit(")")
    )


def bracketed_list(entries: Column, with_counts: bool = False) -> Column:
    """``[e1, e2, ...]`` of an array of ranked-model structs."""
    render = model_entry_with_count if with_counts else model_entry
    return F.concat(F.lit("["), F.array_join(F.transform(entries, render), ", "), F.lit("]"))


def model_list_line(name: Column | str, entries: Column, with_counts: bool = False) -> Column:
    """``name<TAB>[manufacturer model, ...]``; nothing is trimmed."""
    return F.concat(or_empty(name), F.lit("\t"), bracketed_list(entries, with_counts))
