"""Positional scans of comma-separated lines.

The on-time files are read by field position, never by header name. A line is
split at every comma; quotes, blanks and a trailing carriage return are ordinary
text and nothing is trimmed, so a quoted field holding a comma shifts the later
positions. A line is usable only when it reaches the last position a job reads;
shorter lines, including empty ones, are dropped without error. Extra fields are
ignored.

All of this is one ``split`` and a size test per line, evaluated inside Spark's
generated code; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field positions (0-based) of the three on-time files, by column name.
FLIGHT_POSITIONS = {
    "flight_id": 0,
    "carrier_code": 1,
    "flight_date": 3,
    "origin": 4,
    "tail_number": 6,
    "sched_dep": 7,
    "sched_arr": 8,
    "actual_dep": 9,
    "actual_arr": 10,
}
AIRLINE_POSITIONS = {"carrier_code": 0, "airline_name": 1, "country": 2}
AIRCRAFT_POSITIONS = {"tail_number": 0, "manufacturer": 2, "model": 4}

# Column masks of the individual jobs: the flight fields each one reads.
AIRPORT_FIELDS = ("flight_date", "origin", "actual_dep")
DELAY_FIELDS = ("carrier_code", "flight_date", "sched_dep", "sched_arr", "actual_dep", "actual_arr")
TAIL_FIELDS = ("carrier_code", "tail_number")
SCAN_FIELDS = tuple(FLIGHT_POSITIONS)


def fields_of(line: Column | str) -> Column:
    """All comma-separated fields of a line, trailing empty fields included."""
    return F.split(F.col(line) if isinstance(line, str) else line, ",", -1)


def field_count(line: Column | str) -> Column:
    """Number of comma-separated fields; an empty line has one."""
    return F.size(fields_of(line))


def mask_positions(mask: str, names: Sequence[str]) -> dict[str, int]:
    """Positions selected by a column mask such as ``'000110000100'``, named in order.

    A ``'1'`` at index i reads field i; ``names`` label the selected fields from left
    to right.
    """
    if set(mask) - {"0", "1"}:
        raise ValueError(f"a mask holds only 0 and 1: {mask!r}")
    selected = [i for i, flag in enumerate(mask) if flag == "1"]
    if len(selected) != len(names):
        raise ValueError(f"mask {mask!r} selects {len(selected)} fields but {len(names)} names were given")
    return dict(zip(names, selected))


def positions_for(names: Sequence[str], layout: Mapping[str, int]) -> dict[str, int]:
    """Select the positions of ``names`` from a file layout."""
    return {name: layout[name] for name in names}


def required_fields(positions: Mapping[str, int]) -> int:
    """Fields a line needs to reach the last position read."""
    return max(positions.values()) + 1


def scan_masked(
    lines: DataFrame,
    positions: Mapping[str, int],
    keep: Sequence[str] = (),
    line_col: str = "line",
) -> DataFrame:
    """Parse lines into the masked positions as text, dropping short lines.

    ``keep`` names columns of ``lines`` carried through unchanged (for example the
    file name and line number). Output columns follow ``positions`` in order.
    """
    parts = "_fields"
    needed = required_fields(positions)
    split = lines.select(*keep, fields_of(line_col).alias(parts))
    return split.where(F.size(parts) >= needed).select(
        *keep, *[F.get(F.col(parts), pos).alias(name) for name, pos in positions.items()]
    )


def short_lines(
    lines: DataFrame,
    positions: Mapping[str, int],
    keep: Sequence[str] = (),
    line_col: str = "line",
) -> DataFrame:
    """The lines ``scan_masked`` drops, with their field count as ``fields``."""
    needed = required_fields(positions)
    counted = lines.select(*keep, field_count(line_col).cast("int").alias("fields"))
    return counted.where(F.col("fields") < needed)


def data_lines(lines: DataFrame) -> DataFrame:
    """Drop the header: line 1 of every file in a lines table."""
    return lines.where(F.col("line_no") != 1)


def file_lines(lines: DataFrame, file_name: str) -> DataFrame:
    """Lines of one file of a lines table."""
    return lines.where(F.col("file_name") == file_name)
