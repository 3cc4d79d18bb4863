"""Row-level jobs over the flights table: filters, clock times, validation.

These return flights rows (or one row per flights row and column) unchanged or with
parsed times. Filters push into the Parquet scan; nothing here shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.functions.clock import TIME_COLUMNS, fits_clock, is_present, present_clock_seconds
from runway.operators.filters import (
    filter_complete_times,
    filter_country,
    filter_departed,
    filter_year,
)
from runway.sources import tables

US = "United States"


def clock_seconds_of_flights(flights: DataFrame) -> DataFrame:
    """``flight_id`` and the seconds of the four times of every flight with complete times."""
    complete = filter_complete_times(flights)
    return complete.select(
        "flight_id", *[present_clock_seconds(c).alias(f"{c}_s") for c in TIME_COLUMNS]
    )


def invalid_time_rows(flights: DataFrame) -> DataFrame:
    """``flight_id, column, value`` for each present time that is not a clock time.

    Checks every flights row and each of the four time columns, and reports the
    values that would fail the delay jobs instead of failing. Rows are tested in
    place first; only rows holding a bad value are expanded to one row per column.
    """
    def bad(c: str):
        return is_present(c) & ~fits_clock(c)

    any_bad = bad(TIME_COLUMNS[0])
    for c in TIME_COLUMNS[1:]:
        any_bad = any_bad | bad(c)
    cells = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))
                for c in TIME_COLUMNS
            ]
        )
    )
    suspects = flights.where(any_bad)
    exploded = suspects.select("flight_id", cells.alias("cell")).select(
        "flight_id", "cell.column", "cell.value"
    )
    return exploded.where(bad("value"))


def duplicate_flight_rows(flights: DataFrame) -> DataFrame:
    """``flight_id, copies``: flight records delivered more than once.

    Rows sharing a flight id are re-delivered copies; every other job counts each
    copy, so this shows how much repeated data they include. Counted with a
    map-side partial aggregate, so an id with very many copies is combined early.
    """
    counts = flights.groupBy("flight_id").agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") > 1)


def unmatched_carrier_codes(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """``carrier_code, flights``: flights rows whose code has no airline row at all.

    The delay and aircraft jobs join flights to airlines, so these rows drop out of
    them; this sizes that loss per code. Codes compare as exact text and a null code
    never matches. Rows are counted per code with a map-side partial aggregate
    before the anti join, so only one row per code and task is shuffled.
    """
    counts = flights.groupBy("carrier_code").agg(F.count(F.lit(1)).alias("flights"))
    return counts.join(airlines.select("carrier_code"), "carrier_code", "left_anti").select(
        "carrier_code", F.col("flights").cast("bigint")
    )


def unmatched_tails(flights: DataFrame, aircrafts: DataFrame) -> DataFrame:
    """``tail_number, flights``: flights rows whose tail has no aircraft row.

    These rows drop out of the aircraft jobs. Tails compare as exact text and a null
    tail never matches. Counted per tail before the anti join; when the aircraft
    table is too large to broadcast, the join reuses the per-tail partitioning of
    the counts.
    """
    counts = flights.groupBy("tail_number").agg(F.count(F.lit(1)).alias("flights"))
    return counts.join(aircrafts.select("tail_number"), "tail_number", "left_anti").select(
        "tail_number", F.col("flights").cast("bigint")
    )


def shared_tails(flights: DataFrame) -> DataFrame:
    """``tail_number, carriers, flights``: tails flown under more than one carrier code.

    Partner carriers fly each other's aircraft, while the aircraft jobs credit each
    tail to one airline only; this lists those tails with their number of codes
    and of flights. Rows need a present tail and code (neither null nor ``''``);
    both compare as exact text. Rows are counted per (tail, code) in every task,
    then the pairs per tail, so only pre-aggregated pairs are shuffled.
    """
    flown = flights.where(is_present("tail_number") & is_present("carrier_code"))
    pairs = flown.groupBy("tail_number", "carrier_code").agg(F.count(F.lit(1)).alias("flights"))
    per_tail = pairs.groupBy("tail_number").agg(
        F.count(F.lit(1)).alias("carriers"), F.sum("flights").alias("flights")
    )
    return per_tail.where(F.col("carriers") > 1)


# Jobs over a folder of on-time tables.


def filter_year_job(spark: SparkSession, folder: str, year: str = "1994") -> DataFrame:
    return filter_year(tables.flights(spark, folder), year)


def filter_departed_job(spark: SparkSession, folder: str) -> DataFrame:
    return filter_departed(tables.flights(spark, folder))


def filter_complete_times_job(spark: SparkSession, folder: str) -> DataFrame:
    return filter_complete_times(tables.flights(spark, folder))


def filter_country_job(spark: SparkSession, folder: str, country: str = US) -> DataFrame:
    return filter_country(tables.airlines(spark, folder), country)


def clock_seconds_job(spark: SparkSession, folder: str) -> DataFrame:
    return clock_seconds_of_flights(tables.flights(spark, folder))


def invalid_time_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return invalid_time_rows(tables.flights(spark, folder))


def duplicate_flight_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_flight_rows(tables.flights(spark, folder))


def unmatched_carrier_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    return unmatched_carrier_codes(tables.flights(spark, folder), tables.airlines(spark, folder))


def shared_tails_job(spark: SparkSession, folder: str) -> DataFrame:
    return shared_tails(tables.flights(spark, folder))


def unmatched_tails_job(spark: SparkSession, folder: str) -> DataFrame:
    return unmatched_tails(tables.flights(spark, folder), tables.aircrafts(spark, folder))


# Reference SQL (DuckDB dialect) over views named after the tables.

# DuckDB form of the lenient clock time; a present text that does not fit raises.
CLOCK_PATTERN_SQL = r"'^\s*(-?\d+):\s*(-?\d+):\s*(-?\d+)'"


def clock_seconds_sql(col: str) -> str:
    """DuckDB expression: lenient seconds of ``col``, failing on unreadable text."""
    parts = [f"CAST(regexp_extract({col}, {CLOCK_PATTERN_SQL}, {i}) AS BIGINT)" for i in (1, 2, 3)]
    return (
        f"CASE WHEN regexp_matches({col}, {CLOCK_PATTERN_SQL}) "
        f"THEN {parts[0]} * 3600 + {parts[1]} * 60 + {parts[2]} "
        f"ELSE error('unreadable clock time: ' || {col}) END"
    )


def readable_seconds_sql(col: str) -> str:
    """DuckDB expression: lenient seconds of ``col``, null when it is missing or doesn't fit."""
    h, m, s = (
        f"TRY_CAST(regexp_extract({col}, {CLOCK_PATTERN_SQL}, {i}) AS BIGINT)::HUGEINT" for i in (1, 2, 3)
    )
    total = f"({h} * 3600 + {m} * 60 + {s})"
    return f"CASE WHEN TRY_CAST(1000 * {total} AS BIGINT) IS NOT NULL THEN CAST({total} AS BIGINT) END"


COMPLETE_TIMES_SQL = " AND ".join(f"{c} IS NOT NULL AND {c} <> ''" for c in TIME_COLUMNS)

FILTER_YEAR_SQL = "SELECT * FROM flights WHERE contains(flight_date, '1994')"

FILTER_DEPARTED_SQL = "SELECT * FROM flights WHERE actual_dep IS NOT NULL AND actual_dep <> ''"

FILTER_COMPLETE_TIMES_SQL = f"SELECT * FROM flights WHERE {COMPLETE_TIMES_SQL}"

FILTER_COUNTRY_SQL = (
    "SELECT carrier_code, airline_name FROM airlines WHERE country = 'United States'"
)

CLOCK_SECONDS_SQL = (
    "SELECT flight_id, "
    + ", ".join(f"{clock_seconds_sql(c)} AS {c}_s" for c in TIME_COLUMNS)
    + f" FROM flights WHERE {COMPLETE_TIMES_SQL}"
)

INVALID_TIME_ROWS_SQL = " UNION ALL ".join(
    f"SELECT flight_id, '{c}' AS \"column\", {c} AS value FROM flights "
    f"WHERE {c} IS NOT NULL AND {c} <> '' AND ({readable_seconds_sql(c)}) IS NULL"
    for c in TIME_COLUMNS
)

DUPLICATE_FLIGHT_ROWS_SQL = (
    "SELECT flight_id, count(*) AS copies FROM flights GROUP BY flight_id HAVING count(*) > 1"
)

UNMATCHED_CARRIER_CODES_SQL = """
SELECT carrier_code, count(*) AS flights FROM flights f
WHERE NOT EXISTS (SELECT 1 FROM airlines a WHERE a.carrier_code = f.carrier_code)
GROUP BY carrier_code
"""

UNMATCHED_TAILS_SQL = """
SELECT tail_number, count(*) AS flights FROM flights f
WHERE NOT EXISTS (SELECT 1 FROM aircrafts a WHERE a.tail_number = f.tail_number)
GROUP BY tail_number
"""

SHARED_TAILS_SQL = """
SELECT tail_number, count(DISTINCT carrier_code) AS carriers, count(*) AS flights
FROM flights
WHERE tail_number IS NOT NULL AND tail_number <> '' AND carrier_code IS NOT NULL AND carrier_code <> ''
GROUP BY tail_number
HAVING count(DISTINCT carrier_code) > 1
"""
