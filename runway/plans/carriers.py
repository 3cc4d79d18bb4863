"""Service figures per carrier code: how many of a year's flights were cancelled.

A flight is cancelled when its actual departure is missing (null or ``''``, also
after trimming spaces) or reads ``CNL``. The airport jobs count a flight that reads
``CNL`` as departed, so their counts and these overlap.

Plan: the year test and the column choice reach the Parquet scan; every task
counts its rows per carrier with a partial aggregate, so one dominant carrier adds
one partial row per task to the single shuffle, never one row per flight. The
by-year form covers every year of the data in one pass over the flights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.functions.clock import DAY_S, is_present, present_clock_seconds
from runway.functions.text import or_empty
from runway.operators.filters import filter_year
from runway.plans.airports import DATA_YEARS, each_year, years_in
from runway.sources import tables

# An arrival counts as on time up to this many minutes after its schedule.
ON_TIME_MINUTES = 15


# Text a cancelled flight may carry as its actual departure, after trimming.
CANCELLED_MARKS = ("", "CNL")


def is_cancelled(actual_dep: str = "actual_dep") -> Column:
    """True when the actual departure is missing or marks a cancellation."""
    return F.trim(F.coalesce(F.col(actual_dep), F.lit(""))).isin(*CANCELLED_MARKS)


def cancelled_flights_by_carrier(flights: DataFrame, year: str = "1994") -> DataFrame:
    """``carrier_code, flights, cancelled, cancelled_share`` for every carrier of ``year``.

    A missing carrier code reads as ``''``; ``cancelled_share`` is
    ``cancelled / flights`` as a double.
    """
    counts = filter_year(flights, year).groupBy(or_empty("carrier_code").alias("carrier_code")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(is_cancelled(), True)).alias("cancelled"),
    )
    return counts.select(
        "carrier_code",
        "flights",
        "cancelled",
        (F.col("cancelled") / F.col("flights")).alias("cancelled_share"),
    )


def cancelled_flights_by_carrier_by_year(
    flights: DataFrame, years: Sequence[str] = DATA_YEARS
) -> DataFrame:
    """``year, carrier_code, flights, cancelled, cancelled_share`` for every year of the data.

    One pass over the flights: every task counts its rows per carrier and the years
    their date contains, and only those counts are expanded to single years and summed.
    """
    counted = (
        flights.groupBy(
            years_in("flight_date", years).alias("years"), or_empty("carrier_code").alias("carrier_code")
        )
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count(F.when(is_cancelled(), True)).alias("cancelled"),
        )
    )
    per_year = counted.select(
        each_year("years").alias("year"), "carrier_code", "flights", "cancelled"
    ).where("year <> ''")
    counts = per_year.groupBy("year", "carrier_code").agg(
        F.sum("flights").alias("flights"), F.sum("cancelled").alias("cancelled")
    )
    return counts.select(
        "year",
        "carrier_code",
        "flights",
        "cancelled",
        (F.col("cancelled") / F.col("flights")).alias("cancelled_share"),
    )


def on_time_arrivals_by_carrier(
    flights: DataFrame, year: str = "1994", minutes: int = ON_TIME_MINUTES
) -> DataFrame:
    """``carrier_code, flights, on_time, on_time_share`` of a year's arrived flights.

    A flight counts when its scheduled and actual arrival are both present; it is
    on time when it arrived at most ``minutes`` after the schedule (early arrivals
    included). The difference is taken as the shorter way round the clock, so that an
    arrival on the other side of midnight counts by its real lateness. An unreadable
    present arrival time fails the job. A missing carrier code reads as ``''``.
    """
    arrived = filter_year(flights, year).where(is_present("sched_arr") & is_present("actual_arr"))
    apart_s = present_clock_seconds("actual_arr") - present_clock_seconds("sched_arr")
    late_s = F.pmod(apart_s + DAY_S // 2, F.lit(DAY_S)) - DAY_S // 2
    counts = arrived.groupBy(or_empty("carrier_code").alias("carrier_code")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(late_s <= minutes * 60, True)).alias("on_time"),
    )
    return counts.select(
        "carrier_code",
        "flights",
        "on_time",
        (F.col("on_time") / F.col("flights")).alias("on_time_share"),
    )


def on_time_arrivals_by_carrier_job(spark: SparkSession, folder: str, year: str = "1994") -> DataFrame:
    return on_time_arrivals_by_carrier(tables.flights(spark, folder), year)


def cancelled_flights_by_carrier_job(spark: SparkSession, folder: str, year: str = "1994") -> DataFrame:
    return cancelled_flights_by_carrier(tables.flights(spark, folder), year)


def cancelled_flights_by_carrier_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return cancelled_flights_by_carrier_by_year(tables.flights(spark, folder))


# Reference SQL (DuckDB dialect) over views named after the tables.

CANCELLED_FLIGHTS_BY_CARRIER_SQL = """
SELECT carrier_code, flights, cancelled, cancelled::DOUBLE / flights AS cancelled_share
FROM (
  SELECT coalesce(carrier_code, '') AS carrier_code,
         count(*) AS flights,
         count(*) FILTER (WHERE trim(coalesce(actual_dep, '')) IN ('', 'CNL')) AS cancelled
  FROM flights
  WHERE contains(flight_date, '1994')
  GROUP BY 1
) counts
"""

CANCELLED_FLIGHTS_BY_CARRIER_BY_YEAR_SQL = """
SELECT year, carrier_code, flights, cancelled, cancelled::DOUBLE / flights AS cancelled_share
FROM (
  SELECT y.year, coalesce(f.carrier_code, '') AS carrier_code,
         count(*) AS flights,
         count(*) FILTER (WHERE trim(coalesce(f.actual_dep, '')) IN ('', 'CNL')) AS cancelled
  FROM flights f
  JOIN (SELECT CAST(range AS VARCHAR) AS year FROM range(1990, 2005)) y
    ON contains(f.flight_date, y.year)
  GROUP BY 1, 2
) counts
"""


def _on_time_arrivals_sql() -> str:
    from runway.plans.flight_rows import clock_seconds_sql

    apart = f"({clock_seconds_sql('actual_arr')}) - ({clock_seconds_sql('sched_arr')})"
    late = f"(({apart} + {DAY_S * 5 // 2}) % {DAY_S} - {DAY_S // 2})"
    return f"""
SELECT carrier_code, flights, on_time, on_time::DOUBLE / flights AS on_time_share
FROM (
  SELECT coalesce(carrier_code, '') AS carrier_code,
         count(*) AS flights,
         count(*) FILTER (WHERE {late} <= {ON_TIME_MINUTES * 60}) AS on_time
  FROM flights
  WHERE contains(flight_date, '1994')
    AND sched_arr IS NOT NULL AND sched_arr <> '' AND actual_arr IS NOT NULL AND actual_arr <> ''
  GROUP BY 1
) counts
"""


ON_TIME_ARRIVALS_BY_CARRIER_SQL = _on_time_arrivals_sql()
