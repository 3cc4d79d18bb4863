"""Departure counts per airport.

``top_airports`` is the flagship job: the k airports with most departed flights in
a year. Its plan is a pushed-down Parquet scan of three columns, a partial count
per airport in every task, one shuffle of those partial counts, and a
``TakeOrderedAndProject`` for the top k. The year test is a substring match on the
date text, as in the source data's consumers, so any date layout works.

The by-year variants cover every year of the data in one pass: departed rows are
counted per (date text, airport) first, and only those counts are expanded to the
years their date contains (normally one) with a generator, never a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runway.functions.clock import is_present
from runway.functions.text import or_empty
from runway.operators.aggregates import count_by_airport
from runway.operators.filters import filter_departed, filter_year
from runway.operators.ordering import top_k_global
from runway.sources import tables

# Years covered by the on-time data, as text.
DATA_YEARS = tuple(str(y) for y in range(1990, 2005))


def top_airports(flights: DataFrame, year: str = "1994", k: int = 3) -> DataFrame:
    """``origin, departures`` of the ``k`` airports with most departures in ``year``."""
    departed = filter_departed(filter_year(flights, year))
    return top_k_global(count_by_airport(departed), k)


def top_arrival_airports(flights: DataFrame, year: str = "1994", k: int = 3) -> DataFrame:
    """``destination, arrivals`` of the ``k`` airports with most arrivals in ``year``.

    The arrival side of ``top_airports``: flights with an actual arrival time
    present (diverted and cancelled flights have none), counted per arrival airport,
    a missing airport read as ``''``, ties to the smaller code.
    """
    arrived = filter_year(flights, year).where(is_present("actual_arr"))
    counts = arrived.groupBy(or_empty("destination").alias("destination")).agg(
        F.count(F.lit(1)).alias("arrivals")
    )
    return top_k_global(counts, k, count_col="arrivals", key_col="destination")


def top_routes(flights: DataFrame, year: str = "1994", k: int = 10) -> DataFrame:
    """``origin, destination, departures`` of the ``k`` busiest routes of ``year``.

    A route is an ordered (departure, arrival) airport pair; only departed flights
    count, and a missing airport reads as ``''``. Ties go to the smaller origin,
    then the smaller destination. Like the airport job, every task counts its
    rows per route before the one shuffle, so a hub holding a large share of all
    flights adds one partial row per route and task, not one row per flight.
    """
    departed = filter_departed(filter_year(flights, year))
    counts = departed.groupBy(
        or_empty("origin").alias("origin"), or_empty("destination").alias("destination")
    ).agg(F.count(F.lit(1)).alias("departures"))
    return counts.orderBy(
        F.col("departures").desc(), F.col("origin").asc(), F.col("destination").asc()
    ).limit(k)


def top_k_airports_overall(flights: DataFrame, k: int = 3) -> DataFrame:
    """``origin, departures`` of the ``k`` origins with most flight records overall."""
    return top_k_global(count_by_airport(flights), k)


def years_in(date: str, years: Sequence[str]) -> Column:
    """The years of ``years`` that the date text contains, joined by commas; often just one."""
    return F.concat_ws(",", *[F.when(F.col(date).contains(y), F.lit(y)) for y in years])


def each_year(joined: str) -> Column:
    """The years of :func:`years_in`, one row each; ``''`` if there is none."""
    return F.explode(F.split(joined, ","))


def departures_by_airport_year(
    flights: DataFrame, years: Sequence[str] = DATA_YEARS
) -> DataFrame:
    """``year, origin, departures``: departed rows per year and airport.

    Every task first counts its rows per airport and the years their date contains,
    so at most years times airports rows leave it; these are then expanded to single
    years and summed.
    """
    counted = (
        filter_departed(flights)
        .groupBy(years_in("flight_date", years).alias("years"), or_empty("origin").alias("origin"))
        .agg(F.count(F.lit(1)).alias("departures"))
    )
    expanded = counted.select(each_year("years").alias("year"), "origin", "departures").where("year <> ''")
    return expanded.groupBy("year", "origin").agg(F.sum("departures").alias("departures"))


def top_airports_by_year(
    flights: DataFrame, k: int = 3, years: Sequence[str] = DATA_YEARS
) -> DataFrame:
    """``year, origin, departures`` of the ``k`` busiest airports of every year."""
    counts = departures_by_airport_year(flights, years)
    w = Window.partitionBy("year").orderBy(F.col("departures").desc(), F.col("origin").asc())
    ranked = counts.withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") <= k).drop("_rank")


# Jobs over a folder of on-time tables.


def top_airports_job(spark: SparkSession, folder: str, year: str = "1994", k: int = 3) -> DataFrame:
    return top_airports(tables.flights(spark, folder), year, k)


def top_arrival_airports_job(spark: SparkSession, folder: str, year: str = "1994", k: int = 3) -> DataFrame:
    return top_arrival_airports(tables.flights(spark, folder), year, k)


def top_routes_job(spark: SparkSession, folder: str, year: str = "1994", k: int = 10) -> DataFrame:
    return top_routes(tables.flights(spark, folder), year, k)


def top_k_global_job(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return top_k_airports_overall(tables.flights(spark, folder), k)


def count_by_airport_job(spark: SparkSession, folder: str) -> DataFrame:
    return count_by_airport(tables.flights(spark, folder))


def departures_by_airport_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return departures_by_airport_year(tables.flights(spark, folder))


def top_airports_by_year_job(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return top_airports_by_year(tables.flights(spark, folder), k)


# Reference SQL (DuckDB dialect) over views named after the tables.

TOP_AIRPORTS_SQL = """
SELECT coalesce(origin, '') AS origin, count(*) AS departures
FROM flights
WHERE contains(flight_date, '1994') AND actual_dep IS NOT NULL AND actual_dep <> ''
GROUP BY 1
ORDER BY departures DESC, origin ASC
LIMIT 3
"""

COUNT_BY_AIRPORT_SQL = """
SELECT coalesce(origin, '') AS origin, count(*) AS departures
FROM flights GROUP BY 1
"""

TOP_ARRIVAL_AIRPORTS_SQL = """
SELECT coalesce(destination, '') AS destination, count(*) AS arrivals
FROM flights
WHERE contains(flight_date, '1994') AND actual_arr IS NOT NULL AND actual_arr <> ''
GROUP BY 1
ORDER BY arrivals DESC, destination ASC
LIMIT 3
"""

TOP_ROUTES_SQL = """
SELECT coalesce(origin, '') AS origin, coalesce(destination, '') AS destination,
       count(*) AS departures
FROM flights
WHERE contains(flight_date, '1994') AND actual_dep IS NOT NULL AND actual_dep <> ''
GROUP BY 1, 2
ORDER BY departures DESC, origin ASC, destination ASC
LIMIT 10
"""

TOP_K_GLOBAL_SQL = """
SELECT coalesce(origin, '') AS origin, count(*) AS departures
FROM flights GROUP BY 1
ORDER BY departures DESC, origin ASC
LIMIT 3
"""

DEPARTURES_BY_AIRPORT_YEAR_SQL = """
SELECT y.year, coalesce(f.origin, '') AS origin, count(*) AS departures
FROM flights f
JOIN (SELECT CAST(range AS VARCHAR) AS year FROM range(1990, 2005)) y
  ON contains(f.flight_date, y.year)
WHERE f.actual_dep IS NOT NULL AND f.actual_dep <> ''
GROUP BY 1, 2
"""

TOP_AIRPORTS_BY_YEAR_SQL = f"""
SELECT year, origin, departures FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY departures DESC, origin ASC) AS rn
  FROM ({DEPARTURES_BY_AIRPORT_YEAR_SQL}) counts
) ranked
WHERE rn <= 3
"""
