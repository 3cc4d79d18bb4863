"""The aircraft that airlines fly, as registered."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runway.functions.clock import is_present
from runway.functions.dates import real_day, real_day_sql, us_day, us_day_sql
from runway.functions.text import or_empty
from runway.operators.filters import filter_country
from runway.plans.airports import DATA_YEARS, each_year, years_in
from runway.sources import tables

US = "United States"


def fleet_age_by_airline(
    flights: DataFrame,
    airlines: DataFrame,
    aircrafts: DataFrame,
    country: str = US,
    years: Sequence[str] = DATA_YEARS,
) -> DataFrame:
    """``year, airline_name, tails, dated_tails, mean_age_years`` of each airline of ``country``.

    ``tails`` counts the different aircraft that it flew in the year, under any of its codes.
    ``dated_tails`` are those with a known year of building up to then, the earliest one
    registered, and ``mean_age_years`` is their mean age, each counted once; null without any.

    Every task first reduces its flights to different (year, code, tail). Aircraft are then made
    distinct by tail and counted by airline with partial sums, so an airline with most of the
    flights ends in no single task.
    """
    flown = (
        flights.where(is_present("tail_number") & F.col("carrier_code").isNotNull())
        .select(years_in("flight_date", years).alias("years"), "carrier_code", "tail_number")
        .where("years <> ''")
        .distinct()
        .select(each_year("years").alias("year"), "carrier_code", "tail_number")
    )
    names = filter_country(airlines, country).select("carrier_code", or_empty("airline_name").alias("airline_name"))
    used = flown.join(names, "carrier_code").select("year", "airline_name", "tail_number").distinct()
    built = (
        aircrafts.where(F.col("year_built").rlike(r"^[0-9]{4}\z"))
        .groupBy("tail_number")
        .agg(F.min(F.col("year_built").cast("int")).alias("built"))
    )
    age = F.col("year").cast("int") - F.col("built")
    return (
        used.join(built, "tail_number", "left")
        .select("year", "airline_name", F.when(age >= 0, age).alias("age"))
        .groupBy("year", "airline_name")
        .agg(
            F.count("*").alias("tails"),
            F.count("age").alias("dated_tails"),
            F.avg("age").alias("mean_age_years"),
        )
    )


def flights_by_registered_model(flights: DataFrame, aircrafts: DataFrame) -> DataFrame:
    """``year, registered, manufacturer, model, flights``: each flight under the model of its day.

    An aircraft can be registered again as another model. A departed flight counts for the latest
    registration of its tail up to its date (on equal days the greatest manufacturer and model),
    and as not ``registered`` if there is none. Registrations become periods that end where the
    next one begins. Flights are counted per tail and day before they meet them, so a tail that
    holds a large share of the flights brings one row a day.
    """
    departed = flights.where(is_present("actual_dep") & is_present("tail_number") & is_present("flight_date"))
    days = (
        departed.select("flight_id", "tail_number", real_day("flight_date").alias("day"))
        .where("day IS NOT NULL")
        .dropDuplicates(["flight_id"])
        .groupBy("tail_number", "day")
        .agg(F.count("*").alias("flights"))
    )
    kind = F.struct(or_empty("manufacturer").alias("manufacturer"), or_empty("model").alias("model"))
    in_order = Window.partitionBy("tail_number").orderBy("since")
    periods = (
        aircrafts.select("tail_number", us_day("issue_date").alias("since"), kind.alias("kind"))
        .where("since IS NOT NULL")
        .groupBy("tail_number", "since")
        .agg(F.max("kind").alias("kind"))
        .withColumn("until", F.lead("since").over(in_order))
        .withColumnRenamed("tail_number", "tail")
    )
    valid = (F.col("day") >= F.col("since")) & (F.col("until").isNull() | (F.col("day") < F.col("until")))
    return (
        days.join(periods, (F.col("tail_number") == F.col("tail")) & valid, "left")
        .groupBy(
            F.year("day").cast("string").alias("year"),
            F.col("kind").isNotNull().alias("registered"),
            or_empty("kind.manufacturer").alias("manufacturer"),
            or_empty("kind.model").alias("model"),
        )
        .agg(F.sum("flights").alias("flights"))
    )


def fleet_age_by_airline_job(spark: SparkSession, folder: str, country: str = US) -> DataFrame:
    inputs = (tables.flights(spark, folder), tables.airlines(spark, folder), tables.aircrafts(spark, folder))
    return fleet_age_by_airline(*inputs, country)


def flights_by_registered_model_job(spark: SparkSession, folder: str) -> DataFrame:
    return flights_by_registered_model(tables.flights(spark, folder), tables.aircrafts(spark, folder))


# Reference SQL (DuckDB dialect) over views named after the tables.

FLEET_AGE_BY_AIRLINE_SQL = """
WITH used AS (
  SELECT DISTINCT y.year, coalesce(a.airline_name, '') AS airline_name, f.tail_number
  FROM flights f
  JOIN (SELECT CAST(range AS VARCHAR) AS year FROM range(1990, 2005)) y ON contains(f.flight_date, y.year)
  JOIN airlines a ON a.carrier_code = f.carrier_code AND a.country = 'United States'
  WHERE f.tail_number <> ''
), aged AS (
  SELECT *, (SELECT min(u.year::INT - b.year_built::INT) FROM (
      SELECT min(year_built) AS year_built FROM aircrafts
      WHERE tail_number = u.tail_number AND regexp_full_match(year_built, '[0-9]{4}') AND year_built <= u.year) b) AS age
  FROM used u
)
SELECT year, airline_name, count(*) AS tails, count(age) AS dated_tails, sum(age) / count(age) AS mean_age_years
FROM aged GROUP BY 1, 2
"""

FLIGHTS_BY_REGISTERED_MODEL_SQL = f"""
WITH departed AS (
  SELECT DISTINCT ON (flight_id) flight_id, tail_number, {real_day_sql('flight_date')} AS day
  FROM flights WHERE actual_dep <> '' AND tail_number <> ''
), registrations AS (
  SELECT tail_number, {us_day_sql('issue_date')} AS since,
         coalesce(manufacturer, '') AS manufacturer, coalesce(model, '') AS model
  FROM aircrafts
), latest AS (
  SELECT d.flight_id, d.day, max({{'since': r.since, 'manufacturer': r.manufacturer, 'model': r.model}}) AS kind
  FROM departed d LEFT JOIN registrations r ON r.tail_number = d.tail_number AND r.since <= d.day
  WHERE d.day IS NOT NULL GROUP BY 1, 2
)
SELECT CAST(year(day) AS VARCHAR) AS year, kind.since IS NOT NULL AS registered,
       coalesce(kind.manufacturer, '') AS manufacturer, coalesce(kind.model, '') AS model, count(*) AS flights
FROM latest GROUP BY ALL
"""
