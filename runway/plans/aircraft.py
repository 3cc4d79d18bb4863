"""Most used aircraft models per airline.

Every flights row (all years, departed or not, repeats included) joins each
airline row of its carrier code and each aircraft row of its tail. Per tail,
``flights`` counts the joined rows; the tail is credited to one airline, country,
manufacturer and model (``runway.operators.aggregates.count_by_tail``). Null text
reads as ``''`` throughout.

* ``popular_aircraft_types``: US airlines only, filtered before counting. Per
  airline each model string keeps its busiest tail; the first k models by that
  tail's flights are listed. Counts are never summed per model.
* ``popular_aircraft_types_global``: airlines of every country join; the credit
  also fixes the tail's country; de-duplication and ranking run per (airline,
  country) and only then is the country filter applied.
* ``busiest_aircraft``: the models of each US airline's k busiest tails, repeats
  kept.

Plan: only the first step reads the fact table, a partial count per
(carrier, tail) in every task. Everything after it works on one row per tail and
carrier; the tail-level credit aggregate shares the tail-number partitioning of
the aircraft join, and the ranking windows keep k rows per group in each task
before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.functions.text import model_list_line
from runway.operators.aggregates import collect_ranked_models, count_by_tail
from runway.operators.filters import filter_country, filter_country_ranked, project_columns
from runway.operators.joins import join_aircraft, join_airline_flights
from runway.operators.ordering import sort_tail_usage
from runway.operators.windows import first_tail_per_model, top_k_per_airline
from runway.sources import tables

US = "United States"

RANKED_COLUMNS = ("airline_name", "rank", "manufacturer", "model", "tail_number", "flights")
RANKED_COLUMNS_WITH_COUNTRY = (
    "airline_name", "country", "rank", "manufacturer", "model", "tail_number", "flights",
)


def _ranked(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return rows.select(*[F.col(c).cast("int") if c == "rank" else F.col(c) for c in columns])


def us_tail_usage(flights: DataFrame, airlines: DataFrame, aircrafts: DataFrame, country: str = US) -> DataFrame:
    """Credited tails of the airlines of ``country`` (filtered before counting)."""
    return count_by_tail(flights, airlines, aircrafts, country)


def popular_aircraft_types(
    flights: DataFrame, airlines: DataFrame, aircrafts: DataFrame, country: str = US, k: int = 5
) -> DataFrame:
    """Per airline of ``country``, its ``k`` most used models ranked by busiest tail."""
    tails = us_tail_usage(flights, airlines, aircrafts, country)
    ranked = top_k_per_airline(first_tail_per_model(tails), k)
    return _ranked(ranked, RANKED_COLUMNS)


def aircraft_types_all_countries(
    flights: DataFrame, airlines: DataFrame, aircrafts: DataFrame, k: int = 5
) -> DataFrame:
    """Ranked model lists per (airline, country), tails counted over every country."""
    tails = count_by_tail(flights, airlines, aircrafts)
    group = ("airline_name", "country")
    ranked = top_k_per_airline(first_tail_per_model(tails, group), k, group)
    return _ranked(ranked, RANKED_COLUMNS_WITH_COUNTRY)


def popular_aircraft_types_global(
    flights: DataFrame, airlines: DataFrame, aircrafts: DataFrame, country: str = US, k: int = 5
) -> DataFrame:
    """As :func:`popular_aircraft_types`, but the country filter comes last."""
    ranked = aircraft_types_all_countries(flights, airlines, aircrafts, k)
    return _ranked(filter_country_ranked(ranked, country), RANKED_COLUMNS)


def busiest_aircraft(
    flights: DataFrame, airlines: DataFrame, aircrafts: DataFrame, country: str = US, k: int = 5
) -> DataFrame:
    """Per airline of ``country``, its ``k`` busiest tails, repeated models kept."""
    tails = us_tail_usage(flights, airlines, aircrafts, country)
    return _ranked(top_k_per_airline(tails, k), RANKED_COLUMNS)


def model_list_lines(ranked: DataFrame, with_counts: bool = False) -> DataFrame:
    """``airline_name, line``: ``name<TAB>[manufacturer model, ...]`` per airline."""
    lists = collect_ranked_models(ranked)
    return lists.select("airline_name", model_list_line("airline_name", F.col("models"), with_counts).alias("line"))


# Jobs over a folder of on-time tables.


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tables.flights(spark, folder), tables.airlines(spark, folder), tables.aircrafts(spark, folder)


def popular_aircraft_types_job(spark: SparkSession, folder: str, country: str = US, k: int = 5) -> DataFrame:
    return popular_aircraft_types(*_inputs(spark, folder), country, k)


def popular_aircraft_types_global_job(spark: SparkSession, folder: str, country: str = US, k: int = 5) -> DataFrame:
    return popular_aircraft_types_global(*_inputs(spark, folder), country, k)


def busiest_aircraft_job(spark: SparkSession, folder: str, country: str = US, k: int = 5) -> DataFrame:
    return busiest_aircraft(*_inputs(spark, folder), country, k)


def aircraft_types_all_countries_job(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return aircraft_types_all_countries(*_inputs(spark, folder), k)


def filter_country_ranked_job(spark: SparkSession, folder: str, country: str = US, k: int = 5) -> DataFrame:
    return filter_country_ranked(aircraft_types_all_countries_job(spark, folder, k), country)


def count_by_tail_job(spark: SparkSession, folder: str, country: str = US) -> DataFrame:
    tails = us_tail_usage(*_inputs(spark, folder), country)
    return tails.select("tail_number", "airline_name", "manufacturer", "model", "flights")


def first_tail_per_model_job(spark: SparkSession, folder: str, country: str = US) -> DataFrame:
    best = first_tail_per_model(us_tail_usage(*_inputs(spark, folder), country))
    return best.select("airline_name", "model", "manufacturer", "tail_number", "flights")


def top_k_per_airline_job(spark: SparkSession, folder: str, country: str = US, k: int = 5) -> DataFrame:
    return popular_aircraft_types_job(spark, folder, country, k)


def collect_ranked_models_job(spark: SparkSession, folder: str, country: str = US, k: int = 5) -> DataFrame:
    return collect_ranked_models(popular_aircraft_types_job(spark, folder, country, k))


def sort_tail_usage_job(spark: SparkSession, folder: str, country: str = US) -> DataFrame:
    return sort_tail_usage(us_tail_usage(*_inputs(spark, folder), country))


def format_model_list_job(spark: SparkSession, folder: str, country: str = US, k: int = 5) -> DataFrame:
    return model_list_lines(popular_aircraft_types_job(spark, folder, country, k))


def format_model_list_counts_job(spark: SparkSession, folder: str, country: str = US, k: int = 5) -> DataFrame:
    return model_list_lines(busiest_aircraft_job(spark, folder, country, k), with_counts=True)


def project_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    return project_columns(tables.flights(spark, folder), "carrier_code", "tail_number")


def join_airline_flights_job(spark: SparkSession, folder: str) -> DataFrame:
    flights, airlines, _ = _inputs(spark, folder)
    return join_airline_flights(flights, airlines)


def join_aircraft_job(spark: SparkSession, folder: str, country: str = US) -> DataFrame:
    flights, airlines, aircrafts = _inputs(spark, folder)
    us_flights = flights.select("carrier_code", "tail_number").join(
        filter_country(airlines, country), "carrier_code"
    )
    joined = join_aircraft(us_flights, aircrafts.select("tail_number", "manufacturer", "model"))
    return joined.select("airline_name", "tail_number", "manufacturer", "model")


# Reference SQL (DuckDB dialect) over views named after the tables. Each states the
# joined-row semantics directly: join every row, then count per tail.


def _credited_tails_sql(us_only: bool) -> str:
    country_filter = "WHERE a.country = 'United States'" if us_only else ""
    return f"""
joined AS (
  SELECT coalesce(f.carrier_code, '') AS carrier_code, coalesce(f.tail_number, '') AS tail_number,
         a.airline_name, a.country, c.manufacturer, c.model
  FROM flights f
  JOIN (SELECT coalesce(carrier_code, '') AS carrier_code, coalesce(airline_name, '') AS airline_name,
               coalesce(country, '') AS country FROM airlines a {country_filter}) a
    ON a.carrier_code = coalesce(f.carrier_code, '')
  JOIN (SELECT coalesce(tail_number, '') AS tail_number, coalesce(manufacturer, '') AS manufacturer,
               coalesce(model, '') AS model FROM aircrafts) c
    ON c.tail_number = coalesce(f.tail_number, '')
),
carrier_rows AS (
  SELECT coalesce(carrier_code, '') AS carrier_code, coalesce(tail_number, '') AS tail_number,
         count(*) AS n
  FROM flights GROUP BY 1, 2
),
tails AS (
  SELECT j.tail_number, count(*) AS flights,
         arg_max(j.airline_name, (cr.n, j.airline_name, j.country, j.manufacturer, j.model)) AS airline_name,
         arg_max(j.country, (cr.n, j.airline_name, j.country, j.manufacturer, j.model)) AS country,
         arg_max(j.manufacturer, (cr.n, j.airline_name, j.country, j.manufacturer, j.model)) AS manufacturer,
         arg_max(j.model, (cr.n, j.airline_name, j.country, j.manufacturer, j.model)) AS model
  FROM joined j JOIN carrier_rows cr USING (carrier_code, tail_number)
  GROUP BY j.tail_number
)"""


def _ranked_sql(us_only: bool, dedupe: bool, group: str, k: int = 5) -> str:
    best = (
        f"""best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {group}, model ORDER BY flights DESC, tail_number) AS m
    FROM tails) x WHERE m = 1
)"""
        if dedupe
        else "best AS (SELECT * FROM tails)"
    )
    return f"""WITH {_credited_tails_sql(us_only)},
{best},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {group} ORDER BY flights DESC, tail_number) AS rank
  FROM best
)"""


COUNT_BY_TAIL_SQL = (
    f"WITH {_credited_tails_sql(True)}\n"
    "SELECT tail_number, airline_name, manufacturer, model, flights FROM tails"
)

POPULAR_AIRCRAFT_TYPES_SQL = (
    _ranked_sql(True, True, "airline_name")
    + "\nSELECT airline_name, CAST(rank AS INTEGER) AS rank, manufacturer, model, tail_number, flights"
    "\nFROM ranked WHERE rank <= 5"
)

BUSIEST_AIRCRAFT_SQL = (
    _ranked_sql(True, False, "airline_name")
    + "\nSELECT airline_name, CAST(rank AS INTEGER) AS rank, manufacturer, model, tail_number, flights"
    "\nFROM ranked WHERE rank <= 5"
)

AIRCRAFT_TYPES_ALL_COUNTRIES_SQL = (
    _ranked_sql(False, True, "airline_name, country")
    + "\nSELECT airline_name, country, CAST(rank AS INTEGER) AS rank, manufacturer, model, tail_number,"
    " flights\nFROM ranked WHERE rank <= 5"
)

POPULAR_AIRCRAFT_TYPES_GLOBAL_SQL = (
    _ranked_sql(False, True, "airline_name, country")
    + "\nSELECT airline_name, CAST(rank AS INTEGER) AS rank, manufacturer, model, tail_number, flights"
    "\nFROM ranked WHERE rank <= 5 AND country = 'United States'"
)

FILTER_COUNTRY_RANKED_SQL = (
    _ranked_sql(False, True, "airline_name, country")
    + "\nSELECT airline_name, country, CAST(rank AS INTEGER) AS rank, manufacturer, model, tail_number,"
    " flights\nFROM ranked WHERE rank <= 5 AND country = 'United States'"
)

FIRST_TAIL_PER_MODEL_SQL = f"""WITH {_credited_tails_sql(True)}
SELECT airline_name, model, manufacturer, tail_number, flights FROM (
  SELECT *, row_number() OVER (PARTITION BY airline_name, model ORDER BY flights DESC, tail_number) AS m
  FROM tails) x
WHERE m = 1
"""

SORT_TAIL_USAGE_SQL = f"""WITH {_credited_tails_sql(True)}
SELECT CAST(row_number() OVER (ORDER BY airline_name, flights DESC, tail_number) AS INTEGER) AS position,
       airline_name, tail_number, manufacturer, model, flights
FROM tails
"""

FORMAT_MODEL_LIST_SQL = (
    _ranked_sql(True, True, "airline_name")
    + """
SELECT airline_name,
       airline_name || chr(9) || '[' || string_agg(manufacturer || ' ' || model, ', ' ORDER BY rank) || ']' AS line
FROM ranked WHERE rank <= 5 GROUP BY airline_name"""
)

FORMAT_MODEL_LIST_COUNTS_SQL = (
    _ranked_sql(True, False, "airline_name")
    + """
SELECT airline_name,
       airline_name || chr(9) || '['
         || string_agg(manufacturer || ' ' || model || ' (' || CAST(flights AS VARCHAR) || ')', ', ' ORDER BY rank)
         || ']' AS line
FROM ranked WHERE rank <= 5 GROUP BY airline_name"""
)

PROJECT_COLUMNS_SQL = "SELECT carrier_code, tail_number FROM flights"

JOIN_AIRLINE_FLIGHTS_SQL = """
SELECT f.flight_id, f.carrier_code, f.flight_date, f.tail_number, a.airline_name, a.country
FROM flights f JOIN airlines a ON a.carrier_code = f.carrier_code
"""

JOIN_AIRCRAFT_SQL = """
SELECT a.airline_name, f.tail_number, c.manufacturer, c.model
FROM flights f
JOIN airlines a ON a.carrier_code = f.carrier_code AND a.country = 'United States'
JOIN aircrafts c ON c.tail_number = f.tail_number
"""

COLLECT_RANKED_MODELS_SQL = (
    _ranked_sql(True, True, "airline_name")
    + """
SELECT airline_name,
       list(struct_pack(manufacturer := manufacturer, model := model, flights := flights) ORDER BY rank) AS models
FROM ranked WHERE rank <= 5 GROUP BY airline_name"""
)
