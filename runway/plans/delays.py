"""Mean flight delay per airline.

A flight qualifies when its date text contains the year and its four times are
present. Its delay is departure plus arrival lateness, each clamped at zero
(``runway.functions.delay``). The mean is the exact integer sum of milliseconds
divided by the flight count and by 60000, unrounded.

Plan: the fact table is reduced to one ``(total_ms, flights)`` pair per carrier
code before anything is joined, with a partial aggregate in every task. Only that
small table meets the airline dimension, so the join is a broadcast of a few
hundred rows either way and no fact row is shuffled. Every qualifying flight of
every carrier is parsed, so an unreadable time fails the job whichever carrier it
belongs to.

* ``avg_delay_by_carrier``: one row per US carrier code, labelled with its
  greatest US name; codes sharing a name stay apart.
* ``avg_delay_by_name``: codes sharing a name are pooled, each flight counted once
  per US airline row of its code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.functions.clock import present_clock_seconds
from runway.functions.delay import delay_ms, mean_minutes
from runway.functions.text import double_text, mean_line, or_empty
from runway.operators.aggregates import delay_totals, mean_delay_by_code, mean_delay_by_name
from runway.operators.filters import filter_complete_times, filter_country, filter_year
from runway.operators.joins import join_airline_delays
from runway.operators.ordering import sort_by_airline
from runway.plans.airports import DATA_YEARS, each_year, years_in
from runway.session import scratch_path
from runway.sources import tables
from runway.sources.sinks import read_report_lines, write_csv_report, write_text_report

US = "United States"

# Code of flights without one. No airline has it, so they drop out of the joins; as a null, Spark
# would drop them before their times are read, and an unreadable one would go unnoticed.
NO_CODE = "\0"


def _code() -> Column:
    return F.coalesce("carrier_code", F.lit(NO_CODE)).alias("carrier_code")


def flight_delays(flights: DataFrame) -> DataFrame:
    """``flight_id, carrier_code, delay_ms`` of every flight with complete times."""
    return filter_complete_times(flights).select("flight_id", "carrier_code", delay_ms().alias("delay_ms"))


def year_delays(flights: DataFrame, year: str) -> DataFrame:
    """``carrier_code, delay_ms`` of the qualifying flights of ``year``."""
    qualifying = filter_complete_times(filter_year(flights, year))
    return qualifying.select(_code(), delay_ms().alias("delay_ms"))


def us_names_per_code(airlines: DataFrame, country: str) -> DataFrame:
    """``carrier_code, airline_name``: the greatest name of each code of ``country``."""
    return (
        filter_country(airlines, country)
        .groupBy("carrier_code")
        .agg(F.max(or_empty("airline_name")).alias("airline_name"))
    )


def carrier_means(totals: DataFrame, airlines: DataFrame, country: str) -> DataFrame:
    """Per-code totals labelled with the code's greatest name of ``country``."""
    return totals.join(us_names_per_code(airlines, country), "carrier_code").select(
        "carrier_code",
        "airline_name",
        mean_minutes(F.col("total_ms"), F.col("flights")).alias("avg_delay_minutes"),
    )


def avg_delay_by_carrier(
    flights: DataFrame, airlines: DataFrame, year: str = "1994", country: str = US
) -> DataFrame:
    """``airline_name, avg_delay_minutes`` per US carrier code, ordered by name and code."""
    means = carrier_means(delay_totals(year_delays(flights, year)), airlines, country)
    return means.orderBy("airline_name", "carrier_code").select("airline_name", "avg_delay_minutes")


def carrier_delay_means(
    flights: DataFrame, airlines: DataFrame, year: str = "1994", country: str = US
) -> DataFrame:
    """``carrier_code, airline_name, avg_delay_minutes`` per US carrier code."""
    return carrier_means(delay_totals(year_delays(flights, year)), airlines, country)


def avg_delay_by_name(
    flights: DataFrame, airlines: DataFrame, year: str = "1994", country: str = US
) -> DataFrame:
    """``airline_name, avg_delay_minutes`` per US airline name, codes pooled."""
    totals = delay_totals(year_delays(flights, year))
    us_rows = filter_country(airlines, country).select(
        "carrier_code", or_empty("airline_name").alias("airline_name")
    )
    pooled = totals.join(us_rows, "carrier_code").groupBy("airline_name").agg(
        F.sum("total_ms").alias("total_ms"), F.sum("flights").alias("flights")
    )
    return pooled.select(
        "airline_name", mean_minutes(F.col("total_ms"), F.col("flights")).alias("avg_delay_minutes")
    )


def avg_delay_by_carrier_by_year(
    flights: DataFrame, airlines: DataFrame, country: str = US, years: Sequence[str] = DATA_YEARS
) -> DataFrame:
    """``year, carrier_code, airline_name, avg_delay_minutes`` for every year of the data.

    Flights are summed per carrier and the years their date contains before the first
    shuffle. Those without a year are left out only afterwards, so that an unreadable
    time fails the job whatever the date.
    """
    summed = delay_totals(
        filter_complete_times(flights).select(
            years_in("flight_date", years).alias("years"), _code(), delay_ms().alias("delay_ms")
        ),
        ("years", "carrier_code"),
    )
    per_year = summed.select(
        each_year("years").alias("year"), "carrier_code", "total_ms", "flights"
    ).where("year <> ''")
    totals = per_year.groupBy("year", "carrier_code").agg(
        F.sum("total_ms").alias("total_ms"), F.sum("flights").alias("flights")
    )
    means = totals.join(us_names_per_code(airlines, country), "carrier_code")
    return means.select(
        "year",
        "carrier_code",
        "airline_name",
        mean_minutes(F.col("total_ms"), F.col("flights")).alias("avg_delay_minutes"),
    )


def avg_delay_by_origin(flights: DataFrame, year: str = "1994") -> DataFrame:
    """``origin, flights, avg_delay_minutes``: mean delay of a year's flights per departure airport.

    All carriers count. Reduced per airport with numeric partial aggregates, so a
    hub holding a large share of the flights is combined in every task.
    """
    qualifying = filter_complete_times(filter_year(flights, year))
    totals = delay_totals(
        qualifying.select(or_empty("origin").alias("origin"), delay_ms().alias("delay_ms")), ("origin",)
    )
    return totals.select(
        "origin",
        F.col("flights").cast("bigint"),
        mean_minutes(F.col("total_ms"), F.col("flights")).alias("avg_delay_minutes"),
    )


def avg_delay_by_departure_hour(flights: DataFrame, year: str = "1994") -> DataFrame:
    """``hour, flights, avg_delay_minutes``: mean delay of a year's flights per scheduled hour.

    The hour is the whole hours of the scheduled departure after midnight, as
    parsed (``24:00:00`` gives 24). All carriers count. Delays build up over an
    operating day, so the later hours show how lateness carries from flight to
    flight. At most a few dozen keys, each combined in every task before the one
    shuffle.
    """
    qualifying = filter_complete_times(filter_year(flights, year))
    hour = F.floor(present_clock_seconds("sched_dep") / F.lit(3600))
    totals = delay_totals(qualifying.select(hour.alias("hour"), delay_ms().alias("delay_ms")), ("hour",))
    return totals.select(
        "hour",
        F.col("flights").cast("bigint"),
        mean_minutes(F.col("total_ms"), F.col("flights")).alias("avg_delay_minutes"),
    )


# Upper bounds, in minutes, of the delay bands: on time, up to 15, up to 60; the
# last band holds everything later.
DELAY_BANDS = (("on_time", 0), ("up_to_15", 15), ("up_to_60", 60))


def delay_distribution_by_carrier(
    flights: DataFrame, airlines: DataFrame, year: str = "1994", country: str = US
) -> DataFrame:
    """Qualifying flights per US carrier code counted by delay band.

    ``carrier_code, airline_name, flights, on_time, up_to_15, up_to_60, over_60``:
    ``on_time`` has no delay at all, ``up_to_15`` more than 0 and at most 15
    minutes, ``up_to_60`` more than 15 and at most 60, ``over_60`` the rest. The
    bands are counted with numeric partial sums per carrier, like the means.
    """
    delays = year_delays(flights, year)
    bands, lower = [], None
    for name, upper in DELAY_BANDS:
        within = F.col("delay_ms") <= upper * 60000
        if lower is not None:
            within = within & (F.col("delay_ms") > lower * 60000)
        bands.append(F.sum(F.when(within, 1).otherwise(0)).alias(name))
        lower = upper
    bands.append(F.sum(F.when(F.col("delay_ms") > lower * 60000, 1).otherwise(0)).alias("over_60"))
    counts = delays.groupBy("carrier_code").agg(F.count(F.lit(1)).alias("flights"), *bands)
    named = counts.join(us_names_per_code(airlines, country), "carrier_code")
    return named.select(
        "carrier_code",
        "airline_name",
        *[F.col(c).cast("bigint") for c in ("flights", "on_time", "up_to_15", "up_to_60", "over_60")],
    )


# Jobs over a folder of on-time tables.


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return tables.flights(spark, folder), tables.airlines(spark, folder)


def avg_delay_by_carrier_job(spark: SparkSession, folder: str, year: str = "1994", country: str = US) -> DataFrame:
    return avg_delay_by_carrier(*_inputs(spark, folder), year, country)


def avg_delay_by_name_job(spark: SparkSession, folder: str, year: str = "1994", country: str = US) -> DataFrame:
    return avg_delay_by_name(*_inputs(spark, folder), year, country)


def avg_delay_by_carrier_by_year_job(spark: SparkSession, folder: str, country: str = US) -> DataFrame:
    return avg_delay_by_carrier_by_year(*_inputs(spark, folder), country)


def delay_distribution_by_carrier_job(
    spark: SparkSession, folder: str, year: str = "1994", country: str = US
) -> DataFrame:
    return delay_distribution_by_carrier(*_inputs(spark, folder), year, country)


def avg_delay_by_departure_hour_job(spark: SparkSession, folder: str, year: str = "1994") -> DataFrame:
    return avg_delay_by_departure_hour(tables.flights(spark, folder), year)


def avg_delay_by_origin_job(spark: SparkSession, folder: str, year: str = "1994") -> DataFrame:
    return avg_delay_by_origin(tables.flights(spark, folder), year)


def flight_delay_job(spark: SparkSession, folder: str) -> DataFrame:
    return flight_delays(tables.flights(spark, folder))


def join_airline_delays_job(spark: SparkSession, folder: str, year: str = "1994", country: str = US) -> DataFrame:
    flights, airlines = _inputs(spark, folder)
    return join_airline_delays(year_delays(flights, year), filter_country(airlines, country))


def mean_delay_by_code_job(spark: SparkSession, folder: str, year: str = "1994", country: str = US) -> DataFrame:
    return mean_delay_by_code(join_airline_delays_job(spark, folder, year, country))


def mean_delay_by_name_job(spark: SparkSession, folder: str, year: str = "1994", country: str = US) -> DataFrame:
    return mean_delay_by_name(join_airline_delays_job(spark, folder, year, country))


def format_tsv_line_job(spark: SparkSession, folder: str, year: str = "1994", country: str = US) -> DataFrame:
    means = mean_delay_by_code_job(spark, folder, year, country)
    return means.select("carrier_code", mean_line("airline_name", "avg_delay_minutes").alias("line"))


def sink_formatted_text_job(
    spark: SparkSession, folder: str, year: str = "1994", country: str = US, target: str | None = None
) -> DataFrame:
    """Write the per-carrier report as text (name order) and return the lines read back."""
    target = target or scratch_path(spark, "carrier-delay-report")
    ordered = sort_by_airline(carrier_delay_means(*_inputs(spark, folder), year, country))
    write_text_report(ordered, mean_line("airline_name", "avg_delay_minutes"), ["position"], target)
    return read_report_lines(spark, target)


def sink_csv_job(
    spark: SparkSession, folder: str, year: str = "1994", country: str = US, target: str | None = None
) -> DataFrame:
    """Write the per-name means as headerless CSV (name order) and return the lines read back."""
    target = target or scratch_path(spark, "name-delay-csv")
    means = avg_delay_by_name(*_inputs(spark, folder), year, country)
    write_csv_report(
        means.select("airline_name", double_text("avg_delay_minutes").alias("avg_delay_minutes")),
        ["airline_name", "avg_delay_minutes"],
        ["airline_name"],
        target,
    )
    return read_report_lines(spark, target)


def sort_by_airline_job(spark: SparkSession, folder: str, year: str = "1994", country: str = US) -> DataFrame:
    return sort_by_airline(carrier_delay_means(*_inputs(spark, folder), year, country))


# Reference SQL (DuckDB dialect) over views named after the tables. These join
# first and aggregate the joined rows, as the results are defined.


def delays_sql(year_filter: str) -> str:
    from runway.plans.flight_rows import COMPLETE_TIMES_SQL, clock_seconds_sql

    sd, sa, ad, aa = (clock_seconds_sql(c) for c in ("sched_dep", "sched_arr", "actual_dep", "actual_arr"))
    return f"""
delays AS (
  SELECT flight_id, carrier_code, flight_date, origin, {sd} AS sched_dep_s,
         1000 * (greatest(({ad}) - ({sd}), 0) + greatest(({aa}) - ({sa}), 0)) AS delay_ms
  FROM flights
  WHERE {year_filter} AND {COMPLETE_TIMES_SQL}
)"""


YEAR_1994 = "contains(flight_date, '1994')"
US_AIRLINES_SQL = "(SELECT * FROM airlines WHERE country = 'United States')"

FLIGHT_DELAY_SQL = f"WITH {delays_sql('TRUE')}\nSELECT flight_id, carrier_code, CAST(delay_ms AS BIGINT) AS delay_ms FROM delays"

JOIN_AIRLINE_DELAYS_SQL = f"""WITH {delays_sql(YEAR_1994)}
SELECT d.carrier_code, a.airline_name, CAST(d.delay_ms AS BIGINT) AS delay_ms
FROM delays d JOIN {US_AIRLINES_SQL} a ON a.carrier_code = d.carrier_code
"""

MEAN_DELAY_BY_CODE_SQL = f"""WITH {delays_sql(YEAR_1994)}
SELECT d.carrier_code, max(coalesce(a.airline_name, '')) AS airline_name,
       CAST(sum(d.delay_ms) AS DOUBLE) / count(*) / 60000.0 AS avg_delay_minutes
FROM delays d JOIN {US_AIRLINES_SQL} a ON a.carrier_code = d.carrier_code
GROUP BY d.carrier_code
"""

AVG_DELAY_BY_CARRIER_SQL = f"""
SELECT airline_name, avg_delay_minutes FROM ({MEAN_DELAY_BY_CODE_SQL}) m
ORDER BY airline_name, carrier_code
"""

MEAN_DELAY_BY_NAME_SQL = f"""WITH {delays_sql(YEAR_1994)}
SELECT coalesce(a.airline_name, '') AS airline_name,
       CAST(sum(d.delay_ms) AS DOUBLE) / count(*) / 60000.0 AS avg_delay_minutes
FROM delays d JOIN {US_AIRLINES_SQL} a ON a.carrier_code = d.carrier_code
GROUP BY 1
"""

AVG_DELAY_BY_NAME_SQL = MEAN_DELAY_BY_NAME_SQL

SORT_BY_AIRLINE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY airline_name, carrier_code) AS INTEGER) AS position,
       carrier_code, airline_name, avg_delay_minutes
FROM ({MEAN_DELAY_BY_CODE_SQL}) m
"""

AVG_DELAY_BY_CARRIER_BY_YEAR_SQL = f"""WITH years AS (SELECT CAST(range AS VARCHAR) AS year FROM range(1990, 2005)),
{delays_sql("EXISTS (SELECT 1 FROM (SELECT CAST(range AS VARCHAR) AS y FROM range(1990, 2005)) yy WHERE contains(flight_date, yy.y))")}
SELECT y.year, d.carrier_code, max(coalesce(a.airline_name, '')) AS airline_name,
       CAST(sum(d.delay_ms) AS DOUBLE) / count(*) / 60000.0 AS avg_delay_minutes
FROM delays d
JOIN years y ON contains(d.flight_date, y.year)
JOIN {US_AIRLINES_SQL} a ON a.carrier_code = d.carrier_code
GROUP BY 1, 2
"""


def java_double_sql(x: str) -> str:
    """DuckDB expression writing double ``x`` in Java's ``Double.toString`` layout.

    DuckDB's cast yields the shortest round-trip digits, plain between 10^-3 and
    10^7 (where both layouts agree), so only the E notation is rebuilt from them.
    """
    s = f"CAST(abs({x}) AS VARCHAR)"
    mant = f"split_part({s}, 'e', 1)"
    exp_sci = f"CAST(split_part({s}, 'e', 2) AS INTEGER)"
    ip = f"split_part({s}, '.', 1)"
    fp = f"split_part({s}, '.', 2)"
    digits = (
        f"CASE WHEN contains({s}, 'e') THEN replace({mant}, '.', '') "
        f"WHEN {ip} <> '0' THEN {ip} || {fp} ELSE ltrim({fp}, '0') END"
    )
    exp10 = (
        f"CASE WHEN contains({s}, 'e') THEN {exp_sci} "
        f"WHEN {ip} <> '0' THEN length({ip}) - 1 "
        f"ELSE -(length({fp}) - length(ltrim({fp}, '0')) + 1) END"
    )
    sig = f"coalesce(nullif(rtrim({digits}, '0'), ''), '0')"
    sci = (
        f"substr({sig}, 1, 1) || '.' || coalesce(nullif(substr({sig}, 2), ''), '0') "
        f"|| 'E' || CAST({exp10} AS VARCHAR)"
    )
    return (
        f"(CASE WHEN {x} < 0 THEN '-' ELSE '' END || "
        f"CASE WHEN {x} = 0 OR (abs({x}) >= 0.001 AND abs({x}) < 10000000) THEN {s} ELSE {sci} END)"
    )


def csv_field_sql(x: str) -> str:
    """DuckDB expression: text field as written by the CSV sink (quoted when needed)."""
    v = f"coalesce({x}, '')"
    return (
        f"CASE WHEN contains({v}, ',') OR contains({v}, '\"') OR contains({v}, chr(10)) OR contains({v}, chr(13)) "
        f"THEN '\"' || replace({v}, '\"', '\"\"') || '\"' ELSE {v} END"
    )


FORMAT_TSV_LINE_SQL = f"""
SELECT carrier_code, coalesce(airline_name, '') || chr(9) || {java_double_sql('avg_delay_minutes')} AS line
FROM ({MEAN_DELAY_BY_CODE_SQL}) m
"""

SINK_FORMATTED_TEXT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY airline_name, carrier_code) AS INTEGER) AS line_no,
       coalesce(airline_name, '') || chr(9) || {java_double_sql('avg_delay_minutes')} AS line
FROM ({MEAN_DELAY_BY_CODE_SQL}) m
"""

SINK_CSV_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY airline_name) AS INTEGER) AS line_no,
       {csv_field_sql('airline_name')} || ',' || {java_double_sql('avg_delay_minutes')} AS line
FROM ({MEAN_DELAY_BY_NAME_SQL}) m
"""

AVG_DELAY_BY_ORIGIN_SQL = f"""WITH {delays_sql(YEAR_1994)}
SELECT coalesce(origin, '') AS origin, count(*) AS flights,
       CAST(sum(delay_ms) AS DOUBLE) / count(*) / 60000.0 AS avg_delay_minutes
FROM delays GROUP BY 1
"""

AVG_DELAY_BY_DEPARTURE_HOUR_SQL = f"""WITH {delays_sql(YEAR_1994)}
SELECT CAST(floor(CAST(sched_dep_s AS DOUBLE) / 3600) AS BIGINT) AS hour, count(*) AS flights,
       CAST(sum(delay_ms) AS DOUBLE) / count(*) / 60000.0 AS avg_delay_minutes
FROM delays GROUP BY 1
"""

DELAY_DISTRIBUTION_BY_CARRIER_SQL = f"""WITH {delays_sql(YEAR_1994)},
per_code AS (
  SELECT carrier_code, count(*) AS flights,
         count(*) FILTER (WHERE delay_ms = 0) AS on_time,
         count(*) FILTER (WHERE delay_ms > 0 AND delay_ms <= 900000) AS up_to_15,
         count(*) FILTER (WHERE delay_ms > 900000 AND delay_ms <= 3600000) AS up_to_60,
         count(*) FILTER (WHERE delay_ms > 3600000) AS over_60
  FROM delays GROUP BY carrier_code
)
SELECT p.carrier_code, n.airline_name, p.flights, p.on_time, p.up_to_15, p.up_to_60, p.over_60
FROM per_code p
JOIN (SELECT carrier_code, max(coalesce(airline_name, '')) AS airline_name
      FROM {US_AIRLINES_SQL} a GROUP BY carrier_code) n ON n.carrier_code = p.carrier_code
"""
