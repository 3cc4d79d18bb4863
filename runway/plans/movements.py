"""Flights as movements in time: how lateness passes from flight to flight.

The data has clock times only, so the day of each is worked out: a flight departs on its date, its
scheduled arrival is the first one after that, and each actual time is the one nearest to its
schedule. Time zones are ignored. Rows that repeat a flight id are copies of one flight.

* ``aircraft_rotations``: each flight of an aircraft with its next one.
* ``missed_connections``: planned connections at each airport, and those broken by lateness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runway.functions.clock import DAY_S, TIME_COLUMNS, all_present, is_present, readable_seconds, shortest_way
from runway.functions.dates import real_day, real_day_sql
from runway.plans.flight_rows import readable_seconds_sql
from runway.sources import tables

STRETCH_DAYS = 7  # flights of an aircraft that are put in order together


def flight_moments(flights: DataFrame, *keep: str) -> DataFrame:
    """``flight_id, year``, the columns ``keep``, and the four times as seconds since 1970.

    Flights without a real date, or with a time that is missing, unreadable or not from 0 to 24
    hours, are left out.
    """
    times = {name: readable_seconds(name).alias(name) for name in TIME_COLUMNS}
    # As the only element of an array, the times are worked out once and not in every place of use.
    clock = F.explode(F.array(F.struct(real_day("flight_date").alias("day"), *times.values())))
    read = flights.where(is_present("flight_date") & all_present(*TIME_COLUMNS)).select("flight_id", *keep, clock.alias("clock"))
    usable = F.col("clock.day").isNotNull()
    for name in times:
        usable &= F.col(f"clock.{name}").between(0, DAY_S)
    sched_dep, sched_arr, actual_dep, actual_arr = (F.col(f"clock.{name}") for name in times)
    departure = F.unix_date("clock.day").cast("bigint") * DAY_S + sched_dep
    arrival = departure + F.pmod(sched_arr - sched_dep, F.lit(DAY_S))
    return read.where(usable).select(
        "flight_id",
        F.year("clock.day").cast("string").alias("year"),
        *keep,
        departure.alias("sched_dep"),
        arrival.alias("sched_arr"),
        (departure + shortest_way(actual_dep - sched_dep)).alias("actual_dep"),
        (arrival + shortest_way(actual_arr - sched_arr)).alias("actual_arr"),
    )


def aircraft_rotations(flights: DataFrame, stretch_days: int = STRETCH_DAYS) -> DataFrame:
    """``flight_id, next_flight_id, ground_minutes, passed_on_minutes`` of each flight that has a next one.

    The next flight is that of the same tail with the next scheduled departure (ties by flight
    id), whatever the airports. ``ground_minutes`` lie between arrival and next departure,
    negative if the two overlap. ``passed_on_minutes`` is how late the aircraft arrived for its
    next departure, as far as that was late as well.

    Flights are ordered within stretches of a few days, so that no task gets all flights of a tail
    that holds a large share of them. Of each stretch, only the first and last flight are then
    put in order over all stretches of the tail.
    """
    timed = flight_moments(flights.where(is_present("tail_number")), "tail_number")
    stretch = F.floor(F.col("sched_dep") / (stretch_days * DAY_S)).alias("stretch")
    rows = timed.select("tail_number", stretch, "flight_id", "sched_dep", "actual_dep", "actual_arr")
    in_order = Window.partitionBy("tail_number", "stretch").orderBy("sched_dep", "flight_id")
    departing = F.struct("sched_dep", "flight_id", "actual_dep")
    within = (
        rows.withColumn("before", F.lag("flight_id").over(in_order))
        .where(~F.col("before").eqNullSafe(F.col("flight_id")))  # copies
        .select("flight_id", "actual_arr", F.lead(departing).over(in_order).alias("next"))
    )
    ends = rows.groupBy("tail_number", "stretch").agg(
        F.min(departing).alias("first"), F.max(F.struct("sched_dep", "flight_id", "actual_arr")).alias("last")
    )
    stretches = Window.partitionBy("tail_number").orderBy("stretch")
    across = ends.select("last.flight_id", "last.actual_arr", F.lead("first").over(stretches).alias("next"))
    late_until = F.least("actual_arr", "next.actual_dep")
    return (
        within.union(across)
        .where("next IS NOT NULL")
        .select(
            "flight_id",
            F.col("next.flight_id").alias("next_flight_id"),
            ((F.col("next.actual_dep") - F.col("actual_arr")) / 60).alias("ground_minutes"),
            (F.greatest(late_until - F.col("next.sched_dep"), F.lit(0)) / 60).alias("passed_on_minutes"),
        )
    )


def missed_connections(flights: DataFrame, shortest: int = 30, longest: int = 180) -> DataFrame:
    """``year, airport, connections, missed, missed_share`` of every airport where flights connect.

    Two flights connect if the second is scheduled to leave the airport ``shortest`` to
    ``longest`` minutes after the first is to arrive there. The connection is missed if fewer than
    ``shortest`` minutes are left in fact. ``year`` is that of the first flight's date.

    Flights that share an airport and both times are counted before they meet, and they meet by
    airport and time slot. A hub's flights are thereby spread over its slots, and a slot has no
    more pairs than different times.
    """
    timed = flight_moments(flights, "origin", "destination").dropDuplicates(["flight_id"])
    slot_s = max((longest - shortest) * 60, 3600)

    def slot(moment: Column) -> Column:
        return F.floor(moment / slot_s)

    earliest, latest = (F.col("sched_arr") + minutes * 60 for minutes in (shortest, longest))
    arrivals = (
        timed.where(is_present("destination"))
        .groupBy("year", F.col("destination").alias("airport"), "sched_arr", "actual_arr")
        .agg(F.count("*").alias("arriving"))
        .withColumn("slot", F.explode(F.sequence(slot(earliest), slot(latest))))
    )
    departures = (
        timed.where(is_present("origin"))
        .groupBy(F.col("origin").alias("airport"), "sched_dep", "actual_dep")
        .agg(F.count("*").alias("departing"))
        .withColumn("slot", slot(F.col("sched_dep")))
    )
    pairs = F.col("arriving") * F.col("departing")
    too_late = F.col("actual_dep") < F.col("actual_arr") + shortest * 60
    return (
        arrivals.join(departures, ["airport", "slot"])
        .where(F.col("sched_dep").between(earliest, latest))
        .groupBy("year", "airport")
        .agg(F.sum(pairs).alias("connections"), F.sum(F.when(too_late, pairs).otherwise(0)).alias("missed"))
        .withColumn("missed_share", F.col("missed") / F.col("connections"))
    )


def aircraft_rotations_job(spark: SparkSession, folder: str) -> DataFrame:
    return aircraft_rotations(tables.flights(spark, folder))


def missed_connections_job(spark: SparkSession, folder: str, shortest: int = 30, longest: int = 180) -> DataFrame:
    return missed_connections(tables.flights(spark, folder), shortest, longest)


# Reference SQL (DuckDB dialect) over a view named after the table.


def shortest_way_sql(seconds: str) -> str:
    """DuckDB expression: ``seconds`` moved by whole days to above -12 up to 12 hours."""
    half = DAY_S // 2
    return f"({half} - ((({half} - ({seconds})) % {DAY_S}) + {DAY_S}) % {DAY_S})"


FLIGHT_MOMENTS_SQL = f"""
read AS (
  SELECT DISTINCT ON (flight_id) flight_id, origin, destination, tail_number, {real_day_sql('flight_date')} AS day,
         {', '.join(f'{readable_seconds_sql(c)} AS {c}' for c in TIME_COLUMNS)}
  FROM flights
), moments AS (
  SELECT flight_id, origin, destination, tail_number, CAST(year(day) AS VARCHAR) AS year,
         epoch(day)::BIGINT + sched_dep AS dep,
         dep + ((sched_arr - sched_dep) % {DAY_S} + {DAY_S}) % {DAY_S} AS arr,
         dep + {shortest_way_sql('actual_dep - sched_dep')} AS dep_in_fact,
         arr + {shortest_way_sql('actual_arr - sched_arr')} AS arr_in_fact
  FROM read
  WHERE day IS NOT NULL AND {' AND '.join(f'{c} BETWEEN 0 AND {DAY_S}' for c in TIME_COLUMNS)}
)"""

AIRCRAFT_ROTATIONS_SQL = f"""WITH {FLIGHT_MOMENTS_SQL}
SELECT flight_id, next_flight_id, (next_in_fact - arr_in_fact) / 60 AS ground_minutes,
       greatest(least(arr_in_fact, next_in_fact) - next_dep, 0) / 60 AS passed_on_minutes
FROM (
  SELECT *, lead(flight_id) OVER tail AS next_flight_id, lead(dep) OVER tail AS next_dep,
         lead(dep_in_fact) OVER tail AS next_in_fact
  FROM moments WHERE tail_number <> ''
  WINDOW tail AS (PARTITION BY tail_number ORDER BY dep, flight_id)
) WHERE next_flight_id IS NOT NULL
"""

MISSED_CONNECTIONS_SQL = f"""WITH {FLIGHT_MOMENTS_SQL}
SELECT a.year, a.destination AS airport, count(*) AS connections,
       count(*) FILTER (b.dep_in_fact < a.arr_in_fact + 1800) AS missed, missed / connections AS missed_share
FROM moments a JOIN moments b ON a.destination = b.origin AND b.dep BETWEEN a.arr + 1800 AND a.arr + 10800
WHERE a.destination <> ''
GROUP BY 1, 2
"""
