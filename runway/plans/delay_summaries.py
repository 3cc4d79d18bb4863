"""Arrival delays per route for any period, from stored daily summaries.

A summary holds the number of flights of a route on a day and a quantile sketch of their delays.
Sketches merge, so the quantiles of a period need its summaries only, never the flights again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.functions.clock import DAY_S, is_present, readable_seconds, shortest_way
from runway.functions.dates import real_day
from runway.session import scratch_path
from runway.sources import tables
from runway.sources.versions import newest_complete, next_version

VERSION = "summaries-"
SUMMARY_SCHEMA = "origin string, destination string, day date, flights bigint, delays binary, year int"
# Size of a sketch. Up to so many delays are kept exactly; beyond, ranks are off by less than 0.5 %
# of the flights in 99 of 100 cases.
SKETCH_SIZE = 800
FLIGHTS_PER_TASK = 400_000  # about what one task holds in memory to drop copies


def arrival_delays(flights: DataFrame) -> DataFrame:
    """``flight_id, origin, destination, day, delay_s`` of flights with a route, a real date and both arrivals.

    The delay, negative for early arrivals, is the shortest way round the clock. Arrival times
    must lie from 0 to 24 hours.
    """
    present = is_present("flight_date")
    for name in ("origin", "destination", "sched_arr", "actual_arr"):
        present &= is_present(name)
    clock = F.struct(*[readable_seconds(name).alias(name) for name in ("sched_arr", "actual_arr")])
    read = flights.where(present).select(
        "flight_id", "origin", "destination", real_day("flight_date").alias("day"), F.explode(F.array(clock)).alias("clock")
    )
    sched, actual = F.col("clock.sched_arr"), F.col("clock.actual_arr")
    return read.where(F.col("day").isNotNull() & sched.between(0, DAY_S) & actual.between(0, DAY_S)).select(
        "flight_id", "origin", "destination", "day", shortest_way(actual - sched).alias("delay_s")
    )


def summarise_days(flights: DataFrame) -> DataFrame:
    """``origin, destination, day, flights, delays`` per route and day; copies of a flight count once.

    All rows of a route and day meet in one task, where copies go and the rest is summed up; a
    route with a large share of all flights is still spread over its days. The number of tasks
    follows the number of flights. Spark would choose it by the compressed size of the rows, which
    says little about the memory they take.
    """
    route_day = ["origin", "destination", "day"]
    tasks = max(flights.sparkSession.sparkContext.defaultParallelism, flights.count() // FLIGHTS_PER_TASK + 1)
    once = arrival_delays(flights).repartition(tasks, *route_day).dropDuplicates([*route_day, "flight_id"])
    return once.groupBy(*route_day).agg(
        F.count("*").alias("flights"), F.kll_sketch_agg_bigint("delay_s", F.lit(SKETCH_SIZE)).alias("delays")
    )


def store_summaries(flights: DataFrame, target: str) -> str:
    """Write the summaries of all days of ``flights``, divided by year, as the newest version in ``target``."""
    version = next_version(flights.sparkSession, target, VERSION)
    by_year = summarise_days(flights).withColumn("year", F.year("day"))
    by_year.hint("rebalance", F.col("year")).write.partitionBy("year").parquet(version)
    return target


def read_summaries(
    spark: SparkSession, target: str, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """The stored summaries from ``first_day`` to ``last_day``, both included; only their years are read."""
    found = spark.read.schema(SUMMARY_SCHEMA).parquet(newest_complete(spark, target, VERSION))
    if first_day:
        found = found.where((F.col("year") >= first_day.year) & (F.col("day") >= F.lit(first_day)))
    if last_day:
        found = found.where((F.col("year") <= last_day.year) & (F.col("day") <= F.lit(last_day)))
    return found


def route_delay_quantiles(summaries: DataFrame, *period: Column) -> DataFrame:
    """``origin, destination, flights, median_minutes, p90_minutes`` per route, and per ``period`` if given."""
    merged = summaries.groupBy(*period, "origin", "destination").agg(
        F.sum("flights").alias("flights"), F.kll_merge_agg_bigint("delays", F.lit(SKETCH_SIZE)).alias("delays")
    )

    def minutes(share: float) -> Column:
        return F.kll_sketch_get_quantile_bigint("delays", F.lit(share)) / 60

    return merged.withColumns({"median_minutes": minutes(0.5), "p90_minutes": minutes(0.9)}).drop("delays")


def route_delay_quantiles_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store the summaries of all flights, then answer every year and the whole time from them."""
    target = target or scratch_path(spark, "route-days")
    store_summaries(tables.flights(spark, folder), target)
    periods = F.explode(F.array(F.lit("all"), F.col("year").cast("string")))
    found = read_summaries(spark, target).withColumn("period", periods)
    return route_delay_quantiles(found, F.col("period"))
