"""Aggregations.

Two rules keep these cheap at scale:

* The fact table is reduced first, with numeric sums and counts only, so Spark
  runs a hash aggregate with a map-side partial step. A hot key (a hub airport, a
  big carrier, a busy tail) is combined inside every map task before the shuffle,
  so no single task receives a third of the rows.
* Text-valued results (the greatest airline name, the credited airline of a tail)
  are computed after the reduction, on data bounded by the dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runway.functions.delay import mean_minutes
from runway.functions.text import or_empty


def count_by_airport(flights: DataFrame) -> DataFrame:
    """``origin, departures``: rows per origin airport (null origin read as ``''``)."""
    return (
        flights.groupBy(or_empty("origin").alias("origin"))
        .agg(F.count(F.lit(1)).alias("departures"))
    )


def delay_totals(delays: DataFrame, keys: tuple[str, ...] = ("carrier_code",)) -> DataFrame:
    """``keys..., total_ms, flights``: exact integer sum and count of ``delay_ms``."""
    return delays.groupBy(*keys).agg(
        F.sum("delay_ms").alias("total_ms"), F.count(F.lit(1)).alias("flights")
    )


def mean_delay_by_code(joined: DataFrame) -> DataFrame:
    """``carrier_code, airline_name, avg_delay_minutes`` from joined delay rows.

    The name is the code's greatest (null read as ``''``). Duplicated airline rows of
    a code multiply its sum and count alike, so its mean is unchanged.
    """
    per_name = delay_totals(
        joined.select("carrier_code", or_empty("airline_name").alias("airline_name"), "delay_ms"),
        ("carrier_code", "airline_name"),
    )
    return per_name.groupBy("carrier_code").agg(
        F.max("airline_name").alias("airline_name"),
        mean_minutes(F.sum("total_ms"), F.sum("flights")).alias("avg_delay_minutes"),
    )


def mean_delay_by_name(joined: DataFrame) -> DataFrame:
    """``airline_name, avg_delay_minutes`` from joined delay rows, codes pooled by name."""
    totals = delay_totals(
        joined.select(or_empty("airline_name").alias("airline_name"), "delay_ms"),
        ("airline_name",),
    )
    return totals.select(
        "airline_name", mean_minutes(F.col("total_ms"), F.col("flights")).alias("avg_delay_minutes")
    )


def tail_pair_counts(flights: DataFrame) -> DataFrame:
    """``carrier_code, tail_number, n``: flights rows per carrier and tail.

    This is the only step that reads the fact table for the aircraft jobs; its
    output is bounded by the tails in service times the carriers flying each.
    """
    return flights.groupBy(
        or_empty("carrier_code").alias("carrier_code"), or_empty("tail_number").alias("tail_number")
    ).agg(F.count(F.lit(1)).alias("n"))


def airline_keys(airlines: DataFrame, country: str | None = None) -> DataFrame:
    """Airline rows with null text read as ``''``, optionally of one country only."""
    if country is not None:
        airlines = airlines.where(F.col("country") == country)
    return airlines.select(
        or_empty("carrier_code").alias("carrier_code"),
        or_empty("airline_name").alias("airline_name"),
        or_empty("country").alias("country"),
    )


def aircraft_keys(aircrafts: DataFrame) -> DataFrame:
    """Aircraft rows reduced to tail, manufacturer and model, null read as ``''``."""
    return aircrafts.select(
        or_empty("tail_number").alias("tail_number"),
        or_empty("manufacturer").alias("manufacturer"),
        or_empty("model").alias("model"),
    )


def count_by_tail(
    flights: DataFrame, airlines: DataFrame, aircrafts: DataFrame, country: str | None = None
) -> DataFrame:
    """Pooled flights per tail, credited to one airline, country, manufacturer and model.

    Every flights row joins each airline row of its code (of ``country`` only, when
    given) and each aircraft row of its tail. ``flights`` counts the joined rows of
    the tail over all carriers. The credit goes to the joined rows of the carrier
    with most flights rows for the tail; among those, the greatest
    ``(airline_name, country, manufacturer, model)``.

    Output: ``tail_number, airline_name, country, manufacturer, model, flights``.
    """
    pairs = tail_pair_counts(flights)
    joined = pairs.join(airline_keys(airlines, country), "carrier_code").join(
        aircraft_keys(aircrafts), "tail_number"
    )
    credit = F.struct("n", "airline_name", "country", "manufacturer", "model")
    per_tail = joined.groupBy("tail_number").agg(
        F.sum("n").alias("flights"), F.max(credit).alias("credit")
    )
    return per_tail.select(
        "tail_number",
        F.col("credit.airline_name").alias("airline_name"),
        F.col("credit.country").alias("country"),
        F.col("credit.manufacturer").alias("manufacturer"),
        F.col("credit.model").alias("model"),
        F.col("flights").cast("bigint").alias("flights"),
    )


def collect_ranked_models(ranked: DataFrame, group: tuple[str, ...] = ("airline_name",)) -> DataFrame:
    """One list of ``(manufacturer, model, flights)`` per group, in rank order.

    Groups hold at most k ranked rows, so the lists stay small.
    """
    entry = F.struct("rank", "manufacturer", "model", "flights")
    collected = ranked.groupBy(*group).agg(F.array_sort(F.collect_list(entry)).alias("_entries"))
    models = F.transform(
        "_entries",
        lambda e: F.struct(
            e["manufacturer"].alias("manufacturer"),
            e["model"].alias("model"),
            e["flights"].alias("flights"),
        ),
    )
    return collected.select(*group, models.alias("models"))
