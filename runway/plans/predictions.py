"""Predictions for planning: arrival delays at departure, and monthly departures of a year to come.

Both learn from earlier years only; what happens in the predicted year serves for comparison.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.functions.clock import TIME_COLUMNS, all_present, is_present, readable_seconds, shortest_way
from runway.functions.dates import real_day
from runway.sources import tables

# What is known when a flight departs. Texts count as categories.
FEATURES = ("late_departure", "planned_minutes", "hour", "carrier_code", "origin", "destination")
WEIGHTS = 256  # of the model; categories share them by hash, so their number doesn't matter


def departure_features(flights: DataFrame) -> DataFrame:
    """``flight_id, flight_date``, the features of each flight, and its ``arrival_delay_minutes``.

    Flights with a time that is missing or can't be read are left out, as are copies. Delays and
    durations are moved by whole days to the shortest way round the clock.
    """
    # As the only element of an array, the times are worked out once and not in every place of use.
    clock = F.explode(F.array(F.struct(*[readable_seconds(name).alias(name) for name in TIME_COLUMNS])))
    texts = ("flight_id", "flight_date", "carrier_code", "origin", "destination")
    read = flights.where(all_present(*TIME_COLUMNS)).select(*texts, clock.alias("clock"))
    usable = F.lit(True)
    for name in TIME_COLUMNS:
        usable &= F.col(f"clock.{name}").isNotNull()

    def minutes(later: str, earlier: str) -> Column:
        return shortest_way(F.col(f"clock.{later}") - F.col(f"clock.{earlier}")) / 60

    return (
        read.where(usable)
        .select(
            *texts,
            minutes("actual_dep", "sched_dep").alias("late_departure"),
            minutes("sched_arr", "sched_dep").alias("planned_minutes"),
            F.floor(F.col("clock.sched_dep") / 3600).cast("string").alias("hour"),
            minutes("actual_arr", "sched_arr").alias("arrival_delay_minutes"),
        )
        .dropDuplicates(["flight_id"])
    )


def _dated(years: Sequence[str]) -> Column:
    found = F.lit(False)
    for year in years:
        found |= F.col("flight_date").contains(year)
    return found


def predict_arrival_delay(flights: DataFrame, year: str = "1994", learn_from: Sequence[str] | None = None) -> DataFrame:
    """``flight_id, arrival_delay_minutes, predicted_minutes`` of each usable flight of ``year``.

    A linear model learns from the flights of ``learn_from``, by default the four years before,
    how much of a late start is made up on the way, by airports, carrier and hour. It is fitted in
    one pass: tasks add up products of the features, and only these sums are sent on. Without any
    flight to learn from, a flight is expected to arrive as late as it departed.
    """
    learn_from = learn_from or [str(int(year) - back) for back in range(4, 0, -1)]
    known = departure_features(flights.where(_dated([*learn_from, year])))
    learning, wanted = known.where(_dated(learn_from) & ~_dated([year])), known.where(_dated([year]))
    if learning.isEmpty():
        return wanted.select("flight_id", "arrival_delay_minutes", F.col("late_departure").alias("predicted_minutes"))
    model = Pipeline(
        stages=[
            FeatureHasher(inputCols=list(FEATURES), outputCol="features", numFeatures=WEIGHTS),
            LinearRegression(
                labelCol="arrival_delay_minutes",
                predictionCol="predicted_minutes",
                solver="normal",
                regParam=0.01,
            ),
        ]
    ).fit(learning)
    return model.transform(wanted).select("flight_id", "arrival_delay_minutes", "predicted_minutes")


def forecast_departures(flights: DataFrame, year: str = "2004") -> DataFrame:
    """``origin, month, departures, predicted_departures`` of every airport known before ``year``.

    The forecast takes the departures of the year before, grown as they grew in that year, and
    deals them out by each airport's and each month's share of all earlier departures. These
    shares rest on many flights, so chance in a single month has little effect. Only totals per
    calendar month reach the driver. ``departures`` are those that took place.
    """
    first = int(year)
    departed = flights.where(is_present("actual_dep") & is_present("origin") & is_present("flight_date"))
    counts = (
        departed.select("flight_id", "origin", real_day("flight_date").alias("day"))
        .where(F.col("day").isNotNull() & (F.year("day") <= first))
        .dropDuplicates(["flight_id"])
        .groupBy("origin", F.year("day").alias("year"), F.month("day").alias("month"))
        .agg(F.count("*").alias("departures"))
    )
    earlier = counts.where(F.col("year") < first)
    by_year, by_month = Counter(), Counter()
    for row in earlier.groupBy("year", "month").agg(F.sum("departures").alias("departures")).collect():
        by_year[row["year"]] += row["departures"]
        by_month[row["month"]] += row["departures"]
    total, last, before = by_year.total(), by_year[first - 1], by_year[first - 2]
    expected = last * last / before if last and before else last
    factors = [expected * by_month[month] / total / total if total else 0.0 for month in range(1, 13)]
    months = F.posexplode(F.array(*map(F.lit, factors))).alias("at", "factor")
    airports = earlier.groupBy("origin").agg(F.sum("departures").alias("all")).select("origin", "all", months)
    predicted = airports.select("origin", (F.col("at") + 1).alias("month"), (F.col("all") * F.col("factor")).alias("predicted"))
    found = counts.where(F.col("year") == first).select("origin", "month", "departures")
    return predicted.join(found, ["origin", "month"], "left").select(
        "origin",
        "month",
        F.coalesce("departures", F.lit(0)).alias("departures"),
        F.col("predicted").alias("predicted_departures"),
    )


def predict_arrival_delay_job(spark: SparkSession, folder: str, year: str = "1994") -> DataFrame:
    return predict_arrival_delay(tables.flights(spark, folder), year)


def forecast_departures_job(spark: SparkSession, folder: str, year: str = "2004") -> DataFrame:
    return forecast_departures(tables.flights(spark, folder), year)
