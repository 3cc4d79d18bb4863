"""Importance of airports in the route network (PageRank).

An airport matters more the more flights reach it from airports that matter. Flights are counted
per route first, so each round of the iteration works on routes and airports, not on flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.functions.clock import is_present
from runway.operators.filters import filter_departed
from runway.session import checkpoint_root
from runway.sources import tables

DAMPING = 0.85
TOLERANCE = 1e-4  # relative error of each score, at most


def route_shares(flights: DataFrame) -> DataFrame:
    """``origin, destination, share``: of each airport's departed flights, the share of each route."""
    routes = (
        filter_departed(flights)
        .where(is_present("origin") & is_present("destination"))
        .groupBy("origin", "destination")
        .agg(F.count("*").alias("flights"))
    )
    totals = routes.groupBy("origin").agg(F.sum("flights").alias("total"))
    return routes.join(totals, "origin").select("origin", "destination", (F.col("flights") / F.col("total")).alias("share"))


def airport_importance(flights: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``airport, score`` of every airport with a departed flight to or from it; scores sum to 1.

    In each round an airport passes its score on along its routes, and every airport gets the same
    small part of what is left; that of airports without departures is dealt out evenly too. A
    round brings the scores nearer to the exact ones at least by the factor ``damping``. So the
    last change tells how far off they can be, and the rounds end when no score can be off by more
    than ``tolerance`` of itself.
    """
    checkpoint_root(flights.sparkSession)
    shares = route_shares(flights).checkpoint()
    airports = shares.select("origin").union(shares.select("destination")).distinct().toDF("airport").checkpoint()
    count = airports.count()
    scores = airports.withColumn("score", F.lit(1.0) / max(count, 1))
    change = 1.0 if count else 0.0
    while change * damping / (1 - damping) > tolerance * (1 - damping) / max(count, 1):
        passed = scores.join(shares, scores.airport == shares.origin).groupBy("destination").agg(
            F.sum(F.col("score") * F.col("share")).alias("passed")
        )
        moved = scores.join(passed, F.col("airport") == F.col("destination"), "left").select(
            "airport", "score", F.coalesce("passed", F.lit(0.0)).alias("passed")
        )
        moved = moved.checkpoint()
        kept_back = 1 - moved.agg(F.sum("passed")).first()[0]
        score = F.lit((1 - damping + damping * kept_back) / count) + damping * F.col("passed")
        change = moved.agg(F.sum(F.abs(score - F.col("score")))).first()[0]
        scores = moved.select("airport", score.alias("score"))
    return scores


def airport_importance_job(spark: SparkSession, folder: str) -> DataFrame:
    return airport_importance(tables.flights(spark, folder))
