"""What flights that are delivered late do to yearly figures.

* ``late_rows_by_year``: how many of each year's rows came late.
* ``delay_revisions``: how each delivery changed the yearly mean delays. Totals are stored per
  delivery, so a new one is added without reading the flights of earlier ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runway.functions.delay import delay_ms, mean_minutes
from runway.operators.aggregates import delay_totals
from runway.operators.filters import filter_complete_times
from runway.plans.airports import DATA_YEARS, each_year, years_in
from runway.plans.delays import delays_sql
from runway.session import scratch_path
from runway.sources import tables
from runway.sources.versions import complete_versions, next_version

BODY_END = "2004-12-31"  # last day on which flights were delivered in order of their dates


def late_rows_by_year(
    flights: DataFrame, receipts: DataFrame, body_end: str = BODY_END, years: Sequence[str] = DATA_YEARS
) -> DataFrame:
    """``year, flight_rows, late_rows, late_share`` for each year that flight dates contain.

    A row is late if its flight was first received after ``body_end``. Both tables grow with the
    flights, so of the receipts only the ids of late ones take part in the join, and of the
    flights the id and the year. Rows are counted in every task before anything else is shuffled.
    """
    late = receipts.where(F.col("received_on") > body_end).select("flight_id").distinct()
    dated = flights.select("flight_id", years_in("flight_date", years).alias("years")).where("years <> ''")
    counted = (
        dated.join(late.withColumn("late", F.lit(1)), "flight_id", "left")
        .groupBy("years")
        .agg(F.count("*").alias("flight_rows"), F.count("late").alias("late_rows"))
    )
    return (
        counted.select(each_year("years").alias("year"), "flight_rows", "late_rows")
        .groupBy("year")
        .agg(F.sum("flight_rows").alias("flight_rows"), F.sum("late_rows").alias("late_rows"))
        .withColumn("late_share", F.col("late_rows") / F.col("flight_rows"))
    )


VERSION = "deliveries-"
TOTALS_SCHEMA = "delivered_on string, years string, carrier_code string, total_ms bigint, flights bigint"


def with_delivery(flights: DataFrame, receipts: DataFrame, body_end: str = BODY_END) -> DataFrame:
    """Add ``delivered_on`` to flights: the day of their receipt if it is after ``body_end``, else that day.

    Flights without a receipt or with an unknown day belong to the first delivery, too.
    """
    late = receipts.where(F.col("received_on") > body_end).groupBy("flight_id").agg(F.min("received_on").alias("late_on"))
    return flights.join(late, "flight_id", "left").select(
        *[flights[name] for name in flights.columns], F.coalesce("late_on", F.lit(body_end)).alias("delivered_on")
    )


def add_deliveries(delivered: DataFrame, target: str, years: Sequence[str] = DATA_YEARS) -> str:
    """Add the delay totals of whole deliveries, flights with ``delivered_on``, to those in ``target``.

    A delivery that is there already is replaced, so adding it twice changes nothing. Flights
    without a carrier code or a year are summed up as well: their times are read like all others,
    and an unreadable one fails the job.
    """
    qualifying = filter_complete_times(delivered).select(
        "delivered_on",
        years_in("flight_date", years).alias("years"),
        "carrier_code",
        delay_ms().alias("delay_ms"),
    )
    totals = delay_totals(qualifying, ("delivered_on", "years", "carrier_code"))
    totals.write.parquet(next_version(delivered.sparkSession, target, VERSION))
    return target


def read_totals(spark: SparkSession, target: str) -> DataFrame:
    """``delivered_on, years, carrier_code, total_ms, flights`` of every delivery as last added."""
    stored = spark.read.schema(TOTALS_SCHEMA).parquet(*complete_versions(spark, target, VERSION))
    versioned = stored.withColumn("version", F.regexp_extract(F.col("_metadata.file_path"), f"/({VERSION}[0-9]+)", 1))
    newest = versioned.groupBy("delivered_on").agg(F.max("version").alias("version"))
    return versioned.join(newest, ["delivered_on", "version"], "left_semi").drop("version")


def delay_revisions(totals: DataFrame) -> DataFrame:
    """``year, carrier_code, delivered_on, new_flights, flights, avg_delay_minutes`` from stored totals.

    One row for each delivery that brought qualifying flights of the year and carrier:
    ``new_flights`` are those, ``flights`` and the mean cover all up to it.
    """
    single = (
        totals.where("carrier_code <> ''")
        .select(each_year("years").alias("year"), "carrier_code", "delivered_on", "total_ms", "flights")
        .where("year <> ''")
        .groupBy("year", "carrier_code", "delivered_on")
        .agg(F.sum("total_ms").alias("total_ms"), F.sum("flights").alias("new_flights"))
    )
    so_far = Window.partitionBy("year", "carrier_code").orderBy("delivered_on")
    flights = F.sum("new_flights").over(so_far)
    return single.select(
        "year",
        "carrier_code",
        "delivered_on",
        "new_flights",
        flights.alias("flights"),
        mean_minutes(F.sum("total_ms").over(so_far), flights).alias("avg_delay_minutes"),
    )


def delay_revisions_job(
    spark: SparkSession, folder: str, body_end: str = BODY_END, target: str | None = None
) -> DataFrame:
    """Add the first delivery, then the later ones, and list what each revised."""
    target = target or scratch_path(spark, "delay-totals")
    delivered = with_delivery(tables.flights(spark, folder), tables.flight_receipts(spark, folder), body_end)
    first = F.col("delivered_on") == body_end
    for part in (delivered.where(first), delivered.where(~first)):
        add_deliveries(part, target)
    return delay_revisions(read_totals(spark, target))


def late_rows_by_year_job(spark: SparkSession, folder: str, body_end: str = BODY_END) -> DataFrame:
    return late_rows_by_year(tables.flights(spark, folder), tables.flight_receipts(spark, folder), body_end)


# Reference SQL (DuckDB dialect) over views named after the tables.

LATE_ROWS_BY_YEAR_SQL = f"""
SELECT y.year, count(*) AS flight_rows,
       count(*) FILTER (r.received_on > '{BODY_END}') AS late_rows, late_rows / flight_rows AS late_share
FROM flights f
JOIN (SELECT CAST(range AS VARCHAR) AS year FROM range(1990, 2005)) y ON contains(f.flight_date, y.year)
LEFT JOIN flight_receipts r USING (flight_id)
GROUP BY 1
"""

DELAY_REVISIONS_SQL = f"""WITH {delays_sql("TRUE")},
delivered AS (
  SELECT y.year, d.carrier_code, greatest(coalesce(r.received_on, ''), '{BODY_END}') AS delivered_on,
         sum(d.delay_ms) AS total_ms, count(*) AS new_flights
  FROM delays d
  JOIN (SELECT CAST(range AS VARCHAR) AS year FROM range(1990, 2005)) y ON contains(d.flight_date, y.year)
  LEFT JOIN flight_receipts r USING (flight_id)
  WHERE d.carrier_code <> ''
  GROUP BY 1, 2, 3
)
SELECT year, carrier_code, delivered_on, new_flights, CAST(sum(new_flights) OVER so_far AS BIGINT) AS flights,
       CAST(sum(total_ms) OVER so_far AS DOUBLE) / sum(new_flights) OVER so_far / 60000.0 AS avg_delay_minutes
FROM delivered WINDOW so_far AS (PARTITION BY year, carrier_code ORDER BY delivered_on)
"""
