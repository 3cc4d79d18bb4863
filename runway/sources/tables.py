"""Parquet tables of the on-time data set.

Every field but ``flight_id`` is text, exactly as delivered: dates and clock times
are strings, a missing value is ``''`` or null. Readers return the tables
unchanged; column pruning and filters reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLIGHTS = "flights"
FLIGHT_RECEIPTS = "flight_receipts"
AIRLINES = "airlines"
AIRCRAFTS = "aircrafts"
FLIGHT_LINES = "flight_lines"
DIMENSION_LINES = "dimension_lines"

# File names of the two dimension files inside the dimension_lines table.
AIRLINES_FILE = "ontime_airlines.csv"
AIRCRAFTS_FILE = "ontime_aircrafts.csv"


_LINES = "file_name string, line_no bigint, line string"

# Column names and types of the tables; given to the reader so that no job is run
# to infer them from the files.
SCHEMAS = {
    FLIGHTS: (
        "flight_id bigint, carrier_code string, flight_number string, flight_date string, "
        "origin string, destination string, tail_number string, sched_dep string, "
        "sched_arr string, actual_dep string, actual_arr string, distance string"
    ),
    FLIGHT_RECEIPTS: "flight_id bigint, received_on string",
    AIRLINES: "carrier_code string, airline_name string, country string",
    AIRCRAFTS: (
        "tail_number string, aircraft_type string, manufacturer string, issue_date string, "
        "model string, status string, engine_type string, engine_count string, year_built string"
    ),
    FLIGHT_LINES: _LINES,
    DIMENSION_LINES: _LINES,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its known schema (inferred for other names)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def flights(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FLIGHTS)


def flight_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """The day on which each flight was first delivered: ``flight_id, received_on``."""
    return read_table(spark, folder, FLIGHT_RECEIPTS)


def airlines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, AIRLINES)


def aircrafts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, AIRCRAFTS)


def flight_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw flight file lines: ``file_name``, 1-based ``line_no``, ``line``."""
    return read_table(spark, folder, FLIGHT_LINES)


def dimension_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of the airline and aircraft files, laid out as ``flight_lines``."""
    return read_table(spark, folder, DIMENSION_LINES)
