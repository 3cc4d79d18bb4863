"""Jobs over raw comma-separated flight, airline and aircraft files.

Two kinds of input are handled:

* **Lines tables** (``flight_lines``, ``dimension_lines``): one row per physical
  line with its file name and 1-based line number. The scan jobs parse these by
  position and list what they drop.
* **Files on disk**: the report jobs read folders of raw files
  (``runway.sources.files``), parse them by position with the column mask each
  job needs, run the same plan as the table jobs, and write one ordered report
  (``runway.sources.sinks``: a report written again to the same target takes the
  place of the earlier one). Each report job takes its parameters, the input paths
  and the output path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.functions.text import count_line, double_text, mean_line
from runway.plans import aircraft, airports, delays
from runway.sources import positional as pos
from runway.sources import tables
from runway.sources.files import read_lines
from runway.sources.sinks import read_report_lines, write_csv_report, write_text_report

US = "United States"


# Scans of the lines tables.


def scan_flight_lines(lines: DataFrame) -> DataFrame:
    """Masked fields of every usable data line, with ``file_name`` and ``line_no``."""
    return pos.scan_masked(
        pos.data_lines(lines), pos.FLIGHT_POSITIONS, keep=("file_name", "line_no")
    )


def dropped_flight_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, fields`` of the data lines too short for the scan."""
    return pos.short_lines(
        pos.data_lines(lines), pos.FLIGHT_POSITIONS, keep=("file_name", "line_no")
    )


def scan_dimension_file(lines: DataFrame, file_name: str, positions: dict[str, int]) -> DataFrame:
    """``line_no`` and masked fields of one dimension file in a lines table."""
    data = pos.data_lines(pos.file_lines(lines, file_name))
    return pos.scan_masked(data, positions, keep=("line_no",))


def csv_scan_masked_job(spark: SparkSession, folder: str) -> DataFrame:
    return scan_flight_lines(tables.flight_lines(spark, folder))


def csv_drop_invalid_job(spark: SparkSession, folder: str) -> DataFrame:
    return dropped_flight_lines(tables.flight_lines(spark, folder))


def scan_airline_file_job(spark: SparkSession, folder: str) -> DataFrame:
    lines = tables.dimension_lines(spark, folder)
    return scan_dimension_file(lines, tables.AIRLINES_FILE, pos.AIRLINE_POSITIONS)


def scan_aircraft_file_job(spark: SparkSession, folder: str) -> DataFrame:
    lines = tables.dimension_lines(spark, folder)
    return scan_dimension_file(lines, tables.AIRCRAFTS_FILE, pos.AIRCRAFT_POSITIONS)


# Parsed raw files.


def read_flight_file_fields(spark: SparkSession, path: str, fields: tuple[str, ...]) -> DataFrame:
    """Flight files below ``path`` parsed to ``fields``; short lines dropped."""
    return pos.scan_masked(read_lines(spark, path), pos.positions_for(fields, pos.FLIGHT_POSITIONS))


def read_airline_file(spark: SparkSession, path: str) -> DataFrame:
    """``carrier_code, airline_name, country`` of the airline file(s) below ``path``."""
    return pos.scan_masked(read_lines(spark, path), pos.AIRLINE_POSITIONS)


def read_aircraft_file(spark: SparkSession, path: str) -> DataFrame:
    """``tail_number, manufacturer, model`` of the aircraft file(s) below ``path``."""
    return pos.scan_masked(read_lines(spark, path), pos.AIRCRAFT_POSITIONS)


# Report jobs: raw files in, one report out.


def top_airports_report(
    spark: SparkSession, flights_path: str, output_path: str, year: str = "1994", k: int = 3
) -> str:
    """``airport<TAB>count`` lines of the ``k`` busiest airports of ``year``, by rank."""
    flights = read_flight_file_fields(spark, flights_path, pos.AIRPORT_FIELDS)
    top = airports.top_airports(flights, year, k)
    write_text_report(
        top,
        count_line("origin", "departures"),
        [F.col("departures").desc(), F.col("origin").asc()],
        output_path,
    )
    return output_path


def avg_delay_by_carrier_report(
    spark: SparkSession,
    flights_path: str,
    airlines_path: str,
    output_path: str,
    year: str = "1994",
    country: str = US,
) -> str:
    """``name<TAB>mean`` lines per carrier code of ``country``, by name then code."""
    flights = read_flight_file_fields(spark, flights_path, pos.DELAY_FIELDS)
    means = delays.carrier_delay_means(flights, read_airline_file(spark, airlines_path), year, country)
    write_text_report(
        means, mean_line("airline_name", "avg_delay_minutes"), ["airline_name", "carrier_code"], output_path
    )
    return output_path


def avg_delay_by_name_report(
    spark: SparkSession,
    flights_path: str,
    airlines_path: str,
    output_path: str,
    year: str = "1994",
    country: str = US,
) -> str:
    """Headerless CSV ``name,mean`` per airline name of ``country``, by name."""
    flights = read_flight_file_fields(spark, flights_path, pos.DELAY_FIELDS)
    means = delays.avg_delay_by_name(flights, read_airline_file(spark, airlines_path), year, country)
    write_csv_report(
        means.select("airline_name", double_text("avg_delay_minutes").alias("avg_delay_minutes")),
        ["airline_name", "avg_delay_minutes"],
        ["airline_name"],
        output_path,
    )
    return output_path


def _model_report(
    spark: SparkSession,
    ranked_by,
    flights_path: str,
    airlines_path: str,
    aircrafts_path: str,
    output_path: str,
    country: str,
    k: int,
) -> str:
    flights = read_flight_file_fields(spark, flights_path, pos.TAIL_FIELDS)
    ranked = ranked_by(
        flights, read_airline_file(spark, airlines_path), read_aircraft_file(spark, aircrafts_path), country, k
    )
    lines = aircraft.model_list_lines(ranked)
    write_text_report(lines, "line", ["airline_name"], output_path)
    return output_path


def popular_aircraft_types_report(
    spark: SparkSession,
    flights_path: str,
    airlines_path: str,
    aircrafts_path: str,
    output_path: str,
    country: str = US,
    k: int = 5,
) -> str:
    """``name<TAB>[manufacturer model, ...]`` per airline of ``country``: its k most used models."""
    return _model_report(
        spark, aircraft.popular_aircraft_types, flights_path, airlines_path, aircrafts_path, output_path, country, k
    )


def popular_aircraft_types_global_report(
    spark: SparkSession,
    flights_path: str,
    airlines_path: str,
    aircrafts_path: str,
    output_path: str,
    country: str = US,
    k: int = 5,
) -> str:
    """As :func:`popular_aircraft_types_report`, tails counted over every country."""
    return _model_report(
        spark,
        aircraft.popular_aircraft_types_global,
        flights_path,
        airlines_path,
        aircrafts_path,
        output_path,
        country,
        k,
    )


def busiest_aircraft_report(
    spark: SparkSession,
    flights_path: str,
    airlines_path: str,
    aircrafts_path: str,
    output_path: str,
    country: str = US,
    k: int = 5,
) -> str:
    """``name<TAB>[manufacturer model, ...]`` of each airline's k busiest tails."""
    return _model_report(
        spark, aircraft.busiest_aircraft, flights_path, airlines_path, aircrafts_path, output_path, country, k
    )


# Reference SQL (DuckDB dialect) over the lines tables.


def split_fields_sql(line: str = "line") -> str:
    return f"string_split({line}, ',')"


def scan_lines_sql(table: str, positions: dict[str, int], keep: str, where: str = "TRUE") -> str:
    """DuckDB query parsing a lines table by position, dropping headers and short lines."""
    needed = max(positions.values()) + 1
    cols = ", ".join(f"f[{p + 1}] AS {name}" for name, p in positions.items())
    return f"""
SELECT {keep}, {cols} FROM (
  SELECT *, {split_fields_sql()} AS f FROM {table} WHERE line_no <> 1 AND {where}
) s WHERE len(f) >= {needed}
"""


CSV_SCAN_MASKED_SQL = scan_lines_sql("flight_lines", pos.FLIGHT_POSITIONS, "file_name, line_no")

CSV_DROP_INVALID_SQL = """
SELECT file_name, line_no, CAST(len(string_split(line, ',')) AS INTEGER) AS fields
FROM flight_lines WHERE line_no <> 1 AND len(string_split(line, ',')) < 11
"""

SCAN_AIRLINE_FILE_SQL = scan_lines_sql(
    "dimension_lines", pos.AIRLINE_POSITIONS, "line_no", f"file_name = '{tables.AIRLINES_FILE}'"
)

SCAN_AIRCRAFT_FILE_SQL = scan_lines_sql(
    "dimension_lines", pos.AIRCRAFT_POSITIONS, "line_no", f"file_name = '{tables.AIRCRAFTS_FILE}'"
)


# The reports that are published together, by the name of their folder in the target.
PUBLISHED = ("airports", "delays", "aircraft")


def publish_reports(
    spark: SparkSession,
    flights_path: str,
    airlines_path: str,
    aircrafts_path: str,
    target: str,
    year: str = "1994",
    country: str = US,
    airport_count: int = 3,
    model_count: int = 5,
) -> str:
    """Write the airport, delay and aircraft reports of ``year`` to a fixed ``target``.

    Meant to run again and again: each report takes the place of the one that an earlier run
    left there. If a run fails, the reports it had not finished keep their earlier contents.
    """
    airports_out, delays_out, aircraft_out = (f"{target.rstrip('/')}/{name}" for name in PUBLISHED)
    top_airports_report(spark, flights_path, airports_out, year, airport_count)
    avg_delay_by_carrier_report(spark, flights_path, airlines_path, delays_out, year, country)
    popular_aircraft_types_report(
        spark, flights_path, airlines_path, aircrafts_path, aircraft_out, country, model_count
    )
    return target


def read_published(spark: SparkSession, target: str) -> DataFrame:
    """``report, line_no, line`` of the published reports as a reader finds them now."""
    parts = [
        read_report_lines(spark, f"{target.rstrip('/')}/{name}").select(F.lit(name).alias("report"), "line_no", "line")
        for name in PUBLISHED
    ]
    return parts[0].union(parts[1]).union(parts[2])
