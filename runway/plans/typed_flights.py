"""Loading raw flight files into one typed table.

Every data line ends up in one of two tables: a flight with real dates, seconds and numbers, or a
rejected line with the reason. Files are delivered again with corrections, so of several lines
with the same flight id the last one counts. The table depends on the lines alone: loading the
same files once more leaves it as it was.

Each load writes a new version next to the earlier ones, and readers take the newest that is
complete, so a load that fails or is still running changes nothing for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.functions.clock import TIME_COLUMNS, readable_seconds
from runway.functions.dates import real_day, real_day_sql
from runway.plans.flight_rows import readable_seconds_sql
from runway.session import scratch_path
from runway.sources import tables
from runway.sources.positional import data_lines, fields_of
from runway.sources.versions import mark_complete, newest_complete, next_version

# The fields of a data line in order.
FIELDS = (
    "flight_id carrier_code flight_number flight_date origin destination "
    "tail_number sched_dep sched_arr actual_dep actual_arr distance"
).split()
NUMBERS = ("flight_id", "distance")
CANCELLED = "CNL"  # instead of an actual departure

FLIGHT_SCHEMA = (
    "flight_id bigint, carrier_code string, flight_number string, flight_date date, origin string, "
    "destination string, tail_number string, sched_dep_s bigint, sched_arr_s bigint, "
    "actual_dep_s bigint, actual_arr_s bigint, distance bigint"
)
REJECTED_SCHEMA = "file_name string, line_no bigint, reason string"

VERSION = "load-"


def _typed(name: str) -> Column:
    """The value of a present field; null if it doesn't fit its column."""
    if name in NUMBERS:
        return F.when(F.col(name).rlike(r"^[0-9]+\z"), F.col(name).try_cast("bigint"))
    if name == "flight_date":
        return real_day(name)
    return readable_seconds(name) if name in TIME_COLUMNS else F.col(name)


def parse_flight_lines(lines: DataFrame) -> DataFrame:
    """The typed fields of every data line, with ``file_name``, ``line_no`` and ``reason``.

    ``reason`` is null for good lines. Others have fewer than 12 fields, no flight id, or a value
    that doesn't fit its column; the first such fault is named. An empty field is null.
    """
    whole = F.when(F.col("line").endswith("\r"), F.expr("left(line, length(line) - 1)")).otherwise(F.col("line"))
    split = data_lines(lines).select("file_name", "line_no", fields_of(whole).alias("fields"))
    texts = split.select(
        "file_name",
        "line_no",
        F.size("fields").alias("n_fields"),
        *[F.nullif(F.get("fields", i), F.lit("")).alias(name) for i, name in enumerate(FIELDS)],
    ).withColumn("actual_dep", F.nullif("actual_dep", F.lit(CANCELLED)))
    # As the only element of an array, the typed fields are worked out once and not in every place of use.
    once = F.explode(F.array(F.struct(*[_typed(name).alias(name) for name in FIELDS])))
    typed = texts.select("*", once.alias("typed"))
    reason = F.when(F.col("n_fields") < len(FIELDS), "fewer than 12 fields").when(
        F.col("flight_id").isNull(), "flight_id is missing"
    )
    for name in (*NUMBERS, "flight_date", *TIME_COLUMNS):
        unfit = F.col(name).isNotNull() & F.col(f"typed.{name}").isNull()
        reason = reason.when(unfit, f"{name} does not fit")
    columns = [F.col(f"typed.{name}").alias(f"{name}_s" if name in TIME_COLUMNS else name) for name in FIELDS]
    return typed.select("file_name", "line_no", reason.alias("reason"), *columns)


def latest_flights(parsed: DataFrame) -> DataFrame:
    """One row per flight id among the good lines: that of the last file by name, and its last line."""
    columns = [name for name in parsed.columns if name not in ("file_name", "line_no", "reason")]
    last = F.max_by(F.struct(*columns), F.struct("file_name", "line_no")).alias("last")
    return parsed.where("reason IS NULL").groupBy("flight_id").agg(last).select("last.*")


def load_flight_files(lines: DataFrame, target: str) -> str:
    """Write the flights of ``lines`` and the rejected lines as the newest version in ``target``.

    ``lines`` has ``file_name, line_no, line`` of all files of the table. Flights are divided by
    year; a year is written by as many tasks as its size asks for. Returns ``target``.
    """
    spark = lines.sparkSession
    version = next_version(spark, target, VERSION)
    parsed = parse_flight_lines(lines)
    parsed.where("reason IS NOT NULL").select("file_name", "line_no", "reason").write.parquet(f"{version}/rejected")
    by_year = latest_flights(parsed).withColumn("flight_year", F.year("flight_date"))
    by_year.hint("rebalance", F.col("flight_year")).write.partitionBy("flight_year").parquet(f"{version}/flights")
    mark_complete(spark, version)
    return target


def read_flights(spark: SparkSession, target: str) -> DataFrame:
    """The flights of the newest load, with the partition column ``flight_year``."""
    newest = newest_complete(spark, target, VERSION)
    return spark.read.schema(f"{FLIGHT_SCHEMA}, flight_year int").parquet(f"{newest}/flights")


def read_rejected(spark: SparkSession, target: str) -> DataFrame:
    """``file_name, line_no, reason`` of the lines that the newest load left out."""
    newest = newest_complete(spark, target, VERSION)
    return spark.read.schema(REJECTED_SCHEMA).parquet(f"{newest}/rejected")


def load_flight_files_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the raw lines of ``flight_lines`` and return the flights as a reader finds them."""
    target = target or scratch_path(spark, "flights")
    load_flight_files(tables.flight_lines(spark, folder), target)
    return read_flights(spark, target).drop("flight_year")


# Reference SQL (DuckDB dialect) over the lines table.


def _typed_sql(name: str) -> str:
    if name in NUMBERS:
        return f"CASE WHEN regexp_full_match({name}, '[0-9]+') THEN TRY_CAST({name} AS BIGINT) END"
    if name == "flight_date":
        return real_day_sql(name)
    return readable_seconds_sql(name) if name in TIME_COLUMNS else name


_CHECKED = [*NUMBERS, "flight_date", *TIME_COLUMNS]
_PRESENT = {name: f"nullif(f[{i}], '')" for i, name in enumerate(FIELDS, 1)}
_PRESENT["actual_dep"] = f"nullif({_PRESENT['actual_dep']}, '{CANCELLED}')"

LOAD_FLIGHT_FILES_SQL = f"""
WITH fields AS (
  SELECT file_name, line_no, string_split(regexp_replace(line, '\r\\z', ''), ',') AS f
  FROM flight_lines WHERE line_no <> 1
), texts AS (
  SELECT file_name, line_no, {', '.join(f'{text} AS {name}' for name, text in _PRESENT.items())}
  FROM fields WHERE len(f) >= {len(FIELDS)}
), good AS (
  SELECT * FROM texts
  WHERE flight_id IS NOT NULL
    AND {' AND '.join(f'({name} IS NULL OR ({_typed_sql(name)}) IS NOT NULL)' for name in _CHECKED)}
)
SELECT {', '.join(f"{_typed_sql(name)} AS {name}{'_s' if name in TIME_COLUMNS else ''}" for name in FIELDS)}
FROM good
QUALIFY row_number() OVER (
  PARTITION BY CAST(flight_id AS BIGINT) ORDER BY file_name DESC, line_no DESC) = 1
"""
