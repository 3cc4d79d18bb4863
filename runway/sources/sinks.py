"""Report sinks and their read-back.

Reports are small by construction (one line per airport of a top-k list or per
airline), so each is written as a single ordered file: the rows are gathered into
one partition and sorted there. Large results must not go through these sinks.

Each write adds a subfolder ``run-<number>-<id>`` to the target, and readers take the
newest complete one, so a report written again replaces the earlier one for them. Nothing
is deleted: earlier runs stay until someone removes them. A target that holds anything else
(a mistyped path, a folder of inputs) is refused and left as it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runway.sources.versions import newest_complete, next_version

# CSV writer options: no header, white space kept, a field holding the separator or a
# double quote is quoted with doubled inner quotes, empty text written as nothing.
CSV_WRITE_OPTIONS = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "lineSep": "\n",
    "encoding": "UTF-8",
}

RUN_PREFIX = "run-"


def _single_ordered(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    return df.repartition(1).sortWithinPartitions(*order)


def write_text_report(
    df: DataFrame, line: Column | str, order: Sequence[Column | str], path: str
) -> None:
    """Write one text line per row, in ``order``, as the newest report in ``path``."""
    run = next_version(df.sparkSession, path, RUN_PREFIX)
    line_col = F.col(line) if isinstance(line, str) else line
    ordered = _single_ordered(df, order).select(line_col.alias("value"))
    ordered.write.option("lineSep", "\n").text(run)


def write_csv_report(
    df: DataFrame, columns: Sequence[str], order: Sequence[Column | str], path: str
) -> None:
    """Write headerless CSV records of ``columns``, in ``order``, as the newest report in ``path``."""
    run = next_version(df.sparkSession, path, RUN_PREFIX)
    ordered = _single_ordered(df, order).select(*columns)
    ordered.write.options(**CSV_WRITE_OPTIONS).csv(run)


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the newest report in ``path`` back as ``line_no`` (from 1, file order) and ``line``.

    Lines keep the order of their part file, then of their position in it. Each
    file split is read in order by one task, so a row's number is the count of lines
    in the splits before it plus its sequence within its split; only one small row
    per split is aggregated and broadcast, and the lines themselves are not sorted.
    """
    newest = newest_complete(spark, path, RUN_PREFIX)
    raw = spark.read.option("lineSep", "\n").text(newest).select(
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("_file", "_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first")
    )
    before = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_file", "_start", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    numbered = raw.join(F.broadcast(offsets), ["_file", "_start"]).select(
        (F.col("_before") + F.col("_seq") - F.col("_first") + 1).cast("int").alias("line_no"), "line"
    )
    return numbered
