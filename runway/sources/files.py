"""Raw comma-separated files on disk, read as whole lines.

Lines end only at ``\\n``, so a trailing ``\\r`` stays part of the text. Exactly the first line
of every file is its header and is dropped, blank or not, also when a large file is split over
many tasks; the same holds for a file stream. Other blank lines (empty or white space only)
are skipped; they hold a single field and would be dropped by every positional scan anyway.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

LINE_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

# A century: no file is too old for a stream.
MAX_FILE_AGE = "36500d"


@F.arrow_udf(T.BooleanType())
def _is_data(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """False for each row whose first part is of another file than that of the row before."""
    last = pa.array([None], pa.int64())
    for files in parts:
        before = pa.concat_arrays([last, files])[:-1]
        header = pc.and_(pc.is_valid(files), pc.fill_null(pc.not_equal(files, before), True))
        yield pc.invert(header)
        if len(files):
            last = files[-1:]


def _data_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line`` of all lines but headers and blank ones.

    A task reads the lines of a part of a file in their order, so the first row of a part that
    starts at byte 0 is line 1. Only one number per line passes Python; the text stays in the JVM.
    """
    part = F.when(F.col("_metadata.file_block_start") == 0, F.xxhash64("_metadata.file_path"))
    rows = lines.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.make_valid_utf8("value").alias("line"),
        # Not deterministic, as it looks at the row before: no filter may move below it.
        _is_data.asNondeterministic()(part).alias("is_data"),
    )
    return rows.where(F.col("is_data") & F.col("line").rlike("[^\\x00- ]")).select("file_name", "line")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Data lines of every file below ``path``: ``file_name``, ``line``.

    Each file's first line is its header and is not returned.
    """
    return _data_lines(spark.read.options(**LINE_OPTIONS).text(path))


def number_lines(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """``file_name, line_no, line`` of every line of the files below ``path``, numbered from 1 in each file.

    A part of a file is read in order by one task, so a line's number is the count of lines in the
    parts before it plus its place in its own. Only one small row per part is shuffled.
    """
    raw = spark.read.options(lineSep="\n", **options).text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    parts = raw.groupBy("file", "start").agg(F.count("*").alias("lines"), F.min("place").alias("first"))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    first_number = F.coalesce(F.sum("lines").over(before), F.lit(0)) + 1 - F.col("first")
    numbered = raw.join(parts.select("file", "start", first_number.alias("shift")), ["file", "start"])
    return numbered.select("file_name", (F.col("shift") + F.col("place")).alias("line_no"), "line")


def stream_lines(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    max_file_age: str = MAX_FILE_AGE,
) -> DataFrame:
    """The same lines as :func:`read_lines`, as a stream that picks up new files.

    A file whose modification time is more than ``max_file_age`` before that of the newest
    one is ignored. The default ignores none, so copies that keep old times are read too;
    the query then remembers the name of every file it has read.
    """
    reader: DataStreamReader = spark.readStream.options(**LINE_OPTIONS)
    reader = reader.option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _data_lines(reader.text(path))
