"""Passages that occur more than once in a corpus, found by the hashes of all their windows.

A window is a run of as many words as the shortest passage that counts. Windows are not
shuffled one by one: neighbouring windows travel together under the least hash among the
suffixes that start in them. It depends on the words alone, so equal windows of any two texts
meet under the same key, and only windows whose key occurs again are compared one by one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runway.llm.text_units import byte_pieces
from runway.sources.tables import read_table

MIN_WORDS = 50  # every repeated passage of so many words is found
SPACING = 20  # at most so many neighbouring windows travel together

_IS_BLANK = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))
_WORD = re.compile("[^ \t-\r]+")
_BASE = 0x9E3779B97F4A7C15  # any odd number has an inverse modulo 2 ** 64
_WINDOW_BATCH = 200_000


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``2 ** bits`` powers of the base and of its inverse, modulo 2 ** 64."""
    columns = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(1 << bits, base, dtype="uint64")
        factors[0] = 1
        columns.append(np.cumprod(factors))
    return tuple(columns)


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each range, equal for equal content."""
    powers, inverses = _powers(max(len(values), 1).bit_length())
    sums = np.append(np.uint64(0), np.cumsum(values * powers[: len(values)]))
    hashes = (sums[ends] - sums[starts]) * inverses[starts]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of every word (run of non-blank characters) of a text."""
    found = []
    for piece in byte_pieces(text.encode()):
        raw = np.frombuffer(piece, dtype="uint8")
        edges = np.flatnonzero(np.diff(_IS_BLANK[raw], prepend=True, append=True))
        found.append(_range_hashes(raw.astype("uint64") + np.uint64(1), edges[::2], edges[1::2]))
    return np.concatenate(found)


def minimiser_suffixes(words: np.ndarray, spacing: int, prefix: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each group of neighbouring windows starts, and the key that its windows share.

    A window has ``prefix + spacing - 1`` words. Its key is the least hash of ``prefix`` words
    in a row in it. A group has ``spacing`` windows at most, also where a text repeats a few
    words over and over and all keys are equal.
    """
    starts = np.arange(len(words) - prefix + 1)
    if len(starts) < spacing:
        return starts[:0], words[:0]
    hashes = _range_hashes(words, starts, starts + prefix)
    keys = np.lib.stride_tricks.sliding_window_view(hashes, spacing).min(axis=1)
    at = starts[: len(keys)]
    new = np.append(True, keys[1:] != keys[:-1])
    kept = np.flatnonzero((at - np.maximum.accumulate(np.where(new, at, 0))) % spacing == 0)
    return kept, keys[kept]


def window_groups(docs: DataFrame, min_words: int = MIN_WORDS, spacing: int = SPACING) -> DataFrame:
    """``key, doc_id, version, at, windows`` for each group of neighbouring windows of each text.

    ``windows`` has the hash of each window of ``min_words`` words, the first of which starts at
    word ``at`` (from 0). Equal windows have equal keys. ``version`` tells apart rows that share
    a ``doc_id``.
    """
    prefix = min_words - spacing + 1

    def groups(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            found, size = [], 0
            for row, text in enumerate(table.column("text")):
                words = word_hashes(text.as_py())
                at, keys = minimiser_suffixes(words, spacing, prefix)
                if not len(at):
                    continue
                starts = np.arange(len(words) - min_words + 1)
                windows = _range_hashes(words, starts, starts + min_words)
                found.append((keys, np.full(len(at), row), at, np.diff(at, append=len(starts)), windows))
                size += len(windows)
                if size >= _WINDOW_BATCH:
                    yield batch(table, found)
                    found, size = [], 0
            if found:
                yield batch(table, found)

    def batch(table: pa.RecordBatch, found: list[tuple]) -> pa.RecordBatch:
        keys, rows, at, sizes, windows = map(np.concatenate, zip(*found))
        ends = np.append(0, np.cumsum(sizes)).astype("int32")
        return pa.RecordBatch.from_arrays(
            [
                pa.array(keys.view("int64")),
                table.column("doc_id").take(pa.array(rows)),
                table.column("version").take(pa.array(rows)),
                pa.array(at.astype("int32")),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(windows.view("int64"))),
            ],
            schema.names,
        )

    schema = T.StructType(
        [
            T.StructField("key", T.LongType()),
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("version", T.IntegerType()),
            T.StructField("at", T.IntegerType()),
            T.StructField("windows", T.ArrayType(T.LongType())),
        ]
    )
    texts = docs.where("text IS NOT NULL").select("doc_id", F.hash("text").alias("version"), "text")
    return texts.mapInArrow(groups, schema)


def _repeated_ranges(docs: DataFrame, min_words: int, spacing: int) -> DataFrame:
    """``doc_id, version, start, end, repeats_earlier, own_end``: words of windows that occur again.

    ``own_end`` is where an earlier occurrence in the same text ends, if there is one.

    Groups with the same windows are told by their order alone, so a passage that many documents
    share is one row per document and group. Only the first of them is taken apart, to compare
    its windows with those of groups that agree in part.
    """
    place = F.struct("doc_id", "version", "at")
    alike = Window.partitionBy("key").orderBy("windows", "doc_id", "version", "at")
    equal = Window.partitionBy("key", "window").orderBy("doc_id", "version", "at")
    loops = F.size(F.array_distinct("windows")) < F.size("windows")
    return (
        window_groups(docs, min_words, spacing)
        .withColumn("last", F.lag(place).over(alike))
        .where(F.col("last").isNull() | (F.col("last") != place))  # rows repeated as a whole
        .withColumn("last", F.lag(place).over(alike))
        .withColumn("last_windows", F.lag("windows").over(alike))
        .withColumn("next_windows", F.lead("windows").over(alike))
        .where(F.col("last_windows").isNotNull() | F.col("next_windows").isNotNull() | loops)
        .withColumn("copy", F.col("last_windows").eqNullSafe(F.col("windows")))
        .withColumn("copied", F.col("next_windows").eqNullSafe(F.col("windows")))
        .withColumn("more", F.when(F.col("copy"), F.size("windows") - 1).otherwise(0))
        .withColumn("windows", F.when(F.col("copy"), F.array(F.lit(None).cast("long"))).otherwise(F.col("windows")))
        .select("key", "doc_id", "version", "at", "last", "copy", "copied", "more", F.posexplode("windows"))
        .withColumn("at", F.col("at") + F.col("pos"))
        .withColumnRenamed("col", "window")
        .withColumn("last", F.when(F.col("copy"), F.col("last")).otherwise(F.lag(place).over(equal)))
        .withColumn("copied", F.col("copied") | F.lead("key").over(equal).isNotNull())
        .where(F.col("last").isNotNull() | F.col("copied"))
        .select(
            "doc_id",
            "version",
            F.col("at").alias("start"),
            (F.col("at") + F.col("more") + min_words).alias("end"),
            F.col("last").isNotNull().alias("repeats_earlier"),
            F.when(
                F.col("last.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("last.version") == F.col("version")),
                F.col("last.at") + min_words,
            ).alias("own_end"),
        )
    )


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, spacing: int = SPACING) -> DataFrame:
    """``doc_id, version, start_word, n_words, repeats_earlier``: each repeated passage.

    Finds every passage of ``min_words`` words or more that occurs twice or more in the texts
    of ``docs``, in one document or several. Words are compared, not the blanks between them.
    The occurrence in the document with the smallest ``doc_id`` (nulls first) is the original
    and has ``repeats_earlier`` false; words have it true only if an earlier occurrence shares
    them as part of ``min_words`` words or more. ``version`` is the hash of the text. Rows that
    repeat both ``doc_id`` and text count as one document. Null texts have no passages.
    """
    return _merged(_repeated_ranges(docs, min_words, spacing))


def _merged(ranges: DataFrame) -> DataFrame:
    """Join up the overlapping or touching word ranges of each document."""
    keys = ["doc_id", "version", "repeats_earlier"]
    order = Window.partitionBy(*keys).orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        ranges.withColumn("new", F.coalesce((F.col("start") > reached).cast("int"), F.lit(1)))
        .withColumn("passage", F.sum("new").over(order))
        .groupBy(*keys, "passage")
        .agg(F.min("start").alias("start_word"), (F.max("end") - F.min("start")).alias("n_words"))
        .select("doc_id", "version", "start_word", "n_words", "repeats_earlier")
    )


@F.arrow_udf(T.StringType())
def _without(texts: pa.Array, passages: pa.Array) -> pa.Array:
    """Texts without the words of their passages, and without the blanks after these."""

    def cut(text: str | None, spans: list[dict] | None) -> str | None:
        if not spans:
            return text
        starts = [word.start() for word in _WORD.finditer(text)] + [len(text)]
        parts, kept_from = [], 0
        for span in sorted(spans, key=lambda span: span["start_word"]):
            parts.append(text[kept_from : starts[span["start_word"]]])
            kept_from = starts[span["start_word"] + span["n_words"]]
        return "".join([*parts, text[kept_from:]])

    return pa.array([cut(text.as_py(), spans.as_py()) for text, spans in zip(texts, passages)], pa.string())


def cut_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with every passage removed that repeats an earlier one; originals stay.

    Of a passage that overlaps its own repeat, only the words after the original go.
    Documents of which no word is left are dropped; texts that had none to begin with stay.
    ``n_chars`` follows the new text if the column exists.
    """
    ranges = _repeated_ranges(docs, MIN_WORDS, SPACING).where("repeats_earlier")
    later = (
        _merged(ranges.withColumn("start", F.greatest("start", "own_end")))
        .groupBy("doc_id", "version")
        .agg(F.collect_list(F.struct("start_word", "n_words")).alias("passages"))
    )
    rows = docs.select(F.struct("*").alias("document"))
    same = F.col("document.doc_id").eqNullSafe(F.col("doc_id")) & (F.hash("document.text") == F.col("version"))
    once = _without.asNondeterministic()  # or the filter on the texts left would have them cut twice
    repeating = F.when(F.col("passages").isNotNull(), F.col("document.text"))
    cut = rows.join(later, same, "left").withColumn(
        "left", F.coalesce(once(repeating, "passages"), "document.text")
    )
    changed = F.col("document").withField("text", F.col("left"))
    if "n_chars" in docs.columns:
        changed = changed.withField("n_chars", F.length("left").cast(docs.schema["n_chars"].dataType))
    kept = F.col("passages").isNull() | F.col("left").rlike("[^ \t-\r]")
    return cut.where(kept).select(changed.alias("document")).select("document.*")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The repeated passages of all ``documents``."""
    return repeated_passages(read_table(spark, folder, "documents")).drop("version")
