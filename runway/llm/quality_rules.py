"""Document quality rules: a threshold table compiled into one Spark projection.

Each text is measured once (words, symbols, repeated lines, repeated word windows,
stop words) and every row of the threshold table becomes a comparison on those
measures. All of it is Spark column expressions; no Python runs per row and no row
is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.sources.tables import read_table

SYMBOLS = "[#*$%&|<>]+"

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that with for was "
    "le la les des et de que dans pour est "
    "der die das und den mit von ist zu im "
    "el los las en y por con una del se"
).split()


class Rule(NamedTuple):
    """A measure, an optional divisor, and the closed range in which a text passes."""

    name: str
    measure: str
    per: str | None
    at_least: float | None = None
    at_most: float | None = None


RULES = (
    Rule("mean_word_length", "word_chars", "n_words", at_least=2.0, at_most=15.0),
    Rule("symbols_per_word", "n_symbols", "n_words", at_most=0.1),
    Rule("stop_word_share", "n_stop_words", "n_words", at_least=0.02),
    Rule("repeated_line_share", "n_dup_lines", "n_lines", at_most=0.5),
)


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _count_matched(text: Column, pattern: str) -> Column:
    """Characters of ``text`` that lie in matches of ``pattern``."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _repeated_window_words(words: Column, size: int) -> Column:
    """Words lying in a ``size``-word window that occurs at least twice in the text."""
    starts = F.sequence(F.lit(0), F.size(words) - size)
    windows = F.transform(
        starts,
        lambda at: F.struct(
            F.xxhash64(*[F.get(words, at + i) for i in range(size)]).alias("window"),
            at.alias("at"),
        ),
    )

    def covered(ordered: Column) -> Column:
        def same(window: Column, at: Column) -> Column:
            return F.coalesce(F.get(ordered, at)["window"] == window["window"], F.lit(False))

        repeated = F.filter(ordered, lambda w, i: same(w, i - 1) | same(w, i + 1))
        return _bind(F.transform(repeated, lambda w: w["at"]), words_from)

    def words_from(first: Column) -> Column:
        following = F.sequence(F.lit(0), F.lit(size - 1))
        places = F.transform(first, lambda at: F.transform(following, lambda i: at + i))
        return F.size(F.array_distinct(F.flatten(places)))

    return F.when(F.size(words) > size, _bind(F.sort_array(windows), covered)).otherwise(0)


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures that rules refer to, as bigint columns.

    ``n_words`` and ``word_chars`` (runs of non-blank characters and their length),
    ``n_symbols``, ``n_lines`` and ``n_dup_lines`` (lines holding a word, and those equal
    to an earlier one), ``n_repeat_words`` (words in three-word windows found twice or
    more) and ``n_stop_words``. A null or empty text measures 0 throughout. Columns of
    these names that ``docs`` already has are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(body, "[ \t-\r]+"), "")
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike("[^ \t-\r]"))
    measures = _bind(
        words,
        lambda w: F.struct(
            F.size(w).alias("n_words"),
            F.length(F.array_join(w, "")).alias("word_chars"),
            _repeated_window_words(w, 3).alias("n_repeat_words"),
            F.size(F.filter(w, lambda word: F.lower(word).isin(STOP_WORDS))).alias("n_stop_words"),
        ),
    )
    line_counts = _bind(
        lines,
        lambda x: F.struct(
            F.size(x).alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
        ),
    )
    found = {
        "n_symbols": _count_matched(body, SYMBOLS),
        "_words": measures,
        "_lines": line_counts,
    }
    nested = {
        "n_words": "_words",
        "word_chars": "_words",
        "n_repeat_words": "_words",
        "n_stop_words": "_words",
        "n_lines": "_lines",
        "n_dup_lines": "_lines",
    }
    return (
        docs.withColumns(found)
        .withColumns({name: F.col(parent)[name] for name, parent in nested.items()})
        .withColumns({name: F.col(name).cast("long") for name in [*nested, "n_symbols"]})
        .drop("_words", "_lines")
    )


def passes(rule: Rule) -> Column:
    """Whether a measured text lies in the rule's range; a ratio over 0 counts as 0."""
    value = F.col(rule.measure)
    if rule.per:
        value = F.when(F.col(rule.per) > 0, value / F.col(rule.per)).otherwise(0.0)
    result = F.lit(True)
    if rule.at_least is not None:
        result &= value >= rule.at_least
    if rule.at_most is not None:
        result &= value <= rule.at_most
    return result


def judge_quality(
    docs: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    text: str = "text",
) -> DataFrame:
    """Measure every ``text`` and add ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than ``min_words`` words, or with more than
    ``max_repeat_percent`` of their words in repeated three-word windows; they are never
    kept. Other texts are kept when every row of the threshold table passes. Null and
    empty texts fail the base rule.
    """
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    verdict = ~F.col("base_failed")
    for rule in rules:
        verdict &= passes(rule)
    return measure_texts(docs, text).withColumn("base_failed", base_failed).withColumn("kept", verdict)


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with their own columns only."""
    rows = docs.select(F.struct("*").alias("document"))
    return judge_quality(rows, text="document.text").where("kept").select("document.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every row of ``documents``."""
    return judge_quality(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
