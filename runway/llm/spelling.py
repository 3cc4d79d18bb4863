"""Spelling variants of words: each word is put under its most frequent near spelling.

Two words are near if one inserted, deleted or replaced character turns one into the other. All
words form a trie, and their reversals another one. Skipping a character of a word leaves a node
of the first trie (what comes before) and one of the second (what comes after). Words that differ
in one character share such a pair of node numbers, and a word that lacks the character has the
same pair where it is merely cut in two. So near words meet in an equi-join on two integers, and
no other words do.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count, takewhile

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runway.llm.storage import stored

NOT_LETTERS = "[^A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LETTERS = 5
MIN_COUNT = 3
OUTWEIGHS = 2  # a form is at least so many times as frequent as its variant

_TASK_NODES = 1 << 40  # more nodes than one task can number

Placed = tuple[str, list[int]]  # a word and its way through the trie
ROOT: Placed = ("", [0])


def text_words(text: str) -> Column:
    """The maximal runs of Latin letters of a text column, A-Z lower-cased; none for null."""
    runs = F.split(F.translate(F.col(text), UPPER, LOWER), NOT_LETTERS)
    return F.array_remove(F.coalesce(runs, F.array().cast("array<string>")), "")


def count_words(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` of each distinct ``word`` of so many letters that occurs so often; nulls don't count."""
    return (
        words.where(F.length("word") >= min_letters)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_count)
    )


def _common(a: str, b: str) -> int:
    """Length of the longest common beginning."""
    return sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(a, b)))


def trie_paths(
    words: Iterable[str], numbers: Iterator[int], before: Placed = ROOT, after: Placed = ROOT
) -> Iterator[list[int]]:
    """For each of the sorted ``words``, the trie nodes on its way, from the root (0) to its end.

    ``numbers`` gives the numbers of new nodes. ``before`` and ``after`` are words, with their
    paths, that come before and after all of these; nodes on their paths keep their numbers.
    """
    last, path = before
    for word in words:
        known = _common(last, word)
        given = max(known, _common(after[0], word))
        path = path[: known + 1] + after[1][known + 1 : given + 1]
        path += [next(numbers) for _ in range(len(word) - given)]
        last = word
        yield path


def with_trie_path(rows: DataFrame, text: str, path: str) -> DataFrame:
    """Add ``path``: the numbers of the trie nodes on the way of each value of ``text``.

    Equal beginnings have equal numbers, wherever their rows lie. Rows are sorted over all tasks,
    and each task numbers the nodes of its own range. A node that reaches into a later range lies
    on the path of that range's first value, so these first values, one a task, are numbered
    before, on the driver.
    """
    ordered = rows.repartitionByRange(text).sortWithinPartitions(text).checkpoint()
    task = F.spark_partition_id().alias("task")
    firsts = ordered.groupBy(task).agg(F.min(text).alias("first")).orderBy("task").collect()
    words = [row["first"] for row in firsts]
    marks = [*zip(words, trie_paths(words, count(1))), ROOT]
    place = {row["task"]: i for i, row in enumerate(firsts)}

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        numbers = count((task + 1) * _TASK_NODES)
        before = None
        for batch in batches:
            if not batch.num_rows:
                continue
            before = before or marks[place[task]]
            words = batch.column(text).to_pylist()
            paths = list(trie_paths(words, numbers, before, marks[place[task] + 1]))
            before = words[-1], paths[-1]
            columns = [*batch.columns, pa.array(paths, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, path])

    return ordered.mapInArrow(number, T.StructType([*ordered.schema, T.StructField(path, T.ArrayType(T.LongType()))]))


def node_pairs(words: DataFrame) -> DataFrame:
    """``before, after, whole, leads, word, n``: the pairs of trie nodes that each word leaves.

    There is one for each place where it can be cut in two (``whole``) and one for each character
    that can be skipped. Skipping any character of a run of equal ones leaves the same; ``leads``
    marks the first of the run.
    """
    forward = with_trie_path(words.select("word", "n"), "word", "prefixes")
    both = with_trie_path(forward.withColumn("reversed", F.reverse("word")), "reversed", "suffixes")
    letters = F.length("word")
    pairs = F.arrays_zip(
        F.concat("prefixes", F.slice("prefixes", 1, letters)).alias("before"),
        F.concat(F.reverse("suffixes"), F.reverse(F.slice("suffixes", 1, letters))).alias("after"),
    )
    skipped = F.col("pos") - letters  # from 1; up to 0 for the cuts
    leads = F.substring("word", skipped, F.lit(1)) != F.substring("word", skipped - 1, F.lit(1))
    return both.select("word", "n", F.posexplode(pairs)).select(
        "col.before",
        "col.after",
        (skipped <= 0).alias("whole"),
        ((skipped == 1) | ((skipped > 1) & leads)).alias("leads"),
        "word",
        "n",
    )


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, near``: how many near words each word has, and the most frequent of them.

    ``words`` has distinct values of ``word`` with their counts ``n``; words without near ones are
    left out. ``near`` has ``n`` and ``word``; ties go to the first in code-point order. All words
    with the same pair of nodes differ in one character, so a group is no larger than the
    alphabet, and each of its words takes what it needs from the group without being paired.
    """
    alike = Window.partitionBy("before", "after")
    ranked = alike.orderBy("whole", "rank")
    rank = F.struct((-F.col("n")).alias("minus_n"), "word")
    best = F.first("rank").over(ranked)
    # Among words that lack the same character: the best but this one.
    replaced = F.when(best != F.col("rank"), best).otherwise(
        F.lead(F.when(~F.col("whole"), F.col("rank"))).over(ranked)
    )
    shorter = F.max(F.when(F.col("whole"), F.col("rank"))).over(alike)
    n_skipping = F.count(F.when(~F.col("whole"), 1)).over(alike)
    n_leading = F.count(F.when(F.col("leads"), 1)).over(alike)
    found = (
        node_pairs(words)
        .withColumn("rank", rank)
        .select(
            "word",
            F.when(F.col("whole"), n_leading)
            .otherwise(n_skipping - 1 + (F.col("leads") & shorter.isNotNull()).cast("int"))
            .alias("n_near"),
            F.when(F.col("whole"), F.min(F.when(F.col("leads"), F.col("rank"))).over(alike))
            .otherwise(F.least(replaced, F.when(F.col("leads"), shorter)))
            .alias("near"),
        )
        .where("n_near > 0")
    )
    return (
        found.groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), F.min("near").alias("near"))
        .select("word", "n_near", F.struct((-F.col("near.minus_n")).alias("n"), "near.word").alias("near"))
    )


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where the links from ``word`` to ``form`` end; there must be no circle.

    Each round doubles the length of the way that is covered, so few rounds are needed.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(onward, "root", "left"), "forms")
        if moved.where("next IS NOT NULL").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))


def group_spellings(words: DataFrame, outweighs: int = OUTWEIGHS) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for distinct values of ``word`` with their counts ``n``.

    ``n_near`` counts the near words. ``form`` is the most frequent of them (ties: the first in
    code-point order) if it is at least ``outweighs`` times as frequent (``form_n``), else null.
    ``root`` is where following the forms ends, the word itself if it has none. Rows without a
    word or count are left out; an empty table gives an empty result.
    """
    if outweighs < 2:
        raise ValueError("a form must be more frequent than its variant, or forms could run in a circle")
    words = stored(words.select("word", "n").where("word IS NOT NULL AND n IS NOT NULL"), "words")
    has_form = F.col("near.n") >= outweighs * F.col("n")
    found = stored(
        words.join(near_words(words), "word", "left").select(
            "word",
            F.when(has_form, F.col("near.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(has_form, F.col("near.n")).alias("form_n"),
        ),
        "near-words",
    )
    roots = follow_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
