"""Near-duplicate documents by SimHash fingerprints and a binary trie joined with itself.

Texts that share most of their word sequences get fingerprints that differ in few bits.
All pairs of distinct fingerprints within a maximum distance are found by walking pairs of
trie nodes together: the bits in which two branches differ add up, and a pair of nodes is
dropped as soon as the sum exceeds the distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from runway.llm.components import connected_components
from runway.llm.storage import stored
from runway.llm.text_units import byte_pieces
from runway.sources.tables import read_table

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
NODE_PAIRS = 1 << 20  # pairs of trie nodes followed at a time


def _word_runs(raw: bytes, overlap: int) -> Iterator[list[bytes]]:
    """The words of a text in runs of bounded size; each starts with the last few before it."""
    words: list[bytes] = []
    for piece in byte_pieces(raw):
        words = words[len(words) - overlap :] if len(words) > overlap else words
        words = words + piece.split()
        yield words


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is set if it is set in over half of the shingle hashes.

    A-Z are lower-cased, words are what blanks separate, and repeated shingles count each
    time. A text of fewer words is one shingle; a text without words has fingerprint 0.
    """
    raw = (text or "").encode().lower()
    set_bits, total = np.zeros(BITS, dtype="int64"), 0
    for words in _word_runs(raw, shingle - 1):
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), dtype=">u8")
        bits = np.unpackbits(hashes.view("uint8").reshape(-1, 8), axis=1)
        set_bits += bits.sum(axis=0, dtype="int32")
        total += len(hashes)
    if not total:
        words = raw.split()
        return xxh64_intdigest(b" ".join(words), SEED) if words else 0
    return int.from_bytes(np.packbits(2 * set_bits > total).tobytes(), "big")


def text_fingerprint(text: str, shingle: int = SHINGLE_WORDS) -> Column:
    """:func:`fingerprint` of a text column, as the bigint with the same 64 bits."""

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), "uint64", len(texts))
        return pa.array(found.view("int64"))

    return hashed(F.col(text))


def trie_pairs(keys: np.ndarray, fixed: int, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of sorted, distinct uint64 ``keys`` within ``distance`` bits of each other.

    Only keys with the same first ``fixed`` bits are paired. A trie node is a range of keys
    that share their first bits; the walk starts at the nodes of depth ``fixed``, each paired
    with itself, and goes down one bit at a time.
    """
    new = np.diff(keys >> np.uint64(BITS - fixed)) != 0 if fixed else np.zeros(len(keys) - 1, dtype=bool)
    roots = np.flatnonzero(np.append(True, new))
    ends = np.append(roots[1:], len(keys))
    waiting = [(fixed, roots, ends, roots, ends, np.zeros(len(roots), dtype="int8"))]
    while waiting:
        depth, a, a_end, b, b_end, differing = waiting.pop()
        alive = (differing <= distance) & (a < a_end) & (b < b_end) & ~((a == b) & (a_end - a == 1))
        a, a_end, b, b_end, differing = (x[alive] for x in (a, a_end, b, b_end, differing))
        if not len(a):
            continue
        if depth == BITS:
            yield a, b
            continue
        if len(a) > NODE_PAIRS:
            half = len(a) // 2
            for part in (slice(half), slice(half, None)):
                waiting.append((depth, *(x[part] for x in (a, a_end, b, b_end, differing))))
            continue
        bit = np.uint64(1 << (BITS - 1 - depth))
        a_split, b_split = (_first_with_bit(keys, low, high, bit) for low, high in ((a, a_end), (b, b_end)))
        apart = a != b
        waiting.append(
            (
                depth + 1,
                np.concatenate([a, a_split, a, a_split[apart]]),
                np.concatenate([a_split, a_end, a_split, a_end[apart]]),
                np.concatenate([b, b_split, b_split, b[apart]]),
                np.concatenate([b_split, b_end, b_end, b_split[apart]]),
                np.concatenate([differing, differing, differing + 1, differing[apart] + 1]),
            )
        )


def _first_with_bit(keys: np.ndarray, low: np.ndarray, high: np.ndarray, bit: np.uint64) -> np.ndarray:
    """In each node [low, high), the position of the first key in which ``bit`` is set."""
    prefix = keys[low] & ~(bit | (bit - np.uint64(1)))
    return np.clip(np.searchsorted(keys, prefix | bit), low, high)


def fingerprint_links(fingerprints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """``a, b``: all pairs of distinct values of ``fingerprint`` at 1 to ``distance`` bits.

    Cut into ``distance + 1`` blocks, two such fingerprints agree in at least one block. Each
    fingerprint is sent to one task per block, turned so that this block comes first, and
    the task walks the trie of what it got. A pair is reported for its first equal block.
    """
    bounds = [BITS * i // (distance + 1) for i in range(distance + 2)]
    turned = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("block"),
                    F.shiftrightunsigned("fingerprint", BITS - end).bitwiseAND((1 << (end - start)) - 1).alias("value"),
                )
                for i, (start, end) in enumerate(zip(bounds, bounds[1:]))
            ]
        )
    )

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(batch.column("block").to_numpy(), batch.column("fingerprint").to_numpy()) for batch in batches]
        if not parts:
            return
        blocks, values = (np.concatenate(column) for column in zip(*parts))
        values = values.view("uint64")
        for i, (start, end) in enumerate(zip(bounds, bounds[1:])):
            here = values[blocks == i]
            if not len(here):
                continue
            left, right = np.uint64(start), np.uint64((BITS - start) % BITS)
            keys = np.sort((here << left) | (here >> right) if start else here)
            for a, b in trie_pairs(keys, end - start, distance):
                first, second = ((keys[x] >> left) | (keys[x] << right) if start else keys[x] for x in (a, b))
                new = np.ones(len(first), dtype=bool)
                for low, high in zip(bounds[:i], bounds[1 : i + 1]):
                    mask = np.uint64(((1 << (high - low)) - 1) << (BITS - high))
                    new &= ((first ^ second) & mask) != 0
                columns = [pa.array(x[new].view("int64")) for x in (first, second)]
                yield pa.RecordBatch.from_arrays(columns, ["a", "b"])

    return (
        fingerprints.select("fingerprint")
        .distinct()
        .select("fingerprint", turned.alias("part"))
        .select("part.block", "part.value", "fingerprint")
        .repartition("block", "value")
        .select("block", "fingerprint")
        .mapInArrow(pairs, "a bigint, b bigint")
    )


def group_near_duplicates(docs: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Add ``root`` and ``component_id`` to rows with ``doc_id`` and ``fingerprint``.

    Rows whose fingerprints differ in at most ``distance`` bits are linked, and linked rows
    form a group. ``component_id`` is the smallest ``doc_id`` of the group (null if it has
    none) and ``root`` its smallest fingerprint. Equal fingerprints are one node, so a large
    set of copies costs no more than one of them. ``docs`` is read several times; store it
    if its fingerprints are costly.
    """
    docs = docs.drop("root", "component_id")
    firsts = docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    found = connected_components(fingerprint_links(docs, distance))
    placed = firsts.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    least = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = stored(placed.join(least, "root").select("fingerprint", "root", "component_id"), "groups")
    return docs.join(groups, "fingerprint")


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest ``doc_id``.

    A document without a ``doc_id`` is kept only where no other of its group has one. Texts
    without words, null ones included, are duplicates of each other. Of rows that share both id
    and text, one stays.

    The choice is made on ids and fingerprints alone; texts move once, to meet the ids kept.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("version")).alias("key")
    marked = stored(docs.select("doc_id", key, text_fingerprint("text").alias("fingerprint")), "fingerprints")
    order = Window.partitionBy("root").orderBy(F.col("doc_id").asc_nulls_last(), "key.version")
    kept = group_near_duplicates(marked).withColumn("place", F.row_number().over(order)).where("place = 1")
    whole = docs.select(key, F.struct("*").alias("document"))
    return whole.join(kept.select("key"), "key", "left_semi").dropDuplicates(["key"]).select("document.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every row of ``documents``."""
    docs = read_table(spark, folder, "documents").select("doc_id", text_fingerprint("text").alias("fingerprint"))
    return group_near_duplicates(stored(docs, "fingerprints")).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
