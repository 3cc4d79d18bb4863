"""Byte-level BPE encoding and decoding by DuckDB recursive queries inside Spark tasks.

A vocabulary of ranks says which byte strings are tokens. Each word of a text starts as one
row per byte; a recursive query joins neighbouring rows with the table of possible merges
and contracts the leftmost pair of least rank in every word, until no pair merges. Decoding
looks up the bytes of each id in the vocabulary and joins them in order.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import cache, cached_property
from itertools import chain, groupby
from operator import itemgetter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.llm.text_units import BATCH_CHARS, UnitValues, tokenizer_path
from runway.sources.tables import read_table

RANKS = "byte_bpe_multi_50k.tiktoken"

# The split pattern that the rank files belong to.
WORD = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

DECODED_IDS = 1 << 18  # ids decoded by one query
MEMORY_LIMIT = "256MB"
# The steps of a word of n bytes make up to n * n / 2 rows. Words of more bytes than this (only
# texts without blanks have them) are merged by the tiktoken library instead, with equal ids.
LONG_WORD = 1000

# Each step lays the tokens of every word out as one row per position, joins neighbours with
# the merge table and contracts the leftmost pair of least rank; words without a pair drop out.
# ``least`` holds a merged id and, in its last 12 bits, a position. Only the newest list of a word is kept.
ENCODE_SQL = """
WITH RECURSIVE steps(word, ids) USING KEY (word) AS (
    SELECT word, ids FROM words
    UNION ALL (
        WITH pairs AS (
            SELECT word,
                   unnest(range(1, len(ids))) AS pos,
                   unnest(ids[:-2]) AS id,
                   unnest(ids[2:]) AS next_id
            FROM steps
        ), ranked AS (
            SELECT word, min(merged * 4096::BIGINT + pos) AS least
            FROM pairs JOIN merges USING (id, next_id) GROUP BY word
        )
        SELECT word, ids[:least % 4096 - 1] || [(least // 4096)::INT] || ids[least % 4096 + 2:]
        FROM ranked JOIN steps USING (word)
    )
)
SELECT array_to_string(ids, ',') AS ids FROM steps ORDER BY word
"""

# Bytes travel as the characters U+0000 to U+00FF, since text is what can be joined up.
# The vocabulary is one list, in which the token of an id stands at that id plus 1.
DECODE_SQL = """
SELECT array_to_string(list_select(tokens, list_transform(ids, lambda id: id + 1)), '') AS decoded
FROM lists, vocabulary ORDER BY list
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: base64 text and a number per line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class BytePairs:
    """The merge table of one vocabulary, in an in-memory database of the Python worker."""

    def __init__(self, ranks: dict[bytes, int]):
        merges = [
            (ranks[token[:cut]], ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        left, right, merged = (pa.array(column, pa.int32()) for column in zip(*merges))
        self._ranks = ranks
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], dtype="int32")
        self._db = duckdb.connect(config={"threads": 1, "memory_limit": MEMORY_LIMIT, "temp_directory": ""})
        self._store("merges", {"id": left, "next_id": right, "merged": merged})
        tokens = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token.decode("latin-1")
        self._store("vocabulary", {"tokens": pa.array([tokens])})
        self.words = UnitValues(self._encode_new, split=WORD.findall)

    @cached_property
    def _long_words(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("ranks", pat_str=r"(?s).+", mergeable_ranks=self._ranks, special_tokens={})

    def _store(self, name: str, columns: dict) -> None:
        self._db.register("given", pa.table(columns))
        self._db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self._db.unregister("given")

    def _query(self, sql: str, name: str, columns: dict) -> pa.Table:
        self._db.register(name, pa.table(columns))
        found = self._db.sql(sql).to_arrow_table()
        self._db.unregister(name)
        return found

    def encode_words(self, words: list[str]) -> list[str]:
        """The ids of each word, in decimal and joined by commas."""
        if not words:
            return []
        _, ends, raw = pa.array(words, pa.string()).buffers()
        ends = np.frombuffer(ends, dtype="int32")[: len(words) + 1]
        ids = self._byte_ids[np.frombuffer(raw, dtype="uint8")[: ends[-1]]]
        columns = {"word": np.arange(len(words)), "ids": pa.ListArray.from_arrays(ends, ids)}
        return self._query(ENCODE_SQL, "words", columns).column("ids").to_numpy().tolist()

    def _encode_new(self, words: list[str]) -> Iterator[str]:
        long = {word for word in words if 4 * len(word) > LONG_WORD and len(word.encode()) > LONG_WORD}
        short = iter(self.encode_words([word for word in words if word not in long]))
        for word in words:
            yield ",".join(map(str, self._long_words.encode_ordinary(word))) if word in long else next(short)

    def encode(self, texts: Iterable[str | None]) -> Iterator[str]:
        """The ids of each text, in decimal and joined by commas; null reads as empty."""
        for _, found in groupby(self.words.by_row(texts), itemgetter(0)):
            yield ",".join(chain.from_iterable(ids for _, ids in found))

    def decode(self, texts: pa.Array) -> pa.Array:
        """The bytes of ids as :meth:`encode` writes them; null or '' gives none."""
        lists = pc.split_pattern(pc.if_else(pc.equal(texts, ""), None, texts), ",").cast(pa.list_(pa.int32()))
        rows, ids = pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists).to_numpy()
        decoded = [[] for _ in range(len(texts))]
        for first in range(0, len(ids), DECODED_IDS):
            part = rows[first : first + DECODED_IDS]
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            ends = np.append(starts, len(part)).astype("int32")
            columns = {
                "list": np.arange(len(starts)),
                "ids": pa.ListArray.from_arrays(ends, ids[first : first + DECODED_IDS]),
            }
            found = self._query(DECODE_SQL, "lists", columns).column("decoded").to_pylist()
            for row, text in zip(part[starts], found):
                decoded[row].append(text.encode("latin-1"))
        return pa.array(map(b"".join, decoded), pa.binary())

    def round_trip(self, texts: pa.Array) -> Iterator[pa.StructArray]:
        """``ids`` and ``decoded`` of each text, in parts of bounded size."""
        for group in _groups(self.encode(text.as_py() for text in texts)):
            ids = pa.array(group, pa.string())
            yield pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])


def _groups(texts: Iterable[str], size: int = BATCH_CHARS) -> Iterator[list[str]]:
    """``texts`` in lists that end once they hold ``size`` characters."""
    group, chars = [], 0
    for text in texts:
        group.append(text)
        chars += len(text)
        if chars >= size:
            yield group
            group, chars = [], 0
    if group:
        yield group


@cache
def _byte_pairs(path: str) -> BytePairs:
    """One per Python worker, so that later tasks find the words of earlier ones."""
    return BytePairs(read_ranks(path))


def encode_documents(docs: DataFrame, ranks: str = RANKS, folder: str | None = None) -> DataFrame:
    """Add ``ids``, the token ids of ``text`` joined by commas, and ``decoded``, the bytes they stand for.

    A null text reads as empty. One function gives both columns: a second one that takes the ids of
    the first would make Spark encode every text twice.
    """

    @F.arrow_udf("ids string, decoded binary")
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = _byte_pairs(tokenizer_path(ranks, folder))
        return chain.from_iterable(map(pairs.round_trip, batches))

    coded = code("text")
    return docs.withColumns({"ids": coded["ids"], "decoded": coded["decoded"]})


def document_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and the decoded bytes of every row of ``documents``."""
    coded = encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"))
    commas = F.length("ids") - F.length(F.translate("ids", ",", ""))
    return coded.select(
        "doc_id",
        F.when(F.col("ids") == "", 0).otherwise(commas + 1).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
