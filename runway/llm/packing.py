"""Packing tokenised documents into training sequences with little padding.

Documents longer than a sequence are first cut into full windows. The rest is packed by
best-fit decreasing: pieces come longest first, and each goes to the open sequence with
the least room that still holds it, found in a segment tree indexed by remaining room.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runway.llm.text_units import LAST_BLANK, pieces, tokenizer_path
from runway.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
WINDOW = 2048
END_ID = 1
ID_BYTES = 4


# The split pattern of byte-level vocabularies, written so that it seldom backtracks.
WORD = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def _byte_letters() -> dict[str, int]:
    """The byte that each letter of a vocabulary file stands for.

    Visible Latin-1 characters stand for themselves; the letters from U+0100 on stand for the
    other bytes in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)).difference(visible))
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(others)}


@cache
def byte_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a ``tokenizers`` file; one per Python worker.

    Its ids follow the order of its merges, so they serve as ranks. The tiktoken library gives
    the same ids as the tokenizers library in a third of the time and keeps no table of words.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    letters = _byte_letters()
    ranks = {
        bytes(map(letters.__getitem__, token)): rank
        for token, rank in content["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding(path, pat_str=WORD, mergeable_ranks=ranks, special_tokens=special)


def text_ids(text: str | None, encoding: tiktoken.Encoding) -> bytes:
    """Little-endian unsigned 32-bit ids of a whole text, encoded piece by piece."""
    found = []
    for piece in pieces(text or ""):
        try:
            parts = [encoding.encode_to_numpy(piece, allowed_special="all")]
        except ValueError:
            # A run of about a million blanks is too long for the pattern to step back in. The
            # last blank of a run belongs to the next word anyway, so the run can end before it.
            parts = [encoding.encode_to_numpy(part, allowed_special="all") for part in LAST_BLANK.split(piece)]
        found.extend(ids.astype("<u4").tobytes() for ids in parts)
    return b"".join(found)


def cut_documents(
    docs: DataFrame,
    window: int = WINDOW,
    end_id: int = END_ID,
    vocabulary: str = VOCABULARY,
    folder: str | None = None,
) -> DataFrame:
    """Tokenise ``doc_id, text`` and cut each document into pieces of at most ``window`` ids.

    Returns ``doc_id, start, length, ids, doc_tokens``: ``ids`` holds little-endian unsigned
    32-bit token ids. Every document ends with ``end_id``, so a null or empty text makes one
    piece of one id.
    """

    def cut(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_encoding(tokenizer_path(vocabulary, folder))
        end = end_id.to_bytes(ID_BYTES, "little")
        for table in tables:
            for first in range(0, table.num_rows, 1000):
                rows, starts, parts, totals = [], [], [], []
                for row, text in enumerate(table.column("text").slice(first, 1000).to_pylist(), first):
                    whole = text_ids(text, encoding) + end
                    for at in range(0, len(whole), window * ID_BYTES):
                        rows.append(row)
                        starts.append(at // ID_BYTES)
                        parts.append(whole[at : at + window * ID_BYTES])
                        totals.append(len(whole) // ID_BYTES)
                yield pa.RecordBatch.from_arrays(
                    [
                        table.column("doc_id").take(pa.array(rows)),
                        pa.array(starts, pa.int64()),
                        pa.array([len(part) // ID_BYTES for part in parts], pa.int64()),
                        pa.array(parts, pa.binary()),
                        pa.array(totals, pa.int64()),
                    ],
                    ["doc_id", "start", "length", "ids", "doc_tokens"],
                )

    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
            T.StructField("doc_tokens", T.LongType()),
        ]
    )
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


class OpenSequences:
    """Sequences with room left, found by the tightest fit.

    A segment tree over the rooms 0 to ``window`` counts the open sequences below each node.
    """

    def __init__(self, window: int):
        self._window = window
        self._leaves = 1 << window.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._open = defaultdict(list)
        self._made = 0

    def _add(self, room: int, change: int) -> None:
        node = self._leaves + room
        while node:
            self._count[node] += change
            node >>= 1

    def _tightest(self, length: int) -> int | None:
        """The least room of an open sequence that holds ``length`` ids."""
        node = self._leaves + length
        while not self._count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node *= 2
            node += not self._count[node]
        return node - self._leaves

    def place(self, length: int) -> tuple[int, int]:
        """(sequence number, offset) for a piece of 1 to ``window`` ids."""
        room = self._tightest(length)
        if room is None:
            number, room = self._made, self._window
            self._made += 1
        else:
            number = self._open[room].pop()
            self._add(room, -1)
        left = room - length
        if left:
            self._open[left].append(number)
            self._add(left, 1)
        return number, self._window - room


def pack_pieces(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id, start, length``.

    Pieces are dealt evenly over tasks, and each task packs its own longest first, so the
    result depends on the rows and the number of tasks alone. A task holds its open
    sequences, not its pieces. Pieces of equal length are taken by document and start. Other
    columns of ``pieces`` are kept; columns of the added names are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 40
        sequences = OpenSequences(window)
        for batch in batches:
            placed = [sequences.place(length) for length in batch.column("length").to_pylist()]
            ids, offsets = zip(*placed) if placed else ((), ())
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns,
                    pa.array([base + i for i in ids], pa.int64()),
                    pa.array(offsets, pa.int64()),
                ],
                [*batch.schema.names, "sequence_id", "offset"],
            )

    schema = T.StructType(
        [*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    )
    return (
        pieces.repartition("doc_id", "start")
        .sortWithinPartitions(F.desc("length"), "doc_id", "start")
        .mapInArrow(pack, schema)
    )


def packed_documents(docs: DataFrame) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    pieces = cut_documents(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(pieces).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of ``documents`` packed into sequences of at most 2048 tokens."""
    return packed_documents(read_table(spark, folder, "documents"))
