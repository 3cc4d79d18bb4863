"""Aligning the tokens that two vocabularies make of the same text, by the bytes they cover.

Each tokenisation is a sparse 0/1 matrix that says which bytes a token covers. The product of the
one with the transpose of the other links all tokens that overlap. Where tokens of both end at
the same byte, the text falls into groups; the product of the matrices that say which group a
token is in links all tokens that share a group.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runway.llm.packing import byte_encoding
from runway.llm.storage import stored
from runway.llm.text_units import LAST_BLANK, WHITE, batches, tokenizer_path
from runway.sources.tables import read_table

BYTE_PAIRS, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
ALIGNED_CHARS = 1 << 19  # of texts that are aligned at once
BLOCK_LINKS = 1 << 20  # links of the documents whose counts are looked up together
BATCH_TEXTS = 100  # texts whose results leave a task together

# No token of either vocabulary goes on from a character that isn't white to a space, so texts
# can be cut there, and both make the same tokens of the parts.
_BEFORE_SPACE = re.compile(f"[^{WHITE}](?= )")


class Rows(NamedTuple):
    """A sparse 0/1 matrix: row ``i`` has its ones at ``columns[starts[i]:starts[i + 1]]``, ascending."""

    starts: np.ndarray
    columns: np.ndarray


def product(left: Rows, right: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of each entry of ``left @ right`` that isn't 0, in order.

    Each row of the result is put together from the rows of ``right`` that the ones of that row
    of ``left`` point to. These rows must come in ascending order, as those of byte ranges and
    groups do, so that equal columns are neighbours and add up.
    """
    sizes = np.diff(right.starts)[left.columns]
    rows = np.repeat(np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts)), sizes)
    starts = right.starts[left.columns] - np.cumsum(sizes) + sizes
    columns = right.columns[np.arange(len(rows)) + np.repeat(starts, sizes)]
    new = np.flatnonzero(np.diff(rows, prepend=-1) | np.diff(columns, prepend=-1))
    return rows[new], columns[new], np.diff(new, append=len(rows))


class Alignment:
    """The tokens of one stretch of bytes in both vocabularies, given by their lengths in bytes."""

    def __init__(self, a_bytes: np.ndarray, b_bytes: np.ndarray):
        self._a, self._b = (np.append(0, np.cumsum(lengths)) for lengths in (a_bytes, b_bytes))
        self.ends = np.intersect1d(self._a[1:], self._b[1:], assume_unique=True)  # where groups end
        self.a_after, self.b_after = (np.searchsorted(x, self.ends) for x in (self._a, self._b))

    def overlaps(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of the A and B tokens that overlap, and in how many bytes."""
        every_byte = np.arange(self._a[-1] + 1)
        b_of_byte = np.repeat(np.arange(len(self._b) - 1), np.diff(self._b))
        return product(Rows(self._a, every_byte[:-1]), Rows(every_byte, b_of_byte))

    def _groups(self) -> tuple[Rows, Rows]:
        """The group of each A token, and the B tokens of each group."""
        group_of_a = np.repeat(np.arange(len(self.ends)), np.diff(self.a_after, prepend=0))
        b_of_group = Rows(np.append(0, self.b_after), np.arange(len(self._b) - 1))
        return Rows(np.arange(len(group_of_a) + 1), group_of_a), b_of_group

    def group_mates(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of all A and B tokens that share a group.

        A text of one character over and over can be a single group, with a pair for each A token
        and each B token; :meth:`count_group_mates` doesn't build them.
        """
        return product(*self._groups())[:2]

    def count_group_mates(self) -> np.ndarray:
        """For each A token the number of B tokens in its group: the row sizes of the product."""
        of_a, of_group = self._groups()
        return np.diff(of_group.starts)[of_a.columns]


class TextAlignment(NamedTuple):
    """The aligned tokens of a text, as columns of :func:`align_documents`."""

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    n_group_mates: int = 0
    groups: str = ""
    links: bytes = b""


class Vocabularies:
    """Both vocabularies; one per Python worker."""

    def __init__(self, a_path: str, b_path: str):
        from sentencepiece import SentencePieceProcessor

        self._a = byte_encoding(a_path)
        self._b = SentencePieceProcessor(model_file=b_path)
        a_tokens = {i: self._a.decode_single_token_bytes(i) for i in range(self._a.n_vocab)}
        self._b_tokens = [self._piece_bytes(i) for i in range(self._b.get_piece_size())]
        self._a_sizes = np.array([len(token) for token in a_tokens.values()])
        self._b_sizes = np.array([len(token) for token in self._b_tokens])
        self.b_count = len(self._b_tokens)
        # Numbers of id pairs; as 32-bit numbers they take half the room when links are shuffled.
        self.link_type = np.dtype("<i4" if len(a_tokens) * self.b_count < 1 << 31 else "<i8")
        self._a_names = self._names(len(a_tokens), "|")
        self._b_names = self._names(len(self._b_tokens), ";")

    @staticmethod
    def _names(size: int, last: str) -> np.ndarray:
        """The text of each id within a group and, in the second row, at the end of its side."""
        return np.array([[f"{i}{mark}" for i in range(size)] for mark in (",", last)], dtype=object)

    def _piece_bytes(self, number: int) -> bytes:
        piece = self._b.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if self._b.is_byte(number) else piece.replace("▁", " ").encode()

    def a_ids(self, text: str) -> np.ndarray:
        try:
            found = [self._a.encode_to_numpy(text, disallowed_special=())]
        except ValueError:  # too many blanks in a row for the split pattern
            found = [self._a.encode_to_numpy(part, disallowed_special=()) for part in LAST_BLANK.split(text)]
        return np.concatenate(found).astype("int64")

    def b_ids(self, text: str) -> list[int]:
        """The library puts a space before each text, so the one that ``text`` begins with is left out."""
        return self._b.encode(text[1:]) or [self._b.piece_to_id("▁")]

    def _align(self, texts: list[str]) -> Iterator[TextAlignment | None]:
        """Each text begins with a space. All are laid end to end and aligned at once; null if B alters one."""
        b_ids = [self.b_ids(text) for text in texts]
        same = [b"".join(map(self._b_tokens.__getitem__, ids)) == text.encode() for text, ids in zip(texts, b_ids)]
        a_ids = [self.a_ids(text) if kept else np.zeros(0, "int64") for text, kept in zip(texts, same)]
        b_ids = [np.array(ids if kept else [], "int64") for ids, kept in zip(b_ids, same)]
        a, b = np.concatenate(a_ids), np.concatenate(b_ids)
        a_end, b_end = (np.cumsum([0, *map(len, ids)]) for ids in (a_ids, b_ids))
        aligned = Alignment(self._a_sizes[a], self._b_sizes[b])
        first, second, _ = aligned.overlaps()
        links = (a[first] * self.b_count + b[second]).astype(self.link_type)
        link_end = np.searchsorted(first, a_end)
        group_end = np.searchsorted(aligned.a_after, a_end, "right")
        mates = np.append(0, np.cumsum(aligned.count_group_mates()))[a_end]
        counts = np.diff([a_end, b_end, group_end, mates]).T.tolist()
        names, name_end = self._group_texts(a, b, aligned), a_end + b_end
        for i, kept in enumerate(same):
            groups = "".join(names[name_end[i] : name_end[i + 1]])
            yield TextAlignment(*counts[i], groups, links[link_end[i] : link_end[i + 1]].tobytes()) if kept else None

    def _group_texts(self, a: np.ndarray, b: np.ndarray, aligned: Alignment) -> np.ndarray:
        """The ids of each group, those of A before those of B, each with the mark that follows it."""
        texts = np.empty(len(a) + len(b), dtype=object)
        sides = ((a, aligned.a_after, self._a_names), (b, aligned.b_after, self._b_names))
        sizes = [np.diff(after, prepend=0) for _, after, _ in sides]
        before = np.append(0, aligned.b_after)[:-1], aligned.a_after  # tokens of the other side
        for (ids, after, names), size, others in zip(sides, sizes, before):
            last = np.zeros(len(ids), dtype=int)
            last[after - 1] = 1
            texts[np.arange(len(ids)) + np.repeat(others, size)] = names[last, ids]
        return texts

    def align_texts(self, texts: list[str | None]) -> list[TextAlignment]:
        """The alignment of each whole text with a space before it; all zero if B alters the text."""
        parts: list[list[TextAlignment | None]] = [[] for _ in texts]
        for group in batches((text and " " + text for text in texts), ALIGNED_CHARS, _BEFORE_SPACE):
            rows, pieces = zip(*group)
            for row, part in zip(rows, self._align(pieces)):
                parts[row].append(part)
        return list(map(_joined, parts))


def _joined(parts: list[TextAlignment | None]) -> TextAlignment:
    """The alignment of a text from those of its pieces."""
    if None in parts:
        return TextAlignment()
    *counts, groups, links = zip(*parts)
    return TextAlignment(*map(sum, counts), "".join(groups)[:-1], b"".join(links))


def vocabulary_size(name: str = PIECES, folder: str | None = None) -> int:
    """How many ids a sentencepiece model has."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=tokenizer_path(name, folder)).get_piece_size()


@cache
def _vocabularies(a_path: str, b_path: str) -> Vocabularies:
    return Vocabularies(a_path, b_path)


def align_documents(
    docs: DataFrame, a_vocabulary: str = BYTE_PAIRS, b_vocabulary: str = PIECES, folder: str | None = None
) -> DataFrame:
    """The aligned tokens of each row with ``doc_id, text``, both encoding the text after a space.

    ``n_a`` and ``n_b`` count the tokens, ``n_groups`` the stretches between bytes where tokens of
    both end, and ``n_group_mates`` the A-B pairs that share such a group. ``groups`` has the ids
    of each, as in ``a1,a2|b1;a3|b2,b3``. ``links`` has a number for every pair of tokens that
    overlap: the A id times the size of vocabulary B, plus the B id. ``block`` numbers runs of documents with about a million links.

    ``a_vocabulary`` is a byte-level BPE file of the tokenizers library, ``b_vocabulary`` a model of
    sentencepiece, both in ``folder`` (default: ``TOKENIZER_DIR``). Strings of special tokens are
    plain text. Null and empty texts, and texts that B alters (it writes spaces as U+2581, so it
    can't tell the two apart), have no tokens: counts are 0, ``groups`` and ``links`` empty.
    """
    counts = ["n_a", "n_b", "n_groups", "n_group_mates"]
    link_type = _vocabularies(tokenizer_path(a_vocabulary, folder), tokenizer_path(b_vocabulary, folder)).link_type

    def align(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = _vocabularies(*(tokenizer_path(name, folder) for name in (a_vocabulary, b_vocabulary)))
        first_block, before = TaskContext.get().partitionId() << 32, 0
        for table in tables:
            for first in range(0, table.num_rows, BATCH_TEXTS):
                part = table.slice(first, BATCH_TEXTS)
                *numbers, groups, links = zip(*vocabularies.align_texts(part.column("text").to_pylist()))
                ends = np.cumsum([0, *(len(codes) // link_type.itemsize for codes in links)])
                blocks = first_block + (before + ends[:-1]) // BLOCK_LINKS
                before += ends[-1]
                codes = pa.ListArray.from_arrays(ends.astype("int32"), np.frombuffer(b"".join(links), link_type))
                columns = [part.column("doc_id"), *map(pa.array, [blocks, *numbers, groups]), codes]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            *(T.StructField(name, T.LongType()) for name in ["block", *counts]),
            T.StructField("groups", T.StringType()),
            T.StructField("links", T.ArrayType(T.IntegerType() if link_type.itemsize == 4 else T.LongType())),
        ]
    )
    return docs.select("doc_id", "text").mapInArrow(align, schema)


def count_links(pairs: DataFrame, b_count: int) -> DataFrame:
    """``link, count, best`` of every ``link``: its sum of ``n``, and whether no other with its B id has more.

    ``b_count`` is the size of vocabulary B.
    """
    counts = pairs.groupBy("link").agg(F.sum("n").alias("count"))
    of_b = Window.partitionBy(F.col("link") % b_count)
    return counts.withColumn("best", F.col("count") == F.max("count").over(of_b))


def add_link_counts(aligned: DataFrame, b_count: int) -> DataFrame:
    """Replace ``links`` and ``block`` by ``n_links``, ``n_best`` and ``count_sum``.

    ``count_sum`` adds up how often each link's pair of ids is linked in all rows, ``n_best``
    counts the links whose pair is the most frequent of its B id. ``aligned`` has rows of
    :func:`align_documents`, stored, as it is read several times, and ``b_count`` is the size of
    vocabulary B. The links of a block are looked
    up together: each pair is asked for once a block, however many of its documents hold it.
    """
    pairs = aligned.select("block", F.explode("links").alias("link")).groupBy("block", "link").agg(F.count("*").alias("n"))
    known = pairs.join(count_links(pairs, b_count), "link").select(F.col("block").alias("of_block"), "link", "count", "best")
    rest = [name for name in aligned.columns if name not in ("block", "links")]

    def look_up(rows: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known.column("link").to_numpy())
        links, counts, best = (known.column(name).to_numpy()[order] for name in ("link", "count", "best"))
        lists = rows.column("links").combine_chunks()
        at = np.searchsorted(links, lists.flatten().to_numpy())
        ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
        sums = [np.append(0, np.cumsum(values[at], dtype="int64"))[ends] for values in (best, counts)]
        found = rows.select(rest)
        for name, values in zip(("n_links", "n_best", "count_sum"), (ends, *sums)):
            found = found.append_column(name, pa.array(np.diff(values)))
        return found

    added = [T.StructField(name, T.LongType()) for name in ("n_links", "n_best", "count_sum")]
    schema = T.StructType([*(aligned.schema[name] for name in rest), *added])
    return aligned.groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(look_up, schema)


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies align in every row of ``documents``."""
    aligned = align_documents(read_table(spark, folder, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rows = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    return add_link_counts(rows, vocabulary_size()).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
        "n_group_mates",
    )
