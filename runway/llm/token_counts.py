"""Token counts of whole texts: batches of text go in, only lengths come out."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.llm.text_units import UnitValues, tokenizer_path
from runway.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"


@cache
def _unit_lengths(path: str) -> UnitValues:
    """One per Python worker, so that later tasks find the units of earlier ones."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)

    def lengths(units: list[str]) -> Iterator[int]:
        return map(len, tokenizer.encode_batch_fast(units, add_special_tokens=False))

    return UnitValues(lengths)


def token_count(text: str, vocabulary: str = VOCABULARY, folder: str | None = None) -> Column:
    """Number of tokens of the text column ``text``; 0 for a null or empty text.

    ``vocabulary`` is a byte-level BPE file of the ``tokenizers`` library. No begin or end
    token is counted; strings of special tokens inside a text count as one token.
    """

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        totals = np.zeros(len(texts), dtype="int64")
        units = _unit_lengths(tokenizer_path(vocabulary, folder))
        for row, lengths in units.by_row(texts.to_pylist()):
            totals[row] += sum(lengths)
        return pa.array(totals)

    return count(F.col(text))


def count_tokens(
    docs: DataFrame, limit: int = 512, vocabulary: str = VOCABULARY, folder: str | None = None
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` to every row of ``docs``.

    Columns of these names that ``docs`` already has are replaced.
    """
    return docs.withColumns(
        {
            "n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"),
            "n_tokens": token_count("text", vocabulary, folder),
        }
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every row of ``documents``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs).select("doc_id", "n_bytes", "n_tokens", "over_limit")
