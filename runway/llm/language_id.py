"""Language identification with a string kernel and ridge regression.

Two texts are similar when they share many distinct n-grams of one to three bytes (a blended
spectrum kernel on n-gram presence). A few labelled texts serve as landmarks: the Nystroem
method describes every text by its kernel values with these alone, and one ridge regression
per language, against all other languages, scores it. Since the score is linear in the n-grams
of a text, the landmarks fold into one weight per n-gram and language, and a batch of texts is
scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runway.llm.text_units import byte_pieces
from runway.sources.tables import read_table

UNKNOWN = "und"
SAMPLE_PER_LANGUAGE = 200  # labelled texts that the model learns from, at most
LANDMARKS_PER_LANGUAGE = 40
SAMPLE_CHARS = 100_000  # of each of them, at most
MIN_SCORE = 0.2  # a text that scores less is too unlike all languages to be called one of them
RIDGE = 1e-3
FOLDS = 5

# Texts scored together, and bytes of a text looked at together: these bound a task's memory.
_BATCH_TEXTS = 32
_PIECE_BYTES = 1 << 16


def _fold(byte: int) -> int:
    """Bytes as symbols: A-Z in either case 1 to 26, bytes over 127 after these, the rest 0."""
    if byte > 127:
        return byte - 101
    return ord(chr(byte).lower()) - 96 if chr(byte).isalpha() else 0


_SYMBOLS = 155
_FOLDED = bytes(map(_fold, range(256)))
# n-grams are numbered one after another: single symbols first, then pairs, then triples.
_PAIRS, _TRIPLES, _ALL = _SYMBOLS, _SYMBOLS + _SYMBOLS**2, _SYMBOLS + _SYMBOLS**2 + _SYMBOLS**3


class LanguageModel(NamedTuple):
    """n-gram codes in ascending order, their weights per language, and the languages."""

    ngrams: np.ndarray
    weights: np.ndarray
    languages: list[str]


def _ngram_codes(piece: bytes) -> np.ndarray:
    """Numbers of all n-grams of one to three bytes, with a blank on either side."""
    one = np.frombuffer(b"\0" + piece.translate(_FOLDED) + b"\0", dtype="uint8").astype("int32")
    two = one[:-1] * _SYMBOLS + one[1:]
    return np.concatenate([one, two + _PAIRS, two[:-1] * _SYMBOLS + one[2:] + _TRIPLES])


def _presence(texts: list[str], place: np.ndarray, size: int) -> np.ndarray:
    """A row per text with 1 for each known n-gram it holds, scaled to length 1."""
    found = np.zeros((len(texts), size + 1), dtype="float32")
    for row, text in zip(found, texts):
        for piece in byte_pieces(text.encode(), _PIECE_BYTES):
            row[place[_ngram_codes(piece)]] = 1
    found = found[:, :size]
    return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))


def _places(ngrams: np.ndarray) -> np.ndarray:
    """For each n-gram code its place in ``ngrams``, or their number if it isn't there."""
    place = np.full(_ALL, len(ngrams), dtype="int32")
    place[ngrams] = np.arange(len(ngrams))
    return place


def train(texts: list[str], languages: list[str], landmarks: int = LANDMARKS_PER_LANGUAGE) -> LanguageModel:
    """Fit the model to labelled texts; the first ``landmarks`` of each language are landmarks."""
    names = sorted(set(languages))
    labels = np.array([names.index(language) for language in languages], dtype=int)
    chosen = [i for k in range(len(names)) for i in np.flatnonzero(labels == k)[:landmarks]]
    pieces = (piece for i in chosen for piece in byte_pieces(texts[i].encode(), _PIECE_BYTES))
    codes = [np.unique(_ngram_codes(piece)) for piece in pieces]
    ngrams = np.unique(np.concatenate(codes)) if codes else np.zeros(0, dtype="int32")
    rows = _presence(texts, _places(ngrams), len(ngrams)).astype("float64")
    marks = rows[chosen]
    with_marks, among_marks = rows @ marks.T, marks @ marks.T
    targets = np.eye(len(names))[labels] if names else np.zeros((0, 0))
    system = with_marks.T @ with_marks + RIDGE * (among_marks + np.eye(len(chosen)))
    shares = np.linalg.solve(system, with_marks.T @ targets)
    return LanguageModel(ngrams, (marks.T @ shares).astype("float32"), names)


def labelled_sample(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """At most ``per_language`` texts of each ``lang``, chosen by a hash of ``doc_id``.

    Rows are ranked without their texts. The chosen ids, as bounded as the sample itself, are
    then sent to every task, so that no other text leaves its place. Rows that share ``lang`` and
    ``doc_id`` count as one.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        docs.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
        .select("lang", "doc_id")
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= per_language)
        .select("lang", "doc_id")
    )
    rows = docs.join(F.broadcast(chosen), ["lang", "doc_id"], "left_semi").select("doc_id", "text", "lang")
    return rows.dropDuplicates(["lang", "doc_id"])


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning: every fifth by a checksum of its id."""
    remainder = F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS
    return F.coalesce(remainder == 0, F.lit(False))


def learn_languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Train on a bounded sample of the labelled documents that aren't held out.

    The sample, at most ``per_language`` texts for each language and 100,000 characters of each,
    is the only text that reaches the driver.
    """
    sample = labelled_sample(docs.where(~held_out()), per_language)
    rows = sample.withColumn("text", F.substring("text", 1, SAMPLE_CHARS)).orderBy("doc_id", "text").collect()
    return train([row["text"] for row in rows], [row["lang"] for row in rows])


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, from its whole ``text`` alone.

    A null text, one without a letter, and any text under a model without languages are
    ``und`` with score 0. Existing columns of these names are replaced.
    """

    @F.arrow_udf(T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())]))
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        place = _places(model.ngrams)
        for batch in batches:
            names = np.full(len(batch), UNKNOWN, dtype=object)
            scores = np.zeros(len(batch))
            known = np.flatnonzero(batch.is_valid()) if model.languages else []
            for first in range(0, len(known), _BATCH_TEXTS):
                rows = known[first : first + _BATCH_TEXTS]
                texts = batch.take(pa.array(rows)).to_pylist()
                values = _presence(texts, place, len(model.ngrams)) @ model.weights
                names[rows] = np.array(model.languages, dtype=object)[values.argmax(axis=1)]
                scores[rows] = values.max(axis=1).clip(0, 1)
            columns = [pa.array(names, pa.string()), pa.array(scores)]
            yield pa.StructArray.from_arrays(columns, ["lang", "score"])

    lettered = F.when(F.col(text).rlike(r"\p{L}"), F.col(text))
    once = predict.asNondeterministic()  # or a filter on the result would have it predicted twice
    return (
        docs.withColumn("_found", once(lettered))
        .withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score")})
        .drop("_found")
    )


def keep_identified(
    docs: DataFrame, languages: Sequence[str] | None = None, min_score: float = MIN_SCORE
) -> DataFrame:
    """The documents whose text is in one of ``languages`` (default: any), learnt from the labels of ``docs``.

    Texts that are null, have no letter, or score less than ``min_score`` go. Those that stay get
    the language found as ``lang`` if they had none; nothing else about them changes. If no document
    has a label, nothing can be identified, and only texts without a letter go.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = docs.select(F.struct("*").alias("document"))
    found = F.col("lang_pred") != UNKNOWN if languages is None else F.col("lang_pred").isin(*languages)
    named = F.col("document").withField("lang", F.coalesce("document.lang", "lang_pred"))
    return (
        identify_languages(rows, model, "document.text")
        .where(found & (F.col("score") >= min_score))
        .select(named.alias("document"))
        .select("document.*")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every row of ``documents``, with the held-out ones marked."""
    docs = read_table(spark, folder, "documents")
    found = identify_languages(docs.select("doc_id", "text"), learn_languages(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
