"""The stages from raw documents to packed sequences, on made-up documents and odd tables."""

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from runway.llm import language_id, nearest_vectors, quality_rules, repeated_passages, simhash
from runway.llm.text_units import tokenizer_path

FRENCH = " ".join(f"Le chat{i} voit maison{i} et lune{i} sous étoile{i}." for i in range(30))
PASSAGE = " ".join(f"shared{i} words{i} of passage{i}" for i in range(15))


def _own(name: str, n: int = 40) -> str:
    return " ".join(f"The {name}{i} saw {name}house{i} near {name}tree{i}." for i in range(n))


TEXTS = {
    1: _own("dog"),
    2: _own("dog"),  # a copy
    3: _own("bird") + " " + PASSAGE,
    4: _own("fish") + " " + PASSAGE + " and the end of it.",
    5: FRENCH,
    6: None,
    7: "",
    8: "12345 67890 " * 60,
    9: "# $ % the " * 80,
    10: "too short to keep",
}
EXTRA = (
    "fingerprint root place component_id key version lang_pred score found document n_words n_lines kept base_failed "
    "_words passages left _passages _doc_id at"
).split()


@pytest.fixture
def table(spark):
    """Documents whose extra columns bear all the names that stages use inside."""

    def build(rows):
        schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, "
        schema += ", ".join(f"`{name}` string" for name in EXTRA)
        return spark.createDataFrame([(*row, *[f"own {name}" for name in EXTRA]) for row in rows], schema)

    return build


@pytest.fixture
def folder(table, tmp_path):
    rows = [(i, text, {5: "fr", 8: None}.get(i, "en"), "s", len(text or "")) for i, text in TEXTS.items()]
    table([*rows, rows[0], (None, _own("cat"), None, None, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_good_documents_end_up_in_sequences(spark, folder):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json", None))
    texts = defaultdict(bytes)
    for row in corpus_pipeline.run(spark, folder).orderBy("start").collect():
        texts[row.doc_id] += bytes(row.ids)
        assert len(row.ids) == 4 * row.length and row.offset + row.length <= 2048
    found = {i: tokenizer.decode(np.frombuffer(ids, "<u4")[:-1].tolist()) for i, ids in texts.items()}
    want = {i: TEXTS[i] for i in (1, 3, 5)} | {4: _own("fish") + " and the end of it.", None: _own("cat")}
    assert found == want


def test_stages_leave_other_columns_alone(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.schema.names == docs.schema.names, name
        rows = kept.collect()
        assert rows and all(row[extra] == f"own {extra}" for row in rows for extra in EXTRA), name
        assert stage(spark, docs.where("doc_id < 0"), folder).count() == 0, name


def test_each_stage_follows_its_parameters(table):
    docs = table([(i, text, "fr" if i == 5 else "en", "s", 0) for i, text in TEXTS.items()])

    def ids(rows):
        return sorted(row.doc_id for row in rows.select("doc_id").collect())

    assert ids(language_id.keep_identified(docs)) == [1, 2, 3, 4, 5, 9, 10]
    assert ids(language_id.keep_identified(docs, ["fr"])) == [5]
    assert ids(language_id.keep_identified(docs, min_score=1.1)) == []
    assert ids(quality_rules.keep_good_documents(docs)) == [1, 2, 3, 4, 5]
    assert ids(simhash.keep_one_per_group(docs)) == [1, 3, 4, 5, 6, 8, 9, 10]
    assert ids(repeated_passages.cut_repeated_passages(docs)) == [1, 3, 4, 5, 6, 7, 8, 9, 10]


def test_languages_are_named_where_they_are_missing(table):
    labelled = [(i, text, lang, "s", 0) for i in range(20) for text, lang in ((FRENCH[i:], "fr"), (_own("dog")[i:], "en"))]
    docs = table([*labelled, (100, FRENCH[50:], None, "s", 0), (101, _own("cow"), None, "s", 0), (102, FRENCH, "xx", "s", 0)])
    named = {row.doc_id: row.lang for row in language_id.keep_identified(docs).where("doc_id >= 100").collect()}
    assert named == {100: "fr", 101: "en", 102: "xx"}


def test_repeated_ids_do_not_enlarge_the_sample(table):
    docs = table([(1, f"text {i}", "en", "s", 0) for i in range(300)])
    assert language_id.labelled_sample(docs, 5).count() == 1


def test_searches_among_equal_vectors_end(spark):
    rows = [(i, [float(i % 6 == k) for k in range(6)]) for i in range(2560)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    queries = table.where("vec_id < 12")
    found = nearest_vectors.nearest(table, queries.union(queries), k=20).collect()
    assert len(found) == 240 and all(row.score == 1.0 for row in found)
    assert len({(row.query_id, row.vec_id) for row in found}) == 240
