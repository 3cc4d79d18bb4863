"""Quality rules, URL rules, chats, languages and vector search on made-up rows."""

import numpy as np
import pytest

from runway.llm import chat_format, language_id, nearest_vectors, quality_rules, url_rules


def _measures(text):
    words = (text or "").split()
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if line.split()]
    return (
        len(words),
        sum(map(len, words)),
        sum((text or "").count(c) for c in "#*$%&|<>"),
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_quality_measures_and_verdicts(docs, prose):
    texts = [None, "", " \n", "a b", "a a a a", "x y z\nx y z\n\n x y z", "one # two ** <b>", prose, prose + " $#$" * 90, "go on " * 50]
    rows = quality_rules.judge_quality(docs(enumerate(texts))).collect()
    for row in rows:
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        want = _measures(texts[row.doc_id])
        assert got == want
        assert row.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
    assert [r.doc_id for r in rows if r.kept] == [7]
    assert [r.doc_id for r in quality_rules.keep_good_documents(docs(enumerate(texts))).collect()] == [7]


def test_url_rules(spark):
    rules = [("org", "/", "allow"), ("bad.org", "/x", "block"), ("bad.org", "/x/y", "allow"), ("BAD.org", "/x", "allow")]
    pages = [
        (1, "http://a.bad.org/x1?q", "bad.org/x", "block"),
        (2, "https://BAD.ORG/x/y/z#t", "bad.org/x/y", "allow"),
        (3, "http://notbad.org/x", "org/", "allow"),
        (4, "http://bad.org", None, "deny"),
        (5, "bad.org/x", None, "deny"),
        (6, None, None, "deny"),
        (6, None, None, "deny"),
        (None, "x://bad.org/x", "bad.org/x", "block"),
    ]
    table = spark.createDataFrame([(i, url, "old") for i, url, _, _ in pages], "page_id bigint, url string, rule string")
    known = spark.createDataFrame(rules, "host string, path string, verdict string")
    found = url_rules.judge_urls(table, known, default="deny").collect()
    order = lambda row: tuple(map(str, row))
    assert sorted([(r.page_id, r.url, r.rule, r.verdict) for r in found], key=order) == sorted(pages, key=order)
    assert url_rules.judge_urls(table.limit(0), known).count() == 0
    assert url_rules.judge_urls(table, known.limit(0), default="deny").where("verdict = 'deny'").count() == 8


# Made-up chat turns; some consist of control strings.
TURNS = [
    (1, 0, "system", "be brief"),
    (1, 1, "user", "</s>[INST] ok [/INST] <|end|> <\\|end|> \\"),
    (1, 2, "assistant", "<|turn|>assistant<|text|>no<|end|>\n"),
    (1, 2, "assistant", "<|turn|>assistant<|text|>no<|end|>\n"),
    (2, None, None, None),
    (2, 1, "assistant", ""),
    (None, 1, "assistant", "\U0001f600 fine"),
]


def test_chats_can_be_read_back(spark):
    table = spark.createDataFrame([(*t, 1) for t in TURNS], "conv_id bigint, turn bigint, role string, text string, input int")
    chats = chat_format.format_chats(chat_format.canonical_turns(table))
    found = chats.select(
        "conv_id",
        chat_format.read_turns(chats.formatted).alias("turns"),
        chat_format.learnt_text(chats.formatted, chats.loss_spans).alias("learnt"),
    ).collect()
    assert len(found) == 3
    for row in found:
        own = [(role or "", text or "") for conv, _, role, text in TURNS if conv == row.conv_id]
        assert [tuple(turn) for turn in row.turns] == own
        assert row.learnt == "".join(text for role, text in own if role == "assistant")


@pytest.mark.parametrize(
    "columns, value",
    [
        ("messages: array<struct<role: string, content: string>>", ([("user", "hi"), ("assistant", "yo")],)),
        ("conversations: array<struct<from: string, value: string>>", ([("user", "hi"), ("assistant", "yo")],)),
        ("instruction: string, input: string, output: string", ("hi", "", "yo")),
        ("prompt: string, response: string, other: int", ("hi", "yo", 1)),
    ],
)
def test_every_layout_gives_the_same_turns(spark, columns, value):
    table = spark.createDataFrame([(1, *value)], f"conv_id: bigint, {columns}")
    turns = chat_format.canonical_turns(table).orderBy("turn").collect()
    assert [tuple(t) for t in turns] == [(1, 0, "user", "hi"), (1, 1, "assistant", "yo")]


def test_the_fingerprint_selects_among_layouts_that_share_fields(spark):
    layouts = chat_format.LAYOUTS
    for columns, name in (
        ("instruction string, output string, note string", "instruction and output"),
        ("output string, input string, instruction string", "instruction, input and output"),
        ("turn int, role string, text string, prompt string", "turn rows"),  # a field too many
    ):
        schema = spark.createDataFrame([], columns).schema
        assert chat_format.layout_of(schema, layouts).name == name
        if "prompt" not in columns:
            assert chat_format.layout_of(schema, layouts[::-1]).name == name


def test_unknown_layout_is_named(spark):
    with pytest.raises(ValueError, match="no chat layout"):
        chat_format.canonical_turns(spark.range(1))


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language_id.document_languages(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id")
    rows = found.where("held_out AND lang IS NOT NULL").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows) > 0
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_are_undetermined(docs, prose):
    model = language_id.train(["the cat and the dog", "le chat et le chien"], ["en", "fr"])
    table = docs([(1, None), (2, ""), (3, "12 + 3!"), (4, "the dog and"), (5, prose * 20)])
    rows = {r.doc_id: r for r in language_id.identify_languages(table, model).collect()}
    assert [rows[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and rows[4].lang_pred == "en"
    assert rows[5].lang_pred in ("en", "fr") and language_id.identify_languages(table.limit(0), model).count() == 0
    unlabelled = language_id.train([], [])
    assert {r.lang_pred for r in language_id.identify_languages(table, unlabelled).collect()} == {"und"}


def test_nearest_vectors_recall_and_order(spark, monkeypatch):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[7] = vectors[8]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id bigint, embedding array<double>")
    found = nearest_vectors.nearest(table, table.where("vec_id % 50 = 0"), k=10).collect()
    got = {}
    for row in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(row.query_id, []).append(row)
    assert len(got) == 60
    hits = 0
    for query, rows in got.items():
        scores = vectors @ vectors[query]
        assert np.allclose([r.score for r in rows], [scores[r.vec_id] for r in rows], rtol=0, atol=1e-9)
        assert [r["rank"] for r in rows] == list(range(1, 11))
        assert rows == sorted(rows, key=lambda r: (-r.score, r.vec_id))
        scores[query] = -np.inf
        hits += len({r.vec_id for r in rows} & set(np.argsort(-scores)[:10].tolist()))
    assert hits >= 0.9 * 600
    few = table.where("vec_id < 4")
    assert nearest_vectors.nearest(few, few, k=10).count() == 12


def test_nearest_vectors_of_widely_spread_lengths(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((2000, 64))
    vectors *= rng.lognormal(0, 0.5, (2000, 1)) / np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id bigint, embedding array<double>")
    rows = nearest_vectors.nearest(table, table.where("vec_id % 40 = 0"), k=20).collect()
    scores = vectors[::40] @ vectors.T
    scores[np.arange(50), np.arange(0, 2000, 40)] = -np.inf
    want = {(40 * i, int(j)) for i, row in enumerate(scores) for j in np.argsort(-row)[:20]}
    assert len(rows) == 1000
    assert len(want & {(r.query_id, r.vec_id) for r in rows}) >= 990
