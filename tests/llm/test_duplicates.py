"""SimHash groups and repeated passages against brute force on small made-up texts."""

import random
from collections import defaultdict

import numpy as np
from xxhash import xxh64_intdigest

from runway.llm import repeated_passages, simhash
from runway.llm.components import connected_components


def _words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def test_fingerprint_is_the_majority_of_shingle_bits(prose):
    for text in (prose, "One two", "A b C d", "a b c a b c a b c", " ", None, "\u00c9t\u00e9 X y z"):
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles] if words else []
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) == want


def test_long_texts_are_hashed_whole(monkeypatch, prose):
    whole = simhash.fingerprint(prose)
    cut = simhash.byte_pieces
    monkeypatch.setattr(simhash, "byte_pieces", lambda raw: cut(raw, 10))
    assert simhash.fingerprint(prose) == whole


def test_links_are_all_pairs_within_the_distance(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**63, 20, dtype="uint64")
    near = [c ^ np.uint64(1 << int(a)) ^ np.uint64(1 << int(b)) for c in centres for a, b in rng.integers(0, 64, (15, 2))]
    keys = np.unique(np.array([0, 1, 2**64 - 1, *centres, *near], dtype="uint64"))
    table = spark.createDataFrame([(int(k),) for k in keys.view("int64")] * 2, "fingerprint bigint")
    for distance in (1, 2, 3):
        found = [frozenset((r.a, r.b)) for r in simhash.fingerprint_links(table, distance).collect()]
        want = {
            frozenset((int(a), int(b)))
            for i, a in enumerate(keys.view("int64"))
            for b in keys.view("int64")[i + 1 :]
            if ((int(a) ^ int(b)) & (2**64 - 1)).bit_count() <= distance
        }
        assert len(found) == len(set(found)) and set(found) == want


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(200, 200), (9, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 140)}


def test_one_document_of_each_group_stays(docs, prose):
    other = prose.replace("saw", "met")
    rows = [(5, prose), (3, prose), (3, prose), (None, prose), (7, other), (8, None), (9, ""), (None, "alone here now")]
    kept = simhash.keep_one_per_group(docs(rows)).collect()
    assert sorted((r.doc_id or -1, r.text) for r in kept if r.text) == sorted(
        [(3, prose), (7, other), (-1, "alone here now")]
    )
    assert [r.doc_id for r in kept if not r.text] == [8]
    assert list(kept[0].asDict()) == docs(rows).columns
    assert simhash.keep_one_per_group(docs([])).count() == 0


def test_repeated_passages_match_brute_force(docs):
    rng = random.Random(1)
    passage, long = _words(rng, 60), _words(rng, 400)
    texts = {i: _words(rng, rng.randrange(0, 300)) for i in range(20)}
    texts[30] = _words(rng, 20) + passage + _words(rng, 40)
    texts[31] = passage + _words(rng, 90)
    texts[32] = _words(rng, 90) + passage
    texts[33], texts[34] = long, long
    texts[35] = _words(rng, 10) + long[100:151]
    texts[36] = _words(rng, 80) + long[200:240]  # too short a repeat
    seen = defaultdict(list)
    for doc_id, words in texts.items():
        for i in range(len(words) - 49):
            seen[tuple(words[i : i + 50])].append((doc_id, i))
    want = defaultdict(set)
    for places in seen.values():
        for doc_id, i in places if len(places) > 1 else ():
            want[doc_id].update(range(i, i + 50))
    table = docs([*((i, "\n ".join(words)) for i, words in texts.items()), (40, None), (41, ""), (None, "a b")])
    found = repeated_passages.repeated_passages(table).collect()
    got = defaultdict(set)
    for row in found:
        got[row.doc_id].update(range(row.start_word, row.start_word + row.n_words))
    assert got == want
    assert {r.doc_id for r in found if not r.repeats_earlier} == {30, 33}
    kept = {r.doc_id: r.text for r in repeated_passages.cut_repeated_passages(table).collect()}
    assert 34 not in kept and kept[40] is None and kept[41] == "" and kept[None] == "a b"
    assert kept[30].split() == texts[30] and kept[31].split() == texts[31][60:]
    assert kept[32].split() == texts[32][:90] and kept[36].split() == texts[36]


def test_short_copies_between_whole_ones_hide_no_passage(docs):
    rng = random.Random(3)
    passages = [_words(rng, 60) for _ in range(8)]
    rows = []
    for i, passage in enumerate(passages):
        rows += [(10 * i, passage), (10 * i + 1, passage[i : i + 45]), (10 * i + 2, passage)]
    found = repeated_passages.repeated_passages(docs([(i, " ".join(words)) for i, words in rows])).collect()
    want = {(10 * i + copy, 0, 60, copy > 0) for i in range(8) for copy in (0, 2)}
    assert {(r.doc_id, r.start_word, r.n_words, r.repeats_earlier) for r in found} == want


def test_cutting_leaves_every_word_of_a_passage_somewhere(docs):
    rng = random.Random(2)
    passage, other = _words(rng, 60), _words(rng, 60)
    texts = {1: passage[10:55], 2: passage, 3: _words(rng, 9) + passage}  # the first is too short a copy
    texts |= {4: other[:52], 5: other, 6: other}
    texts |= {7: ["again"] * 300, 8: ["a", "b", "c"] * 40}
    table = docs([(i, " ".join(words)) for i, words in texts.items()])
    kept = {r.doc_id: r.text.split() for r in repeated_passages.cut_repeated_passages(table).collect()}
    assert kept == {
        1: texts[1],
        2: passage,
        3: texts[3][:9],
        4: texts[4],
        5: other[52:],
        7: ["again"] * 50,
        8: texts[8][:50],
    }


def test_texts_are_cut_by_one_python_step(docs, prose):
    cut = repeated_passages.cut_repeated_passages(docs([(1, prose), (2, prose + " and more"), (3, "alone")]))
    assert {row.doc_id: row.text for row in cut.collect()} == {1: prose, 2: "and more", 3: "alone"}
    assert cut._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_rows_repeated_as_a_whole_are_one_document(docs, prose):
    assert repeated_passages.repeated_passages(docs([(1, prose), (1, prose)])).count() == 0
    assert repeated_passages.repeated_passages(docs([])).count() == 0


def test_one_word_over_and_over_keeps_few_suffixes():
    words = repeated_passages.word_hashes("again " * 5000)
    at, _ = repeated_passages.minimiser_suffixes(words, 20, 31)
    assert len(at) < 600 and np.diff(at).max() <= 40
