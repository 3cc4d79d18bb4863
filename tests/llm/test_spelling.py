"""Spelling variants against a comparison of all pairs of small made-up vocabularies."""

import random
from collections import Counter

from runway.llm import spelling


def _near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _brute_force(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: sorted((v for v in counts if _near(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: v[0] if v and counts[v[0]] >= 2 * counts[w] else None for w, v in near.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def _spark(spark, counts):
    return spark.createDataFrame(list(counts.items()), "word string, n bigint")


def _found(rows):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows.collect()}


def test_near_words_match_brute_force(spark):
    rng = random.Random(4)
    words = {"".join(rng.choices("abé", k=rng.randrange(1, 7))) for _ in range(500)}
    counts = {word: rng.choice([1, 2, 2, 3, 5, 9, 40]) for word in words}
    counts |= {"x" * 300: 2, "x" * 299: 9, "x" * 150 + "y" + "x" * 149: 1}
    assert _found(spelling.group_spellings(_spark(spark, counts))) == _brute_force(counts)


def test_forms_are_followed_to_the_last(spark):
    chain = ["abcde" + "f" * i for i in range(12)]
    counts = {word: 2**i for i, word in enumerate(chain)}
    rows = spelling.group_spellings(_spark(spark, counts)).collect()
    assert {r.root for r in rows} == {chain[-1]} and len(rows) == 12


def test_trie_nodes_have_one_number_over_all_tasks(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("ab", k=rng.randrange(0, 9))) for _ in range(300)}
    rows = spelling.with_trie_path(_spark(spark, dict.fromkeys(words, 1)).repartition(5), "word", "path")
    assert rows.rdd.getNumPartitions() > 1
    nodes = {(r.word[:i], node) for r in rows.collect() for i, node in enumerate(r.path)}
    assert len(nodes) == len({text for text, _ in nodes}) == len({node for _, node in nodes})


def test_words_are_runs_of_latin_letters(spark):
    texts = ["Don't stop", "É1é ABC", "", " . ", None, "naïve中Z"]  # made up for the test
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(spelling.text_words("text").alias("w"))
    want = [["don", "t", "stop"], ["É", "é", "abc"], [], [], [], ["naïve", "z"]]
    assert [r.w for r in rows.collect()] == want


def test_counts_leave_out_short_and_rare_words(spark):
    words = ["apple"] * 3 + ["pears"] * 2 + ["plum"] * 9 + [None] * 4
    rows = spelling.count_words(spark.createDataFrame([(w, 1) for w in words], "word string, n int")).collect()
    assert Counter({r.word: r.n for r in rows}) == {"apple": 3}


def test_no_words_no_variants(spark):
    empty = spelling.group_spellings(_spark(spark, {"x": 1}).where("n > 1"))
    assert empty.count() == 0
    odd = spark.createDataFrame([(None, 1, "f"), ("a", None, "f"), ("b", 2, "f")], "word string, n bigint, form string")
    assert _found(spelling.group_spellings(odd)) == {"b": (None, "b", 2, 0, None)}
