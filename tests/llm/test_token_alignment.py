"""Token alignment against a plain loop over bytes, with tokens from the libraries themselves."""

import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from runway.llm import token_alignment as alignment
from runway.llm.packing import _byte_letters
from runway.llm.text_units import tokenizer_path

# Made-up odd texts: blanks of all kinds, special strings, scripts, long runs, altered spaces.
TEXTS = [
    None,
    "",
    " ",
    "plain words, and some more",
    "plain words, and some more ",
    "  two  spaces\n\n  and lines;\r\n  end\t",
    "<s> a<|endoftext|></s> <unk> <0x41>",
    "漢字。　éè \U0001f600\U0001f600 it's 123 4567",
    "a▁b",
    "x" * 3000,
    "word " * 3000,
    "\n",
    "\x00\x1c \x85next    z",
]


@pytest.fixture(scope="module")
def encode():
    a = Tokenizer.from_file(tokenizer_path(alignment.BYTE_PAIRS, None))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=tokenizer_path(alignment.PIECES, None))
    letters = _byte_letters()

    def tokens(text):
        """(id, bytes) of each token of both, or nothing if the bytes aren't those of the text."""
        first = a.encode(" " + text, add_special_tokens=False).ids
        first = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in first]
        second = [
            (i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
            for i in b.encode(text)
        ]
        joined = {b"".join(part for _, part in side) for side in (first, second)}
        return (first, second) if text and joined == {(" " + text).encode()} else ([], [])

    return tokens


def _plain(first, second):
    """Overlapping id pairs and the text of the groups, byte by byte."""
    ends, spans = [], []
    for side in (first, second):
        at, found = 0, []
        for number, part in side:
            found.append((number, at, at + len(part)))
            at += len(part)
        spans.append(found)
        ends.append({end for _, _, end in found})
    links = [(a, b) for a, s, e in spans[0] for b, t, f in spans[1] if s < f and t < e]
    groups, start = [], 0
    for end in sorted(ends[0] & ends[1]):
        groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in spans))
        start = end
    mates = sum((len(g.split("|")[0].split(","))) * len(g.split("|")[1].split(",")) for g in groups)
    return links, groups, mates


def test_documents_match_a_plain_loop(docs, encode, monkeypatch):
    rng = random.Random(6)
    words = ["the", "unbelievable", "tokenisation", "über", "x1y2", "\n", ";\r", "a\tb"]
    texts = [*TEXTS, *(" ".join(rng.choices(words, k=rng.randrange(40))) for _ in range(20))]
    plain = {i: _plain(*encode(text or "")) for i, text in enumerate(texts)}
    counts = Counter(link for links, _, _ in plain.values() for link in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    monkeypatch.setattr(alignment, "BLOCK_LINKS", 50)
    aligned = alignment.align_documents(docs(enumerate(texts))).checkpoint()
    assert aligned.select("block").distinct().count() > 3
    rows = alignment.add_link_counts(aligned, alignment.vocabulary_size()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        links, groups, mates = plain[row.doc_id]
        first, second = encode(texts[row.doc_id] or "")
        assert row.groups == ";".join(groups)
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(first), len(second), len(groups), len(links))
        assert row.count_sum == sum(counts[link] for link in links)
        assert row.n_best == sum(counts[link] == highest[link[1]] for link in links)
        assert row.n_group_mates == mates


def test_long_texts_are_aligned_in_pieces(monkeypatch):
    paths = [tokenizer_path(name, None) for name in (alignment.BYTE_PAIRS, alignment.PIECES)]
    vocabularies = alignment.Vocabularies(*paths)
    texts = [TEXTS[5] * 50, None, TEXTS[4], TEXTS[8] + " and more" * 20]
    whole = vocabularies.align_texts(texts)
    monkeypatch.setattr(alignment, "ALIGNED_CHARS", 10)
    assert vocabularies.align_texts(texts) == whole
    assert [found.n_a > 0 for found in whole] == [True, False, True, False]


def test_products_are_those_of_dense_matrices():
    rng = np.random.default_rng(2)
    a_ends, b_ends = (np.append(np.sort(rng.choice(np.arange(1, 60), 20, replace=False)), 60) for _ in range(2))
    aligned = alignment.Alignment(np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0))
    dense = [np.searchsorted(ends, np.arange(60), "right")[None] == np.arange(21)[:, None] for ends in (a_ends, b_ends)]
    overlap = dense[0].astype(int) @ dense[1].astype(int).T
    rows, columns, values = aligned.overlaps()
    assert (np.array(np.nonzero(overlap)) == [rows, columns]).all() and (overlap[rows, columns] == values).all()
    shared = np.intersect1d(a_ends, b_ends)
    group = [np.searchsorted(shared, ends) for ends in (a_ends, b_ends)]
    mates = np.nonzero(group[0][:, None] == group[1])
    assert (np.array(mates) == aligned.group_mates()).all()
    assert aligned.count_group_mates().sum() == len(mates[0])


def test_no_documents(docs):
    assert alignment.add_link_counts(alignment.align_documents(docs([])).checkpoint(), 32000).count() == 0
