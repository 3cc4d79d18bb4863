"""Token counts, packing and byte-level BPE against the libraries that define the results."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from runway.llm import byte_bpe, packing, text_units, token_counts

# Made-up odd texts: blanks of all kinds, no blanks, special strings, scripts, long runs.
TEXTS = [
    None,
    "",
    " ",
    "plain words, and some more",
    "plain words, and some more",
    "tabs\t\t and\u00a0\u2003wide  blanks\n\n \n end  ",
    "a<|endoftext|> b  <|endoftext|>",
    "\u6f22\u5b57 \u00e9\u00e8 \U0001f600\U0001f600 it's we'll 123 4567",
    "x" * 3000,
    "word " * 3000,
    "\x1c \x1fcontrol\x85next",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(text_units.tokenizer_path("byte_bpe_50k.json", None))


def test_pieces_and_batches_keep_every_character():
    text = "some words\n and  blanks " * 50
    assert "".join(text_units.pieces(text, 37)) == text
    assert len(list(text_units.pieces(text, 37))) > 10
    groups = list(text_units.batches([text, None, "x"], 100))
    rows = defaultdict(str)
    for row, piece in (pair for group in groups for pair in group):
        rows[row] += piece
    assert rows == {0: text, 1: "", 2: "x"}


def test_cut_texts_have_the_tokens_of_whole_texts(tokenizer):
    for text in filter(None, TEXTS):
        whole = tokenizer.encode(text, add_special_tokens=False).ids
        parts = [tokenizer.encode(p, add_special_tokens=False).ids for p in text_units.pieces(text, 5)]
        assert sum(parts, []) == whole


def test_forgetting_units_changes_no_value():
    units = text_units.UnitValues(lambda new: map(len, new), keep=2)
    assert [sum(found) for _ in range(3) for found in units.of(["a bb ccc", "dd e"])] == [8, 4] * 3


def test_token_counts(docs, tokenizer):
    rows = token_counts.count_tokens(docs(enumerate(TEXTS)), limit=5).collect()
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        want = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), want, want > 5)
    assert len(rows) == len(TEXTS)
    assert token_counts.count_tokens(docs([])).count() == 0


def test_packing_places_each_id_once(docs, tokenizer):
    table = docs([*enumerate(TEXTS), (None, "no id")])
    pieces = packing.cut_documents(table, window=64)
    rows = packing.pack_pieces(pieces, window=64).collect()
    documents, sequences = defaultdict(dict), defaultdict(list)
    for row in rows:
        documents[row.doc_id][row.start] = np.frombuffer(row.ids, "<u4").tolist()
        sequences[row.sequence_id].append((row.offset, row.length))
        assert row.length == len(row.ids) // 4 <= 64
    for doc_id, text in [*enumerate(TEXTS), (None, "no id")]:
        ids = sum((part for _, part in sorted(documents[doc_id].items())), [])
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    checksums = {(r.doc_id, r.start): r.ids_crc32 for r in packing.packed_documents(table).collect()}
    assert checksums[None, 0] == zlib.crc32(
        np.array(tokenizer.encode("no id").ids + [1], "<u4").tobytes()
    )


def test_packing_has_the_ids_of_the_library(tokenizer):
    encoding = packing.byte_encoding(text_units.tokenizer_path(packing.VOCABULARY, None))
    for text in [*filter(None, TEXTS), "".join(map(chr, range(0x3000))), "a \n" * 999 + " \t b"]:
        ids = np.frombuffer(packing.text_ids(text, encoding), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids
    blanks = " " * 1_200_000
    ids = np.frombuffer(packing.text_ids(blanks + "word", encoding), "<u4").tolist()
    assert encoding.decode(ids) == blanks + "word"
    assert ids[-1:] == tokenizer.encode(" word").ids


def test_open_sequences_take_the_tightest_fit():
    rng = np.random.default_rng(3)
    tree, rooms = packing.OpenSequences(50), {}
    for length in sorted(rng.integers(1, 51, 400).tolist(), reverse=True):
        number, offset = tree.place(length)
        fitting = [room for room in rooms.values() if room >= length]
        assert 50 - offset == (min(fitting) if fitting else 50)
        assert rooms.get(number, 50) == 50 - offset
        rooms[number] = 50 - offset - length


def test_byte_bpe_round_trip(docs):
    ranks = byte_bpe.read_ranks(text_units.tokenizer_path(byte_bpe.RANKS, None))
    library = tiktoken.Encoding(
        "own", pat_str=byte_bpe.WORD.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    rows = byte_bpe.encode_documents(docs(enumerate(TEXTS))).collect()
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert row.ids == ",".join(map(str, library.encode_ordinary(text)))
        assert bytes(row.decoded) == text.encode()
    assert len(rows) == len(TEXTS)


def test_byte_bpe_encodes_each_text_once(docs):
    coded = byte_bpe.encode_documents(docs(enumerate(TEXTS))).select("ids", "decoded")
    plan = coded._jdf.queryExecution().executedPlan().toString()
    assert "pythonUDF0" in plan and "pythonUDF1" not in plan


def test_byte_bpe_codes_many_texts_in_parts(monkeypatch):
    monkeypatch.setattr(byte_bpe, "DECODED_IDS", 9999)
    pairs = byte_bpe.BytePairs(byte_bpe.read_ranks(text_units.tokenizer_path(byte_bpe.RANKS, None)))
    texts = [*TEXTS[:8], "some words in a row " * 70_000, None, "end"]
    parts = list(pairs.round_trip(pa.array(texts)))
    assert len(parts) > 1
    assert [row["decoded"].as_py() for part in parts for row in part] == [(text or "").encode() for text in texts]


def test_byte_bpe_merges_each_word_once(monkeypatch):
    pairs = byte_bpe.BytePairs(byte_bpe.read_ranks(text_units.tokenizer_path(byte_bpe.RANKS, None)))
    merged, encode_words = [], pairs.encode_words
    monkeypatch.setattr(pairs, "encode_words", lambda words: merged.extend(words) or encode_words(words))
    for text in ["some words, some more", "more words; some (more", "more) words, words!"]:
        list(pairs.encode([text]))
    assert sorted(merged) == sorted({" words", " more", " some", "some", "more", ",", ";", " (", ")", "!"})


def test_byte_bpe_merges_long_words_in_little_memory(monkeypatch):
    monkeypatch.setattr(byte_bpe, "MEMORY_LIMIT", "64MB")
    pairs = byte_bpe.BytePairs(byte_bpe.read_ranks(text_units.tokenizer_path(byte_bpe.RANKS, None)))
    # Made-up words of letters that seldom merge.
    words = ["".join(row) for row in np.random.default_rng(5).choice(list("qzjxQZJX~"), (600, 900))]
    library = pairs._long_words
    assert pairs.encode_words(words) == [",".join(map(str, library.encode_ordinary(word))) for word in words]
