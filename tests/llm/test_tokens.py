"""BPE against the public library, and packing against the sequences it must fill."""

import os
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ferry.llm import bpe, packing


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")) as f:
        return bpe.read_ranks(f.read())


@pytest.fixture(scope="module")
def tokenizer_json(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_encoding_equals_the_library_and_decodes_to_the_text(spark, odd_docs, odd_texts, ranks):
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.decode_documents(bpe.encode_documents(odd_docs, ranks), ranks).collect()
    assert len(rows) == len(odd_texts)
    assert sorted(rows) == sorted(bpe.round_trip(odd_docs, ranks).collect())
    for r in rows:
        text = odd_texts[r["doc_id"] // 3] or ""
        assert r["ids"] == library.encode_ordinary(text)
        assert bytes(r["decoded"]) == text.encode()


def test_any_text_is_encoded_like_both_libraries(ranks, tokenizer_json):
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    codec, pieces = bpe.Codec(ranks), packing.PieceEncoder(ranks)
    other = Tokenizer.from_str(tokenizer_json)
    other.encode_special_tokens = True

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.one_of(st.sampled_from(" \n\t\x00\x1c 'a1é."), st.characters(codec="utf-8"))))
    def check(text):
        ids = library.encode_ordinary(text)
        assert codec.encode(text).tolist() == ids
        assert other.encode(text, add_special_tokens=False).ids == ids
        assert np.frombuffer(pieces.encode([text])[0], "<u4").tolist() == ids

    check()


def test_packing_encodes_each_text_in_one_go(ranks):
    encoder, calls = packing.PieceEncoder(ranks), []
    library = encoder.encoding
    encoder.encoding = SimpleNamespace(encode_ordinary=lambda t: calls.append(t) or library.encode_ordinary(t))
    texts = ["some words and " + "a" * 60 + " at last", "some other words"]
    encoder.encode(texts)
    assert calls == texts


def test_the_perfect_hash_finds_every_key_in_a_slot_of_its_own():
    keys = [str(i).encode() for i in range(5000)]
    table = bpe.PerfectHash(keys)
    assert sorted(table.slots) == list(range(5000))
    assert [table.find(k) for k in keys] == list(range(5000))
    assert bpe.PerfectHash([]).find(b"x") == -1


def _packed(docs, ranks, **options):
    return packing.pack(docs, ranks, end_id=1, **options).collect()


@pytest.mark.parametrize("weights", [None, {"big": 1.0, "small": 2.0}])
def test_packing_fills_sequences_with_every_token_once(spark, odd_docs, odd_texts, ranks, tokenizer_json, weights):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in _packed(odd_docs, ranks, sequence=256, window=1024, weights=weights):
        pieces[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        assert len(r["ids"]) == 4 * r["length"] > 0
    for i, text in enumerate(odd_texts):
        joined = []
        for start, ids in sorted(pieces[3 * i]):
            assert start == len(joined)
            joined += ids
        assert joined == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    sizes = []
    for k in sorted(sequences):
        at = 0
        for offset, length in sorted(sequences[k]):
            assert offset == at
            at += length
        sizes.append(at)
    assert sorted(sequences) == list(range(len(sizes)))
    assert all(s == 256 or s & (s - 1) == 0 for s in sizes) and sizes.count(256) >= len(sizes) - 8


def test_every_window_holds_the_wanted_shares():
    mixture = packing.Mixture({"a": 60_000, "b": 30_000, "c": 10_000}, None, 1000, 100)
    served = defaultdict(lambda: defaultdict(int))
    for queue, n in (("a", 60_000), ("b", 30_000), ("c", 10_000)):
        for position, length in mixture.runs(queue, 0, n):
            served[position // 1000][queue] += length
    assert all(abs(w["a"] - 600) <= 1 and abs(w["b"] - 300) <= 1 and abs(w["c"] - 100) <= 1 for w in served.values())


def test_an_empty_table_packs_to_nothing(spark, odd_docs, ranks):
    assert _packed(odd_docs.limit(0), ranks) == []
