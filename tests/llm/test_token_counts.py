"""Token counts against the public library, for any text and any way to cut it."""

import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from ferry.llm import queries
from ferry.llm.token_counts import Transducer, count_tokens, read_vocabulary


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_any_text_has_as_many_tokens_as_the_library_gives(model):
    library, scores = sentencepiece.SentencePieceProcessor(model_proto=model), read_vocabulary(model)
    transducer = Transducer(scores)
    pieces = st.sampled_from(sorted(scores))
    letters = st.text(st.one_of(st.sampled_from(" ▁\n\t\x00aeinst,.<s>é"), st.characters(codec="utf-8")))
    runs = st.builds(lambda c, n: c * n, st.sampled_from([" ", "a", "ab", "=", "\n", "the "]), st.integers(1, 80))

    @settings(max_examples=1500, deadline=None)
    @given(st.lists(st.one_of(pieces, letters, runs), max_size=8).map("".join), st.integers(1, 9))
    def check(text, size):
        n = len(library.encode(text))
        assert transducer.count(text) == n
        assert transducer.count(text, size) == n

    check()


def test_stretches_may_be_joined_in_any_order(model):
    transducer = Transducer(read_vocabulary(model))
    a, b, c = map(transducer.stretch, [" aaaa", "aaaaaaa the", "aaa end  "])
    left = transducer.join(transducer.join(a, b), c)
    right = transducer.join(a, transducer.join(b, c))
    assert (left.head, left.tokens, left.end.open) == (right.head, right.tokens, right.end.open)


def test_a_full_transducer_starts_anew(model, monkeypatch):
    monkeypatch.setattr("ferry.llm.token_counts.STATES", 20)
    text = "states are made when a text first needs them, and dropped when there are too many " * 3
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    transducer = Transducer(read_vocabulary(model))
    assert transducer.count(text, 7) == len(library.encode(text)) and len(transducer.states) <= 21


def test_every_row_is_counted(spark, odd_docs, odd_texts, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    repeated = odd_docs.unionByName(odd_docs.filter("doc_id < 9").withColumn("doc_id", odd_docs["doc_id"] * 0))
    rows = count_tokens(repeated, read_vocabulary(model)).collect()
    assert len(rows) == len(odd_texts) + 3
    for r in rows:
        if r["doc_id"]:
            text = odd_texts[r["doc_id"] // 3] or ""
            assert (r["n_bytes"], r["n_tokens"]) == (len(text.encode()), len(library.encode(text)))
    assert count_tokens(odd_docs.limit(0), read_vocabulary(model)).collect() == []


def test_documents_beyond_a_context_are_marked(spark, odd_docs, odd_texts, model, scratch):
    odd_docs.write.parquet(f"{scratch}/documents.parquet")
    rows = queries.document_tokens(spark, scratch).collect()
    assert len(rows) == len(odd_texts)
    assert all(r["over_limit"] == (r["n_tokens"] > 4096) for r in rows) and any(r["over_limit"] for r in rows)
