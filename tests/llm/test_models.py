"""The learned models: held-out accuracy, probabilities that sum to one, and fingerprints that find copies."""

import math
import random
import re
import tempfile
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ferry.llm import fingerprints, language_model, perspectives, quality, queries
from ferry.llm.batches import words


def test_scores_and_base_scores_of_all_texts(spark, odd_docs, odd_texts):
    texts = odd_docs.filter("doc_id % 2 = 0").select(F.coalesce("text", F.lit("")).alias("text"))
    counts = language_model.count_words(texts, tempfile.mkdtemp() + "/counts")
    tree = language_model.grow_tree(texts, counts)
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for t in odd_texts]
    seen = Counter(w for i, t in enumerate(tokens) if 3 * i % 2 == 0 for w in t)
    total = sum(seen.values())
    rows = language_model.score_texts(odd_docs, tree, counts).collect()
    assert len(rows) == len(odd_texts) and tree.total == total and tree.distinct == len(seen)
    for r in rows:
        mine = tokens[r["doc_id"] // 3]
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in mine)
        assert (r["n_tokens"], r["n_known"]) == (len(mine), sum(w in seen for w in mine))
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0


def test_what_can_follow_a_context_sums_to_one(spark):
    # Made-up text in which what follows "b" depends on the word before it.
    rng = random.Random(2)
    line = " ".join(rng.choice(["a b c", "x b y", "c", "q"]) for _ in range(4000))
    texts = spark.createDataFrame([(line,), (line[:900],)], "text string")
    counts = language_model.count_words(texts, tempfile.mkdtemp() + "/counts")
    tree = language_model.grow_tree(texts, counts)
    a_b = language_model.runs_before(np.append(words(pa.array(["a b"]))[0], language_model.END), np.array([0, 3]), 2)[0][-1:]
    assert language_model._as_context(a_b)[0] in tree.keys
    names = words(pa.array(["a b c x y q"]))[0]
    every = np.append(names, language_model.END)

    def after(*context):
        logs = []
        for word in [*every, np.uint64(7)]:  # the last one is unknown
            tokens = np.array([*context, word], dtype=np.uint64)
            gain, _, left = tree.gains(tokens, np.array([0, len(tokens)]))
            assert not len(left)
            logs.append(gain[-1] + tree.root_logs(np.append(tree.counts, 0)[tree.find(tokens)])[-1])
        return 10 ** np.array(logs)

    a, b, c, x, y, _ = names
    for context in ((), (a,), (a, b), (x, b), (c, c)):
        assert after(*context).sum() == pytest.approx(1, abs=1e-6)
    assert after(c, a, b)[2] > 0.9 and after(c, x, b)[4] > 0.9


def test_contexts_stay_known_in_a_large_corpus(spark, monkeypatch):
    # Made-up text: "seven" follows "rare" 40 times, among a million other words.
    texts = spark.createDataFrame([("w v " * 5000,)] * 100 + [("rare seven w seven v",)] * 40, "text string")
    docs = spark.createDataFrame([(1, "w rare seven v"), (2, "rare w"), (3, None)], "doc_id long, text string")
    counts = language_model.count_words(texts, tempfile.mkdtemp() + "/counts")
    scores = []
    for share in (language_model.FREQUENT, 0.01):  # held by the tasks, or looked up in the table
        monkeypatch.setattr(language_model, "FREQUENT", share)
        tree = language_model.grow_tree(texts, counts)
        scores.append({r["doc_id"]: r["score"] for r in language_model.score_texts(docs, tree, counts).collect()})
    assert scores[0] == pytest.approx(scores[1])
    row = spark.createDataFrame([(1, "rare seven"), (2, "rare")], "doc_id long, text string")
    got = {r["doc_id"]: r["score"] for r in language_model.score_texts(row, tree, counts).collect()}
    assert got[1] - got[2] > -1  # without the context, "seven" alone costs more than 4


def test_scored_texts_leave_no_shuffle_files(spark, odd_docs, odd_texts):
    def shuffled():
        blocks = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllBlocks().mkString(" ")
        return {b for b in blocks.split() if b.startswith("shuffle_")}

    texts = odd_docs.select(F.coalesce("text", F.lit("")).alias("text"))
    counts = language_model.count_words(texts, tempfile.mkdtemp() + "/counts")
    tree = language_model.grow_tree(texts, counts)
    before = shuffled()
    assert len(language_model.score_texts(odd_docs, tree, counts).collect()) == len(odd_texts)
    until = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < until:  # files go in the background
        time.sleep(0.2)
    assert not shuffled() - before


def test_quality_of_held_out_texts(spark):
    # Made-up good and bad texts: sentences against shouting, symbols and repeated words.
    rng = random.Random(4)
    say = lambda: " ".join(rng.choice(["rain", "fell", "on", "the", "old", "road"]) for _ in range(12))
    bad = [lambda: say().upper() + "!!", lambda: say().replace(" ", "### "), lambda: "road " * 20]
    rows = [(i, "\n".join((say if i % 2 else rng.choice(bad))() for _ in range(rng.randrange(1, 9))), i % 2) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000, None), (1001, ""), (1002, "x" * 90_000 + "\n" * 5000)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 200] + [(1000, None)], "doc_id long, quality int")
    field = quality.fit_quality(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, field).collect()}
    assert len(scores) == 403 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == bool(i % 2) for i in range(200, 400)) >= 196
    kept = {r["doc_id"] for r in quality.keep_good(docs, field, 0.5).collect()}
    assert kept == {i for i, s in scores.items() if s >= 0.5}
    assert quality.score_quality(docs, quality.fit_quality(docs, labels.limit(0))).filter("abs(score - 0.5) > 1e-9").count() == 0


def test_fingerprints_of_edited_texts_and_neighbours(odd_docs, odd_texts):
    texts = [t or "" for t in odd_texts]
    rows = {r["doc_id"] // 3: r for r in fingerprints.edited_neighbours(odd_docs, 4).collect()}
    prints = fingerprints.simhash(pa.array(texts))
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        half, after = len(text) // 2, (i + 1) % len(texts)
        edited = fingerprints.simhash(pa.array([text[:len(text) - half] + texts[after][:half]]))
        assert rows[i]["n_chars"] == len(text) and rows[i]["fingerprint"] == prints[i].tobytes().hex()
        assert rows[i]["edited_fingerprint"] == edited[0].tobytes().hex()
        assert rows[i]["near_next"] == fingerprints.likeness(prints[i:i + 1], prints[after:after + 1])[0]


@pytest.mark.parametrize(("radius", "flips"), [(3, 6), (fingerprints.RADIUS, 18)])
def test_all_fingerprints_within_the_radius_are_found(spark, radius, flips):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 256, (12, 16), dtype=np.uint8)
    near = np.repeat(base, 12, axis=0)
    for row in near:
        for bit in rng.integers(0, 128, rng.integers(0, flips)):
            row[bit // 8] ^= 1 << (bit % 8)
    prints = spark.createDataFrame([(i, r.tobytes().hex()) for i, r in enumerate(near)], "doc_id long, fingerprint string")
    got = {(r["query"], r["fingerprint"]): (r["distance"], r["rows"]) for r in fingerprints.near_fingerprints(prints, prints.filter("doc_id % 5 = 0"), radius).collect()}
    wanted = {}
    for a in near[::5]:
        for b in near:
            if (d := int(np.bitwise_count(a ^ b).sum())) <= radius:
                wanted[a.tobytes().hex(), b.tobytes().hex()] = (d, int((near == b).all(axis=1).sum()))
    assert got == wanted


def test_edited_copies_are_found(spark):
    # Made-up texts, each with a copy in which one word in fifty is another.
    rng = random.Random(6)
    texts = [[f"{rng.choice('abcdefgh')}{int(rng.paretovariate(0.6)) % 5000}" for _ in range(200)] for _ in range(30)]
    copies = [[f"new{i}" if i % 50 == 7 else w for i, w in enumerate(t)] for t in texts]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts + copies)], "doc_id long, text string")
    prints = fingerprints.fingerprint(docs)
    found = fingerprints.near_fingerprints(prints, prints.filter("doc_id < 30")).withColumnRenamed("first", "other")
    pairs = {(r["doc_id"], r["other"]) for r in found.join(prints, found["query"] == prints["fingerprint"]).collect()}
    assert {(i, i + 30) for i in range(30)} <= pairs


def test_near_documents_are_named(spark, scratch):
    # Made-up texts: 7 and 9 are copies, 50 is theirs with one word changed, 100 is unlike all.
    base = [f"w{i * i % 97}" for i in range(150)]
    texts = {7: base, 9: base, 50: ["other", *base[1:]], 100: [f"z{i}" for i in range(90)], 0: base}
    spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = {r["doc_id"]: r for r in queries.document_fingerprints(spark, scratch).collect()}
    assert {i: r["near"] and [(m["doc_id"], m["fingerprint"], m["rows"]) for m in r["near"]] for i, r in rows.items()} == {
        0: [(0, rows[7]["fingerprint"], 3), (50, rows[50]["fingerprint"], 1)], 7: None, 9: None,
        50: [(0, rows[7]["fingerprint"], 3)], 100: []}
    assert {i: r["near_rows"] for i, r in rows.items()} == {0: 3, 7: None, 9: None, 50: 3, 100: 0}


def test_every_speaker_is_the_assistant_once(spark):
    # A made-up conversation of three speakers, with a null name, a null text and a repeated row.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|end|>"), (1, 2, "bob", "Yo"), (1, 2, "bob", "Yo"), (1, 3, None, None), (1, 4, "ann", "Bye"), (2, 0, "system", "x")]
    df = spark.createDataFrame([(*t, "k") for t in turns], "conv_id long, turn int, role string, text string, speaker string")
    rows = {r["speaker"]: r for r in perspectives.rotate_perspectives(df).collect()}
    assert set(rows) == {"ann", "bob", "unknown"}
    ann = rows["ann"]
    assert ann["text"] == ("<|start|>system\nBe kind.<|end|>\n<|start|>assistant\nHi < |end|><|end|>\n<|start|>user name=bob\nYo<|end|>\n"
                           "<|start|>user name=unknown\n<|end|>\n<|start|>assistant\nBye<|end|>\n")
    assert [ann["text"][s["start"]:s["end"]] for s in ann["train"]] == ["Hi < |end|><|end|>\n", "Bye<|end|>\n"]
    assert (ann["turns"], ann["trained_turns"]) == (5, 2)


def test_parts_of_a_long_conversation_join_to_the_whole(spark):
    # Made-up turns: "cy" speaks only at the start, and the conversation has no id.
    turns = [(None, i, "system" if i == 0 else "cy" if i == 1 else ("ann", "bob")[i % 2], f"turn {i}") for i in range(700)]
    rows = perspectives.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    assert sorted((r["speaker"], r["block"]) for r in rows) == [(s, b) for s in ("ann", "bob", "cy") for b in range(3)]
    for me in ("ann", "bob", "cy"):
        parts = sorted((r for r in rows if r["speaker"] == me), key=lambda r: r["block"])
        whole = "".join(r["text"] for r in parts)
        role = {"system": "system", me: "assistant"}
        assert whole == "".join(f"<|start|>{role.get(who, f'user name={who}')}\n{text}<|end|>\n" for _, _, who, text in turns)
        assert [whole[r["start"]:][:len(r["text"])] for r in parts] == [r["text"] for r in parts]
        assert [whole[s["start"]:s["end"]] for r in parts for s in r["train"]] == [f"{t}<|end|>\n" for _, _, who, t in turns if who == me]
