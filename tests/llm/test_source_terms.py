"""Divergence of sources against plain counting in Python, with terms of all lengths."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from ferry.llm import source_terms

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def _plain(rows, least, most=50):
    """The same report by direct counting."""
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = TERM.findall(_lower(text or ""))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = set()
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= least]
        groups = {s: c for (x, s), c in counts.items() if x == lang}
        groups[None] = sum(groups.values(), Counter())
        share = {}
        for s, c in groups.items():
            total = sum(c[t] for t in kept)
            share[s] = {t: 1 + 10**9 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}
        for s in groups.keys() - {None}:
            pairs = [(-sum(abs(share[s][t] - share[o][t]) for t in kept), o.encode(), o) for o in groups if o not in (s, None)]
            over = [(share[None][t] - share[s][t], t.encode(), t) for t in kept if groups[s][t] and share[s][t] > share[None][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(over)[:most])):
                out |= {(lang, s, part, item, -value, k) for k, (value, _, item) in enumerate(found, 1)}
    return out


def _rows(df):
    rows = [tuple(r) for r in df.select("lang", "source", "part", "item", "value", "rank").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_the_report_equals_plain_counting(spark, odd_texts):
    """Made-up texts of three languages, one without frequent terms, with long terms and null names."""
    long = ["Donaudampfschifffahrtsgesellschaft", "x" * 17, "x" * 16, "X" * 9, "y" * 8, "é" * 4, "é" * 5, "語" * 3000]
    rows = [("en" if i % 4 else None, ("a", "b", "", None, "ünï")[i % 5], f"{t or ''} {long[i % 8]}|{long[i % 3]}[É") for i, t in enumerate(odd_texts)]
    rows += [("rare", "a", "one two"), ("rare", "b", None), ("rare", "c", "")] + rows[:3]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, source string, text string, term string, count int").repartition(4)
    for least in (2, 5):
        got = _rows(source_terms.source_divergence(docs, least=least))
        assert got == _plain(rows, least)
        assert {r[4] for r in got if r[0] == "rare"} == {0}
    assert _rows(source_terms.source_divergence(docs.limit(0))) == set()


def test_terms_are_sorted_with_equal_ones_side_by_side():
    text = "bb a bb abcdefgh abcdefghi abcdefgh " + "q" * 40 + " a " + "q" * 40 + " " + "p" * 40
    data, start, length, _ = source_terms.placed_terms(pa.array([text]))
    terms = [text[s:s + n] for s, n in zip(start, length)]
    groups = []
    for at, new in source_terms.sorted_terms(data, start, length):
        groups += [[terms[i] for i in g] for g in np.split(at, np.flatnonzero(new)) if len(g)]
    assert all(len(set(g)) == 1 for g in groups) and sorted(map(len, groups)) == [1, 1, 2, 2, 2, 2]


def test_shares_are_exact_for_large_counts():
    count, total = np.array([10**15 - 7, 3, 0]), np.array([8 * 10**15 + 11, 7 * 10**15, 17])
    assert source_terms._shares(count, total).tolist() == [1 + 10**9 * (int(c) + 5) // int(t) for c, t in zip(count, total)]
