"""License scans, ranked search and phrase mining against brute-force versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from pvsweep.llm import collocations, licenses, search

SCHEMA = "doc_id long, text string, lang string, n long, term string, phrase string, times string, found string"


def table(spark, rows):
    """Documents of ``(doc_id, text, lang)``; further columns have the names of results, to clash with them."""
    return spark.createDataFrame([(*r, 1, "t", "p", "x", "y") for r in rows], SCHEMA)


def lower(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")


def random_texts(n, seed=5):
    """Texts of few short words, so that phrases repeat, with odd ones among them."""
    rng = random.Random(seed)
    words = ["the", "The", "sun", "éa", "of", "x1", "漢字", "a\xa0b", "rise", "-", "ix", "b'c"]
    texts = ["".join(rng.choice(words[: rng.randint(2, 12)]) + rng.choice("     \t.,\n\r;") for _ in range(rng.randint(1, 60))) for _ in range(n)]
    return texts + [None, "", " \n\t.", "the sun " * 400, "x" * 5000]


# Licenses -------------------------------------------------------------------------------
def scanned(text):
    _, found = licenses.scan_text(text, licenses.standard_rules())
    return [(label, kind) for label, kind, *_, kept in found if kept]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Released under the MIT License.", [("mit", "notice")]),
        ("SPDX-License-Identifier: GPL-2.0-only", [("gpl-2", "tag")]),
        ("SPDX-License-Identifier: LGPL-2.1", [("lgpl-2.1", "tag")]),
        ("under the GNU General Public License, version 3", [("gpl-3", "notice")]),
        ("GNU Lesser General Public License v2.1", [("lgpl-2.1", "name")]),
        ("See https://www.apache.org/licenses/LICENSE-2.0 or the MIT license", [("apache-2", "notice"), ("mit", "name")]),
        ("CC BY-NC-SA 4.0", [("cc-by-nc-sa", "notice")]),
        ("We submit license plates; admit licenses nothing.", []),
        ("Apachelicense 2", []),
    ],
)
def test_overlapping_statements_come_down_to_the_best(text, expected):
    assert scanned(text) == expected


def test_only_contained_matches_are_dropped():
    rng = np.random.default_rng(1)
    for _ in range(200):
        n = rng.integers(1, 30)
        first, strength = rng.integers(0, 20, n), rng.integers(0, 3, n)
        end = first + rng.integers(1, 9, n)

        def better(j, i):
            longer = (end[j] - first[j], -j) > (end[i] - first[i], -i)
            return first[j] <= first[i] and end[j] >= end[i] and (strength[j] > strength[i] or (strength[j] == strength[i] and longer))

        expected = [any(better(j, i) for j in range(n) if j != i) for i in range(n)]
        assert licenses.contained(first, end, strength).tolist() == expected


def test_given_phrases_are_found_at_every_place(spark):
    rng = random.Random(2)
    words = ["under", "the", "MIT", "License", "version", "2", "Apache", "cc-by", "NC", "20", "é"]
    texts = [None, "", "Under the MIT License " * 3000] + [" ".join(rng.choices(words, k=300)) for _ in range(40)]
    texts += ["x under the mit license, cc by nc", "under the mit licenseé"]
    docs = table(spark, [*((i, t, None) for i, t in enumerate(texts)), (0, None, None)])
    rows = licenses.scan_licenses(docs, licenses.PHRASES).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(texts[row.doc_id]))
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for p in [phrase.split()] for i in range(len(words)) if words[i : i + len(p)] == p]
        assert row.n_words == len(words)
        assert sorted((m["first"], m.label) for m in row.found if m.kind == "phrase") == sorted(places)
    assert licenses.scan_licenses(docs.where("doc_id < 0"), licenses.PHRASES).count() == 0


# Ranked search --------------------------------------------------------------------------
def best_documents(items, docs, best):
    terms = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counted = [(d, Counter(terms.findall(lower(t)))) for d, t, _ in docs if d is not None]
    counted = [(d, c, c.total()) for d, c in counted if c]
    n, total = len(counted), sum(size for *_, size in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    for item, text, _ in items:
        asked = Counter(terms.findall(lower(text)))
        weight = {t: k * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t, k in asked.items()}
        scores = []
        for doc, c, size in counted:
            m = 25 + 75 * size * n // total
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weight.items() if t in c)
            scores += [(-score, doc)] if score else []
        yield from ((item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:best]))


@pytest.mark.parametrize("block, bundle", [(8192, 256), (30, 4)])
def test_search_finds_the_best_documents(spark, monkeypatch, block, bundle):
    monkeypatch.setattr(search, "BLOCK", block)
    monkeypatch.setattr(search, "BUNDLE", bundle)
    rng = random.Random(3)
    rare = [f"w{i}" for i in range(60)]
    docs = [(i, (t or "") + " " + " ".join(rng.choices(rare, k=3)) if i % 3 else t, None) for i, t in enumerate(random_texts(150))]
    docs += [docs[4], (None, "the sun", None)]  # a repeated row and one without a number
    items = [(i, " ".join(rng.choices(rare, k=3)) + " " + t, None) for i, t in enumerate(random_texts(12, 9)[:12])] + [(90, None, None), (91, "unheard", None)]
    asked = spark.createDataFrame([(i, t) for i, t, _ in items], "item_id long, text string")
    found = [tuple(r) for r in search.search(asked, table(spark, docs)).collect()]
    assert sorted(found) == sorted(best_documents(items, docs, 10))


def test_search_on_empty_tables(spark):
    docs = table(spark, [(1, "the sun", None)])
    items = spark.createDataFrame([(1, "sun")], "item_id long, text string")
    assert search.search(items, docs.where("doc_id < 0")).count() == 0
    assert search.search(items.where("item_id < 0"), docs).count() == 0


# Phrases --------------------------------------------------------------------------------
def best_phrases(docs, support, best):
    counts, sizes = {}, Counter()
    for _, text, lang in docs:
        f = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            f.update(" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= support and " " in p}
        rows = []
        for phrase, a in frequent.items():
            if any(2 * b >= a and len(q) > len(phrase) and f" {phrase} " in f" {q} " for q, b in frequent.items()):
                continue
            words = phrase.split(" ")
            cuts = [(f[" ".join(words[:k])], f[" ".join(words[k:])]) for k in range(1, len(words))]
            l, r = min(cuts, key=lambda c: 1000000 * a * a // (c[0] * c[1]))
            rows.append((-(1000000 * a * a // (l * r)), -a, phrase.encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:best]):
            yield lang, rank + 1, phrase.decode(), -a, l, r, sizes[lang], -score


@pytest.mark.parametrize("shard_bytes", [1 << 23, 300])
def test_phrases_agree_with_plain_counts(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(collocations, "SHARD_BYTES", shard_bytes)
    docs = [(i, t, ["en", "de", "en", None, "und"][i % 5]) for i, t in enumerate(random_texts(200))]
    docs.append(docs[0])
    found = [tuple(r) for r in collocations.collocations(table(spark, docs), best=40).collect()]
    assert sorted(found) == sorted(best_phrases(docs, 10, 40))


def test_long_texts_are_cut_between_pieces():
    texts = [b"one two. three four five six, seven", b"", b"x" * 50 + b"!y", b"a b"]
    parts = [part for shard in collocations.portions(texts, 20) for part in shard]
    assert parts == [b"one two.", b" three four five six,", b" seven", b"x" * 50 + b"!", b"y", b"a b"]


def test_phrases_of_an_empty_table(spark):
    assert collocations.collocations(table(spark, [(1, "a b", "en")]).where("doc_id < 0")).count() == 0
    assert collocations.collocations(table(spark, [(1, None, None)])).count() == 0
