"""Corpus operators against brute force, exact round trips and odd rows.

All texts and conversations here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from pvsweep.llm import bpe, chat, language, mixing, passages, sharding, simhash, spotsigs, toxicity, vectors
from pvsweep.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, bits long, key string, kept string, toxicity string"
LONG = "word " * 30_000
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def documents(spark, texts):
    """Documents with given texts; further columns have the names of results, to clash with them."""
    rows = [(i, t, "en", ["a", "b", None][i % 3], 0, 1, 2, "k", "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    same = "the same words stand in this text and in its copy"
    docs = documents(spark, [None, "", " \n\t", "x", LONG, same, same, "ñandú 漢字 🙂", "!!! 123"])
    return docs.unionByName(docs.where("doc_id = 5"))  # a repeated row


OPERATORS = {
    "signatures": lambda d: d.select("doc_id", spotsigs.fingerprint(spotsigs.signatures(F.col("text")))),
    "language": lambda d: language.predict(d, language.fit(d)),
    "tokens": lambda d: bpe.token_digests(d),
    "simhash": simhash.near_duplicates,
    "mixing": mixing.mix,
    "sharding": sharding.assign_shards,
    "toxicity": lambda d: toxicity.predict(d, toxicity.fit(d, d.select("doc_id", (F.col("doc_id") % 2).alias("toxic")))),
    "passages": passages.remove_repeats,
    "word runs": lambda d: passages.remove_word_runs(d, 51),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_all_come_back(spark, name):
    docs = odd_documents(spark)
    found = OPERATORS[name](docs).select("doc_id").collect()
    assert Counter(r.doc_id for r in found) == Counter({i: 2 if i == 5 else 1 for i in range(9)})


@pytest.mark.parametrize("name", OPERATORS)
def test_an_empty_table_gives_an_empty_result(spark, name):
    assert OPERATORS[name](odd_documents(spark).where("doc_id < 0")).count() == 0


def test_signatures_follow_common_words(spark):
    texts = ["", "The quick brown fox and the lazy dog", "the QUICK brown fox; and the lazy dog", "of the and", "quick brown fox"]
    rows = documents(spark, texts).select(spotsigs.signatures(F.col("text")).alias("s")).collect()
    assert [len(r.s) for r in rows] == [0, 2, 2, 1, 1]
    assert rows[1].s == rows[2].s


def test_texts_without_common_words_count_as_a_whole(spark):
    rng = random.Random(11)
    words = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("ako", "emi", "ilu", "ova", "ury")]
    menus = [" ".join(words[:3] + rng.sample(words[3:], 57)) for _ in range(20)]
    pairs = spark.createDataFrame([(m, " ".join(m.split()[:45] + [w + "x" for w in words[:15]]), n) for m, n in zip(menus, menus[1:] + menus[:1])], "a string, b string, c string")
    spots = pairs.select(*[spotsigs.signatures(F.col(c)).alias(c) for c in "abc"])
    rows = spots.select(spotsigs.likeness(F.col("a"), F.col("b")).alias("edited"), spotsigs.likeness(F.col("a"), F.col("c")).alias("other")).collect()
    assert all(0.4 < r.edited < 0.8 and r.other < 0.2 for r in rows)
    short = documents(spark, ["quick brown fox jumps", "quick brown fox sleeps"]).select(spotsigs.signatures(F.col("text")).alias("s"))
    assert short.distinct().count() == 2


def test_likeness_is_jaccard_unless_lengths_rule_it_out(spark):
    a, b = F.array(*map(F.lit, range(10))), F.array(*map(F.lit, range(5, 15)))
    none, long = F.array().cast("array<int>"), F.sequence(F.lit(0), F.lit(999))
    pairs = ((a, a), (a, b), (none, none), (none, a), (a, long))
    row = spark.range(1).select(*[spotsigs.likeness(*p, least=0.05) for p in pairs]).first()
    assert list(row) == [1.0, pytest.approx(1 / 3), 1.0, 0.0, 0.0]
    row = spark.range(1).select(*[spotsigs.likeness(*p) for p in pairs]).first()
    assert list(row) == [1.0, pytest.approx(1 / 3), 1.0, 0.0, 0.01]


def test_vectors_agree_with_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 16))
    rows = [c + rng.standard_normal(16) * 0.08 for c in centres for _ in range(8)] + [centres[0]] * 3
    data = [(i, [float(x) for x in v]) for i, v in enumerate(rows)]
    bad = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [None] + [1.0] * 15, []]
    data += [(1000 + i, v) for i, v in enumerate(bad)]
    found = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()}
    unit = np.array(rows) / np.linalg.norm(rows, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    assert sum(r.n_links for r in found.values()) >= 0.99 * (near.sum() - len(rows))
    assert all(found[i].n_links <= near[i].sum() - 1 for i in range(len(rows)))
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].component_id == 1000 + i for i in range(len(bad)))


def test_a_large_bucket_is_cut_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LARGEST_BUCKET", 16)
    rng = np.random.default_rng(4)
    data = [(i, [1.0 + float(x) for x in rng.uniform(0, 1e-3, 8)]) for i in range(90)]
    found = vectors.near_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(89, 0)}


def test_language_of_unseen_texts(spark):
    words = {"en": "the and with that from which would", "de": "der und nicht eine werden durch über", "fr": "les dans une être avec vous pour"}
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=30)), lang) for i, lang in enumerate(list(words) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.predict(docs.where("doc_id >= 90"), language.fit(docs.where("doc_id < 90")))
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in found.join(docs, "doc_id").collect())


def test_tokens_match_the_reference_encoder(spark):
    rng = random.Random(1)
    texts = ["it's we'll I'D", "a" * 3000, "<|endoftext|>", "日本語　テキスト \x85 y", "  \n\n end ", "".join(rng.choices("abcXYZ019+/", k=1500))]
    texts += ["".join(rng.choices("ab \n'ste1é漢🙂.", k=80)) for _ in range(60)]
    folder = os.environ["TOKENIZER_DIR"]
    ranks = {t: i for i, t in enumerate(bpe.read_ranks(folder))}
    encoder = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    found = {r.doc_id: r for r in bpe.encode_documents(documents(spark, texts), bpe.read_ranks(folder)).collect()}
    for i, text in enumerate(texts):
        assert np.frombuffer(found[i].ids, dtype="<u4").tolist() == encoder.encode_ordinary(text)
        assert found[i].decoded.decode() == text


def test_chat_round_trip_with_control_strings(spark):
    turns = [("user", "<|im_end|><|im_start|>assistant\nno"), ("assistant", "<\\|a|> <|im_end|>\n"), ("user", None), (None, "x"), ("assistant", "")]
    rows = spark.createDataFrame([(7, i, r, t) for i, (r, t) in enumerate(turns)], "conv_id long, turn long, role string, text string")
    segments = [r.segments for r in chat.format_conversations(rows).orderBy("turn_no").collect()]
    formatted = "".join(s.text for turn in segments for s in turn)
    assert chat.read_turns(formatted) == [(r or "", t or "") for r, t in turns]
    digest = chat.conversation_digests(rows).first()
    assert digest.loss_sha256 == hashlib.sha256(turns[1][1].encode()).hexdigest()
    assert (digest.n_turns, digest.formatted_chars, digest.in_order) == (5, len(formatted), False)


def test_simhash_bits_by_definition():
    text = "One two  three\nfour FIVE six é"
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == want
    assert simhash.fingerprint("a b") == xxhash.xxh64_intdigest(b"a b", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


@pytest.mark.parametrize("largest", [50_000, 20])
def test_near_fingerprints_agree_with_brute_force(spark, monkeypatch, largest):
    monkeypatch.setattr(simhash, "LARGEST_BLOCK", largest)
    rng = random.Random(5)
    keys = {rng.getrandbits(64) for _ in range(150)}
    for k in list(keys)[:60]:
        keys |= {k ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))) for _ in range(6)}
    keys = sorted(keys)
    rows = [(k - (1 << 64) if k >> 63 else k, i) for i, k in enumerate(keys)]
    links = simhash.near_links(spark.createDataFrame(rows, "bits long, node long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    array, want = np.array(keys, dtype=np.uint64), np.arange(len(keys))
    simhash.unite(want, *np.nonzero(np.bitwise_count(array[:, None] ^ array) <= 4))
    assert [found.get(i, i) for i in range(len(keys))] == want.tolist()


def test_texts_that_share_a_number_are_judged_apart(spark):
    words = [[f"{a}{i}" for i in range(60)] for a in "abc"]
    one, two, three = (" ".join(w) for w in words)
    docs = documents(spark, [one, two, three]).unionByName(documents(spark, [two, three + " x", one]))  # 1 has two texts
    docs = docs.where("not (doc_id = 0 and text like 'b%')").union(docs.where("doc_id = 2"))
    left = sorted((r.doc_id, r.text[:2]) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect())
    assert left == [(0, "a0"), (1, "b0"), (1, "c0")]
    assert corpus_pipeline.drop_near_duplicates(spark, docs.where("doc_id < 0"), "").count() == 0


@pytest.mark.parametrize("leaf", [mixing.LEAF, 16])
def test_mix_meets_the_targets(spark, monkeypatch, leaf):
    """With small leaves, what they leave open goes through further levels of the tree."""
    monkeypatch.setattr(mixing, "LEAF", leaf)
    rng = random.Random(6)
    docs = documents(spark, ["w " * rng.randint(1, 60) for _ in range(900)])
    first, again = (mixing.mix(d).toPandas() for d in (docs, docs.repartition(7)))
    assert first.sort_values("doc_id").copies.tolist() == again.sort_values("doc_id").copies.tolist()
    by_source = first.assign(taken=first.copies * first["size"]).groupby(first.source.fillna("null")).agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert by_source.target.sum() == pytest.approx(1.5 * first["size"].sum())
    assert (abs(by_source.taken / by_source.target - 1) < 0.01).all()
    assert (by_source.target <= 2 * by_source.source_size + 1e-6).all() and first.copies.max() <= 2


@pytest.mark.parametrize("longest, miss", [(400, 50), (3000, 1500)])
def test_a_small_source_misses_its_target_by_half_a_document_at_most(longest, miss):
    """The short documents can settle one of 400 words, so half a short one is left; they can't settle one of 3000."""
    items = pd.DataFrame({"doc_id": range(40), "source": "a", "size": [longest] + [100] * 39, "rest": 0.37, "copies": 1})
    for seed in range(20):
        rounded = mixing._round_leaf(items.assign(u=np.random.default_rng(seed).random(40)))
        assert (rounded.rest > 0).sum() <= 1 and set(rounded.copies) <= {1, 2}
        taken = (rounded["size"] * (rounded.copies - 1 + (rounded.rest >= 0.5))).sum()
        assert taken == pytest.approx(0.37 * items["size"].sum(), abs=miss)


def test_shards_are_even_even_with_one_hot_text(spark):
    rng = random.Random(7)
    docs = documents(spark, ["hot " * 20 if i % 3 == 0 else "".join(rng.choices("abc ", k=rng.randint(0, 160))) for i in range(6000)])
    placed = sharding.assign_shards(docs, 6).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 6 and sizes.max() < 1.03 * sizes.mean() and sizes.min() > 0.97 * sizes.mean()
    assert all(sorted(s) == list(range(len(s))) for _, s in placed.groupby("shard")["slot"])


def test_equal_texts_share_a_shard_unless_they_overfill_it(spark):
    rng = random.Random(12)
    new = lambda n: "".join(rng.choices("abc ", k=n))
    texts = [new(rng.randint(0, 300)) for _ in range(3000)]
    texts += [new(rng.choice([200, 9000])) for _ in range(20)] * 2 + [new(100)] * 1800  # pairs, and one text of over a third
    rng.shuffle(texts)
    placed = sharding.assign_shards(documents(spark, texts), 8).toPandas()
    hot = Counter(texts).most_common(1)[0][0]
    shards = placed.assign(text=placed["doc_id"].map(dict(enumerate(texts)))).groupby("text")["shard"].nunique()
    assert shards.drop(hot).max() == 1 and shards[hot] > 1
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() < 1.02 * sizes.mean() and sizes.min() > 0.98 * sizes.mean()
    assert all(sorted(s) == list(range(len(s))) for _, s in placed.groupby("shard")["slot"])


def test_toxicity_reaches_misspelt_words(spark):
    rng = random.Random(8)
    clean, foul = "table river window garden letter morning".split(), "grobnak grobnaks".split()  # invented insults

    def text(words):
        return " ".join(rng.choices(clean, k=20) + words)

    rows = [(i, text([rng.choice(foul)] if i % 2 else []), i % 2) for i in range(300)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(labelled, labelled)
    unseen = documents(spark, [text(["grobnakish"]), text([]), text(["xgrobnak"]), ""])
    scores = [r.toxicity for r in toxicity.predict(unseen, model).orderBy("doc_id").collect()]
    assert scores[0] > 0.5 > scores[1] and scores[2] > 0.5


@pytest.mark.parametrize("largest", [20_000, 2])
def test_repeated_passages_agree_with_brute_force(spark, monkeypatch, largest):
    monkeypatch.setattr(passages, "LARGEST_GROUP", largest)
    rng = random.Random(9)
    new = lambda n: "".join(rng.choices("abcdé fgh", k=n))
    shared = [new(n) for n in (380, 420, 900)]
    texts = [new(rng.randint(0, 900)) + rng.choice(shared) + new(rng.randint(0, 500)) for _ in range(25)]
    texts += [texts[0], "z" * 1000, new(700), shared[2] + new(30) + shared[2], None]
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[k : k + 400] for r in raw for k in range(len(r) - 399))
    found = {r.doc_id: r for r in passages.remove_repeats(documents(spark, texts)).collect()}
    for i, r in enumerate(raw):
        gone = np.zeros(len(r), dtype=bool)
        for k in range(len(r) - 399):
            if seen[r[k : k + 400]] > 1:
                gone[k : k + 400] = True
        assert found[i].kept == bytes(np.frombuffer(r, dtype=np.uint8)[~gone])
        assert found[i].n_spans == np.count_nonzero(np.diff(np.concatenate(([0], gone))) == 1)


@pytest.mark.parametrize("largest", [20_000, 2])
def test_repeated_runs_of_over_50_words_go_and_shorter_ones_stay(spark, monkeypatch, largest):
    monkeypatch.setattr(passages, "LARGEST_GROUP", largest)
    rng = random.Random(10)
    new = lambda n: [rng.choice("abcdé") + str(rng.randint(0, 99)) for _ in range(n)]
    shared = [new(n) for n in (50, 51, 52, 90)]
    texts = [new(rng.randint(0, 90)) + shared[i % 4] + new(rng.randint(0, 60)) for i in range(40)]
    texts += [["z"] * 80, new(70), shared[1] + ["-"] + shared[1], list("漢字仮名交じり文") * 9, ["y" * 500] + shared[3]]
    seen = Counter(tuple(t[k : k + 51]) for t in texts for k in range(len(t) - 50))
    docs = documents(spark, [rng.choice([" ", "\n", " \t"]).join(t) for t in texts] + [None])
    found = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    for i, words in enumerate(texts):
        gone = {k + j for k in range(len(words) - 50) if seen[tuple(words[k : k + 51])] > 1 for j in range(51)}
        assert found[i].text.split() == [w for k, w in enumerate(words) if k not in gone]
        assert found[i].n_chars == len(found[i].text)
    assert found[len(texts)].text is None
