"""Ranked search and packing against brute force, on small made-up texts."""

import math
import os
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rinse.llm import packing, search
from rinse.llm.packing import Pieces, WordEncoder, full_sequences, pack_documents
from rinse.llm.search import rank_documents, shared_sums

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PLAIN, LOOKUP = Tokenizer.from_file(VOCABULARY), WordEncoder(VOCABULARY)
PLAIN.encode_special_tokens = True
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def split(text):
    return TERM.findall((text or "").translate(SMALL))


def ranked(docs, items, best):
    """Every item's best (score, doc_id) pairs, term by term."""
    counts = [(d, Counter(split(t))) for d, t in docs]
    held = Counter(t for _, c in counts for t in c)
    n, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    out = {}
    for item, text in items:
        scores = []
        for doc_id, c in counts:
            m = 75 + 25 * c.total() * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in split(text))
            if score > 0:
                scores.append((-score, doc_id))
        out[item] = [(d, -s) for s, d in sorted(scores)[:best]]
    return out


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sets(st.integers(0, 12)), max_size=8))
def test_shared_sums_add_every_summand_once(lists):
    leaves, pairs, sums = shared_sums([list(s) for s in lists])
    values = [Counter([leaf]) for leaf in leaves]
    for a, b in pairs:
        values.append(values[a] + values[b])
    assert [sum((values[k] for k in nodes), Counter()) for nodes in sums] == [Counter(s) for s in lists]


def test_ranking_equals_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(5)
    words = ["la", "de", "Über", "x1", "É", "é", "que", "on", "the", "z-9", "日本", "end."]
    docs = [(k, " ".join(rng.choice(words, rng.integers(0, 30)))) for k in range(300)] + [(300, None), (301, ""), (302, "rare " * 5000), (303, "...")]
    docs += [(k + 400, t) for k, t in docs[:40]]  # ties
    items = [(k, " ".join(rng.choice(words, 12))) for k in range(12)] + [(50, "rare rare words"), (51, ""), (52, None), (53, "absent")]
    documents = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(5).selectExpr("*", "1 AS score", "2 AS item")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string").selectExpr("*", "0 AS doc_id")
    expected = ranked(docs, items, 20)
    for terms_of_a_pass, block in ((200_000, 64 << 20), (15, 1)):
        monkeypatch.setattr(search, "PASS_TERMS", terms_of_a_pass)
        monkeypatch.setattr(search, "_BLOCK_BYTES", block)
        found = {item: [] for item, _ in items}
        for r in sorted(rank_documents(documents, benchmark).collect(), key=lambda r: (r["item_id"], r["rank"])):
            found[r["item_id"]].append((r["doc_id"], r["score"]))
            assert r["rank"] == len(found[r["item_id"]])
        assert found == expected


def test_odd_items_and_documents_are_ranked(spark):
    documents = spark.createDataFrame([(None, "a b"), (2, "a b"), (2, "a b"), (3, "c"), (4, "d"), (5, "d")], "doc_id bigint, text string")
    items = spark.createDataFrame([(None, "a"), (1, "a"), (1, "a"), (1, "b")], "item_id bigint, text string")
    found = [(r["item_id"], r["rank"], r["doc_id"]) for r in rank_documents(documents, items).collect()]
    assert sorted(found, key=str) == sorted([(i, *r) for i in (None, 1) for r in ((1, None), (2, 2), (3, 2))], key=str)
    assert rank_documents(documents.limit(0), items).count() == rank_documents(documents, items.limit(0)).count() == 0


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 2048), max_size=60), st.booleans())
def test_sequences_are_full_and_lose_nothing(lengths, twice):
    waiting, placed = Pieces(), []
    for k, length in enumerate(lengths):
        waiting.add(length, k, 0)
        if twice and k == len(lengths) // 2:
            placed += full_sequences(waiting, last=False)
    placed += full_sequences(waiting, last=True)
    assert all(sum(n for n, _, _ in s) in {1 << b for b in range(12)} for s in placed)
    ends = dict.fromkeys(range(len(lengths)), 0)
    for length, document, start in sorted((p for s in placed for p in s), key=lambda p: p[1:]):
        assert start == ends[document]
        ends[document] += length
    assert list(ends.values()) == lengths


def test_pieces_hold_every_token_once(spark):
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice(["it's", "Étude", "42nd", "é", "日本語", "\t", "\x1c", " x", "¼", "!!", "\n\n", "word"], n)) for n in rng.integers(0, 900, 120)]
    texts += [None, "", " ", "a" * 5000, "no spaces," * 3000, "long text " * 40_000, "<|endoftext|> in a text"]
    docs = [(k, t) for k, t in enumerate(texts)] + [(None, "without an id"), (7, texts[7])]
    table = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3).selectExpr("*", "'x' AS start", "'y' AS ids")
    pieces = [r.asDict() for r in pack_documents(table, VOCABULARY).collect()]
    expected = [(d, np.array([*PLAIN.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes()) for d, t in docs]
    sequences, found = {}, {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append(p)
        found.setdefault(p["doc_id"], []).append((p["start"], bytes(p["ids"])))
        assert p["length"] * 4 == len(p["ids"])
    for parts in sequences.values():
        parts.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in parts] == np.cumsum([0] + [p["length"] for p in parts])[:-1].tolist()
        assert sum(p["length"] for p in parts) == parts[0]["window"] in {1 << b for b in range(12)}
    assert {d: sorted(f) for d, f in found.items() if d != 7} == {d: _cut(e, found[d]) for d, e in expected if d != 7}
    assert sum(len(ids) for _, ids in found[7]) == 2 * len(dict(expected)[7])
    assert pack_documents(table.limit(0), VOCABULARY).count() == 0


def _cut(ids, parts):
    starts = sorted(start for start, _ in parts)
    return [(a, ids[4 * a : 4 * b]) for a, b in zip(starts, [*starts[1:], len(ids) // 4])]


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.sampled_from("aAéÉ'stSTve \n\t_ΣσςİıǅßẞŒ0١Ⅷ¼²\u0301\u0323.,!-가ᄀ\u1161\u200d🙂"), st.characters(codec="utf-8")), max_size=60))
def test_looked_up_ids_equal_those_of_the_whole_text(text):
    whole = np.array(PLAIN.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert LOOKUP.encode(text) == whole


def test_remembered_words_are_bounded(monkeypatch):
    monkeypatch.setattr(packing, "_KNOWN", 10)
    encoder = WordEncoder(VOCABULARY)
    for text in ("one two, three", "a b c d e f g h i j k", "one two, three"):
        assert encoder.encode(text) == LOOKUP.encode(text)
    assert len(encoder._words) <= 10


def test_new_words_of_a_text_are_cut_together(monkeypatch):
    encoder, cuts = WordEncoder(VOCABULARY), []
    cut = encoder._split
    monkeypatch.setattr(encoder, "_split", lambda text: cuts.append(text) or cut(text))
    text = "It's one, two; three 4th words  Étude"
    assert encoder.encode(text) == np.array(PLAIN.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert len(cuts) == 1
