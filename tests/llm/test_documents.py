"""Near duplicates, fingerprints, shards, benchmark items and tokens against brute force."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates
from rinse.llm.byte_bpe import PATTERN, ByteBpe
from rinse.llm.components import connected_components
from rinse.llm.contamination import BenchmarkIndex, contaminated_documents
from rinse.llm.sharding import balanced_shards
from rinse.llm.simhash import fingerprint_links, near_duplicate_groups, simhash
from rinse.llm.weighted_fingerprint import edited_fingerprints, fingerprints, likeness

DOCS = "doc_id bigint, text string, fingerprint string"


def roots(pairs):
    root = {}
    find = lambda x: x if root.setdefault(x, x) == x else find(root[x])
    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in root}


def test_components_of_chains_and_stars(spark):
    pairs = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(200, 200), (301, 300), (301, 300), (None, 5)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()}
    assert found == {x: r for x, r in roots([p for p in pairs if None not in p]).items() if x != r}


@pytest.mark.parametrize("block", [8192, 3])
def test_all_close_fingerprints_are_linked(spark, block):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 30, dtype=np.uint64)
    flips = [b ^ np.uint64(sum(1 << int(k) for k in rng.choice(64, n, replace=False))) for b in base for n in (0, 1, 2, 3, 4, 5)]
    prints = np.unique(np.array(flips + [0, 7, 15], dtype=np.uint64))
    i, j = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3)
    signed = prints.view(np.int64).tolist()
    table = spark.createDataFrame([(x,) for x in [*signed, signed[0], None]], "fingerprint bigint")
    links = [(r["a"], r["b"]) for r in fingerprint_links(table, 3, block).collect()]
    assert {x: r for x, r in roots(links).items()} == {x: r for x, r in roots([(signed[a], signed[b]) for a, b in zip(i, j) if a != b]).items()}


def test_odd_documents_have_groups(spark):
    rows = [(5, "a b c d e f", "x"), (3, "A B c  d\ne f", "x"), (3, "A B c  d\ne f", "x"), (None, "a b c d e f", "x"), (9, None, "x"), (8, "", "x"), (7, "one", "x")]
    found = sorted((r["doc_id"] or -1, r["component_id"]) for r in near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect())
    assert found == [(-1, 3), (3, 3), (3, 3), (5, 3), (7, 7), (8, 8), (9, 8)]
    assert simhash(None) == simhash(" \n") == 0
    assert near_duplicate_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_likeness_follows_generalised_jaccard(spark):
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{x}" for x in rng.integers(0, 400 + 200 * (k % 3), 900)) for k in range(12)] + ["", None, "same", "same"]
    found = edited_fingerprints(spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], DOCS))
    rows = found.select("doc_id", "edited_sha256", "text_chars", likeness(F.col("prints"), F.col("edited_prints")).alias("edited"), likeness(F.col("prints"), F.col("next_prints")).alias("next")).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in rows] == list(range(len(texts)))
    for k, r in enumerate(rows):
        own, following = texts[k] or "", texts[(k + 1) % len(texts)] or ""
        half = len(own) // 2
        edited = own[: len(own) - half] + following[:half]
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and r["text_chars"] == len(own)
        for other, near in ((edited, r["edited"]), (following, r["next"])):
            a, b = Counter(own.split()), Counter(other.split())
            exact = sum((a & b).values()) / sum((a | b).values()) if a or b else 1.0
            assert abs(near - exact) < 0.2
    assert edited_fingerprints(spark.createDataFrame([], DOCS)).count() == 0


def test_repetitive_texts_stay_alike(spark):
    # Three words make up nearly all of each text; the others differ.
    pairs = [(n, " ".join([*["alpha", "beta", "gamma"] * common, *(f"w{n}-{side}-{k}" for k in range(50))])) for n, common in ((0, 1000), (1, 100), (2, 20)) for side in (0, 1)]
    texts = spark.createDataFrame([(k, n, t) for k, (n, t) in enumerate(pairs)], "k int, n int, text string")
    prints = {r["k"]: r["prints"] for r in fingerprints(texts, ["k"], "text").collect()}
    both = spark.createDataFrame([(k // 2, prints[k], prints[k + 1]) for k in (0, 2, 4)], "n int, a array<bigint>, b array<bigint>")
    found = {r["n"]: r["near"] for r in both.select("n", likeness(F.col("a"), F.col("b")).alias("near")).collect()}
    for n, common in ((0, 1000), (1, 100), (2, 20)):
        assert abs(found[n] - 3 * common / (3 * common + 100)) < 0.15


@pytest.mark.parametrize("rows", [0, 5, 1000])
def test_shards_are_even_and_keep_groups(spark, rows):
    # A third of the rows share a link and can't fit into one shard; the other groups can.
    items = spark.range(rows).select(F.col("id").alias("row"), F.expr("case when id % 3 = 0 then 'hot' when id % 3 = 1 then string(id div 12) end").alias("link"))
    found = balanced_shards(items, 8).join(items, "row").collect()
    sizes = Counter(r["shard"] for r in found)
    assert len(found) == rows and (not rows or max(sizes.values()) - min([*sizes.values(), *[0] * (8 - len(sizes))]) <= 1)
    for shard, size in sizes.items():
        assert sorted(r["slot"] for r in found if r["shard"] == shard) == list(range(size))
    groups = {}
    for r in found:
        groups.setdefault(r["link"] or r["row"], []).append(r["shard"])
    fitting = [g for g in groups.values() if len(g) <= rows // 8 // 2]  # larger groups may have to be divided
    assert sum(len(set(g)) > 1 for g in fitting) <= rows // 100


def test_large_groups_take_as_few_shards_as_they_can(spark):
    # A third of the rows share a link, eight groups would fill six tenths of a shard each, and the others are single.
    items = spark.range(1600).select(F.col("id").alias("row"), F.expr("case when id < 533 then 'hot' when id < 1013 then string(id % 8) end").alias("link"))
    found = balanced_shards(items, 16).join(items, "row").collect()
    assert sorted(Counter(r["shard"] for r in found).values()) == [100] * 16
    spread = {link: len({r["shard"] for r in found if r["link"] == link}) for link in ["hot", *map(str, range(8))]}
    assert spread == {"hot": 6} | {str(k): 1 for k in range(8)}
    single = balanced_shards(spark.range(40).selectExpr("id as row", "string(null) as link"), 8).collect()
    assert sorted(Counter(r["shard"] for r in single).values()) == [5] * 8


def test_duplicates_are_dropped_whatever_the_file_splits(spark, tmp_path):
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{x}" for x in rng.integers(0, 5000, 60)) for _ in range(60)]
    path, setting = str(tmp_path / "docs"), "spark.sql.files.maxPartitionBytes"
    spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts + texts[::3])], DOCS).repartition(12).write.parquet(path)
    kept = drop_near_duplicates(spark, spark.read.parquet(path), "")
    before = spark.conf.get(setting)
    spark.conf.set(setting, "32k")  # as if the cluster had grown since the groups were found
    try:
        assert sorted(r["text"] for r in kept.select("text").collect()) == sorted(texts)
    finally:
        spark.conf.set(setting, before)


def test_items_are_found_with_question_and_answer(spark):
    # Made-up benchmark items and documents.
    item = "Which of the seven old bridges over the river was built first of all? The narrow stone bridge near the mill."
    items = spark.createDataFrame([(1, item), (2, "Name the colour of the painted door that stands open every morning. Deep green with a brass handle."), (3, None), (4, "")], "item_id bigint, text string")
    noise = "word and other words " * 60
    rows = [(1, noise + item + noise, "x"), (2, noise, "x"), (3, item.split("?")[0], "x"), (None, item.upper(), "x"), (5, None, "x"), (6, "", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    assert sorted((r["doc_id"] or 0, r["item_id"]) for r in contaminated_documents(docs, items).collect()) == [(0, 1), (1, 1)]
    assert contaminated_documents(docs, items.limit(0)).count() == 0


def test_verbatim_items_are_found_whatever_marks_they_hold():
    # Made-up benchmark items.
    items = [
        "Who wrote the well-known 'Night-Watch' (a two-part, hand-written play)? It's O'Neill-Baker's \"half-forgotten\" sister-in-law.",
        'He asked: "(Is it so?)" -- "[Yes!]", "(no!)", "{maybe?}". "(Never.)"',
        "Solve f(x)=3*x^2+4*x-7 for f(x)=0; x=(-4+sqrt(16+84))/6=1.",
        "for(i=0;i<n;i++){total+=price[i]*count[i];} return(total/n);",
        "世界上最高的山峰是哪一座，它位于哪两个国家之间？珠穆朗玛峰，位于中国和尼泊尔之间。",
        "日本で一番長い川は何ですか、そしてどこを流れていますか。信濃川です。",
    ]
    index = BenchmarkIndex(list(enumerate(items)))
    for k, item in enumerate(items):
        for before, after in (("", ""), ("some other words ", " and more of them"), ("他昨天在学校里问我们", "然后大家都回家了") if k > 3 else ("(", ")")):
            assert [m["item_id"] for m in index.matches(before + item + after)] == [k], before + item


def test_one_changed_word_in_a_short_answer_does_not_hide_an_item():
    # A made-up benchmark item.
    question = "In which town did the travelling clockmaker open a workshop after the long winter when both of the northern harbours had frozen over?"
    index = BenchmarkIndex([(1, f"{question} In old Lenburg."), (2, "What do the weavers of the valley hang over their doors in spring? A wreath of dried blue flowers and barley.")])
    (found,) = index.matches(f"so {question} In new Lenburg. and so on")
    assert (found["item_id"], found["question"], found["answer"]) == (1, 1.0, 0.0)
    assert not index.matches("What do the weavers of the valley hang over their doors in spring? Barley, a blue wreath, flowers of and dried.")


@pytest.fixture(scope="module")
def codec():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return ByteBpe(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"), PATTERN, leaf=8)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab é'st.,12\n\t  \x1c中"), max_size=120))
def test_tree_encodes_like_the_whole_text(codec, text):
    ids = codec.encode(text)
    assert ids == codec._piece.encode_ordinary(text)
    assert codec.decode(ids) == text.encode()


def test_very_long_words_and_gaps(codec):
    for text in ("a" * 20_000, " " * 20_000 + "x", "word " * 20_000):
        assert codec.encode(text) == codec._piece.encode_ordinary(text)
