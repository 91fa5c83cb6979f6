"""Operators that compare, place and mix documents, against plain versions."""

import os
import random
import re
from collections import Counter, defaultdict

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from flowtide.llm import jaccard_join, mixing, preferences, queries, sharding
from flowtide.llm.components import connected_components
from flowtide.llm.storage import stored


def merged(nodes, links):
    """The least node that each node reaches."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_equal_a_union_of_links(spark):
    rng = random.Random(1)
    links = [(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(170)] + [(1000 + i, 1001 + i) for i in range(70)]
    links += [(5000, 5000 + i) for i in range(1, 200)] + [(7, 7)]
    expected = merged({n for link in links for n in link}, links)
    got = {r[0]: r[1] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(got.get(n, n) == c for n, c in expected.items()) and set(got) <= set(expected)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


# --- near duplicates ---------------------------------------------------------

def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_components(rows):
    sets = {i: shingles(t) for i, t in rows}
    keys = sorted(i for i in sets if sets[i])
    links = [(a, b) for x, a in enumerate(keys) for b in keys[x + 1:]
             if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), c) for i, c in merged(sets, links).items()}


def near_copies(rng):
    """Made-up texts: unrelated ones, chains of small edits, texts around one passage."""
    word = lambda: "".join(rng.choices("abcdefgh", k=3))
    passage = [word() for _ in range(40)]
    texts = [None, "", " \n", "one", "One", "one two", "a b c d e", "A b\nc d e", "a b c d e f g h", "a b c d e f g"]
    for _ in range(12):
        words = [word() for _ in range(rng.choice([7, 8, 12, 30, 120]))]
        for _ in range(rng.randint(1, 14)):
            texts.append(" ".join(words))
            words = list(words)
            words[rng.randrange(len(words))] = word()
    texts += [" ".join([*passage, *(word() for _ in range(rng.choice([1, 3, 6, 60])))]) for _ in range(60)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("direct_pairs", [4096, 0])
def test_groups_equal_a_comparison_of_all_pairs(spark, direct_pairs):
    rows = list(enumerate(near_copies(random.Random(2))))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string").repartition(5)
    got = jaccard_join.similarity_components(docs, direct_pairs=direct_pairs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == plain_components(rows)
    assert len(got) == len(rows)


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d e f", 1), (2, "A b c d e f", 1), (5, None, 1), (6, None, 1), (None, "a b c d e f", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found int")
    kept = jaccard_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or -1 for r in kept.collect()) == [-1, 2, 5, 6]
    assert jaccard_join.keep_one_of_each(docs.limit(0)).count() == 0


def test_repeated_rows_and_keys_leave_one_document_of_each_group(spark):
    first, second = "a b c d e f g h i j k l", "m n o p q r s t u v w x"
    rows = [(1, first), (1, first), (1, first), (2, second), (2, "one two three four five six"), (1, second + " y"),
            (3, second), (4, None), (4, None)]
    kept = jaccard_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, first), (1, second + " y"), (2, "one two three four five six"), (4, None), (4, None)], key=str)


def test_groups_of_stored_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.similarity_components(docs).collect()}
    assert got == plain_components([(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()])


# --- shards ------------------------------------------------------------------

def test_a_new_shard_takes_documents_and_no_other_does(spark):
    docs = spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("x").alias("shard"))
    rows = sharding.place_documents(docs, sharding.shard_tree(24)).collect()
    counts = Counter(r["shard"] for r in rows)
    assert set(counts) == set(range(24)) and max(counts.values()) < 1.3 * min(counts.values())
    moved = [r for r in rows if r["shard"] != r["grown_shard"]]
    assert 600 < len(moved) < 1000 and {r["grown_shard"] for r in moved} == {24}


def test_growing_shard_by_shard_moves_documents_only_into_the_new_one(spark):
    docs = spark.range(6000).withColumnRenamed("id", "doc_id")
    for shards in range(24, 30):
        now = sharding.place_documents(docs, sharding.shard_tree(shards))
        grown = sharding.with_shard(now, F.col("doc_id").cast("string"), sharding.shard_tree(shards + 1), "next").collect()
        assert {r["next"] for r in grown if r["next"] != r["shard"]} == {shards}
        assert all(r["next"] == r["grown_shard"] for r in grown)


def test_a_changed_weight_moves_documents_only_through_its_subtree(spark):
    tree = sharding.shard_tree(24)
    first, second = tree.children
    racks = [sharding.Node(r.name, r.weight * (3 if i == 1 else 1), None, r.children) for i, r in enumerate(first.children)]
    heavier = sharding.Node(tree.name, 32.0, None, (sharding.Node(first.name, 20.0, None, tuple(racks)), second))
    key = F.col("id").cast("string")
    rows = sharding.with_shard(sharding.with_shard(spark.range(5000), key, tree, "old"), key, heavier, "new").collect()
    moved = [(r["old"], r["new"]) for r in rows if r["old"] != r["new"]]
    assert moved and all(new < 12 for _, new in moved)
    assert all(4 <= new < 8 for old, new in moved if old < 12)


def test_slots_number_each_shard_without_gaps(spark):
    rows = [(i % 700 or None, "t") for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, slot string").drop("slot")
    placed = sharding.with_slots(sharding.place_documents(docs, sharding.shard_tree(5)), ["doc_id"]).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r["shard"]].append(r["slot"])
    assert len(placed) == 1500 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.with_slots(sharding.place_documents(docs.limit(0), sharding.shard_tree(1)), ["doc_id"]).count() == 0


# --- mixing ------------------------------------------------------------------

def plain_targets(sizes):
    """Shares out what sources leave above three times their size until none does."""
    weights = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    targets, open_sources, left = {}, set(sizes), float(sum(sizes.values()))
    while True:
        level = left / sum(weights[s] for s in open_sources)
        over = {s for s in open_sources if level * weights[s] > 3 * sizes[s] + 1e-9}
        if not over:
            return targets | {s: level * weights[s] for s in open_sources}
        for s in over:
            targets[s] = 3.0 * sizes[s]
            left -= targets[s]
        open_sources -= over


def test_sources_meet_their_targets(spark):
    rng = random.Random(4)
    rows = []
    for source, count in (("b", 900), ("a", 40), (None, 25), ("ü", 3), ("c", 300), ("empty", 4)):
        for _ in range(count):
            words = 0 if source == "empty" else rng.randint(0, 60)
            rows.append((len(rows), " \n".join(["w"] * words) if words else rng.choice([None, "", " "]), source, 7))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, taken int")
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows)
    sizes, taken = Counter(), Counter()
    for r in got:
        assert 0 <= r["taken"] <= 3 * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
    expected = plain_targets(sizes)
    for r in got:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(expected[r["source"]])
    assert all(abs(taken[s] - expected[s]) <= 1 for s in sizes) and sum(taken.values()) == sum(sizes.values())
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))
    mixed = mixing.repeat_documents(docs)
    assert mixed.columns == docs.columns and mixed.groupBy("doc_id").count().where("count > 3").count() == 0
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    assert mixing.mix_sources(docs.where("source = 'empty'")).agg(F.sum("taken")).first()[0] == 0


def test_small_sources_meet_their_targets_too(spark):
    rows = [(i, "w " * 1000, "large") for i in range(1000)] + [(1000 + i, "w " * 50, "small") for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r["source"]: r for r in mixing.mix_sources(docs).groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()}
    assert got["small"]["taken"] == got["small"]["target"] == 600 and got["large"]["taken"] == 999_600
    assert mixing.repeat_documents(docs).where("source = 'small'").count() == 12


def test_blocks_go_to_the_highest_quotients(spark):
    targets = {"a": 53000.0, "b": 24000.0, "c": 23000.0, "d": 0.0}
    won = Counter()
    for _ in range(7):
        won[max((s for s in targets if targets[s]), key=lambda s: targets[s] / (2 * won[s] + 1))] += 1
    rows = spark.createDataFrame(list(targets.items()), "source_key string, target double")
    assert {r["source_key"]: r["blocks"] for r in mixing.apportion(rows, F.lit(7)).collect()} == {**won, "d": 0}
    # Many small sources whose shares all round down leave several blocks to the large one.
    targets = {"large": 5000.0} | {f"s{i:02}": 40.0 + i % 3 for i in range(30)}
    rows = spark.createDataFrame(list(targets.items()), "source_key string, target double")
    for blocks in (1, 9, 60, 113):
        bids = sorted((-t / (2 * k + 1), s) for s, t in targets.items() for k in range(blocks))[:blocks]
        got = {r["source_key"]: r["blocks"] for r in mixing.apportion(rows, F.lit(blocks)).collect()}
        assert got == {s: 0 for s in targets} | Counter(s for _, s in bids)


# --- preference pairs --------------------------------------------------------

def test_pairs_share_their_longest_common_start(spark):
    # These conversations are made up for the test.
    rows = [
        (1, "chosen", 0, "user", "hi"), (1, "chosen", 1, "assistant", "hello"), (1, "chosen", 2, "user", "more"),
        (1, "chosen", 3, "assistant", "good"), (1, "rejected", 0, "user", "hi"), (1, "rejected", 1, "assistant", "hello"),
        (1, "rejected", 2, "user", "other"), (2, "chosen", 0, "user", None), (2, "rejected", 0, "user", ""),
        (3, "chosen", 0, None, "x"), (4, "rejected", 0, "assistant", "y"), (5, "spare", 0, "user", "z"),
    ]
    turns = spark.createDataFrame(rows, "pair_id int, choice string, turn int, role string, text string").withColumn("prompt", F.lit(1))
    got = {r["pair_id"]: r for r in preferences.format_preferences(turns, marks=("<", ":", ">")).collect()}
    plain = lambda segments: [(s["text"], s["train"]) for s in segments]
    assert (got[1]["prompt"], got[1]["prompt_turns"]) == ("<user:hi><assistant:hello>", 2)
    assert plain(got[1]["chosen"]) == [("<user:", False), ("more>", False), ("<assistant:", False), ("good>", True)]
    assert plain(got[1]["rejected"]) == [("<user:", False), ("other>", False)]
    assert (got[2]["prompt"], got[2]["chosen"], got[2]["rejected"]) == ("<user:>", [], [])
    assert (got[3]["prompt"], plain(got[3]["chosen"]), got[3]["rejected"]) == ("", [("<:", False), ("x>", False)], [])
    assert plain(got[4]["rejected"]) == [("<assistant:", False), ("y>", True)]
    assert set(got) == {1, 2, 3, 4} and preferences.format_preferences(turns.limit(0)).count() == 0


# --- whole tables ------------------------------------------------------------

def test_every_query_returns_a_row_per_document(spark, sf001):
    for query in (queries.sharded_documents, queries.document_secrets, queries.similar_documents, queries.source_mix,
                  queries.quality_scores, queries.document_tokens, queries.quality_verdicts, queries.benchmark_overlaps):
        rows = query(spark, sf001)
        assert rows.count() == 1000 and rows.select("doc_id").distinct().count() == 1000, query.__name__


def test_pipeline_stages_keep_the_columns_of_documents(spark, sf001):
    docs = queries.table(spark, sf001, "documents")
    names, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        out = stored(stage(spark, docs, sf001))
        assert out.columns[:len(names)] == names and out.count() > 0, name
        if name not in ("source mixing", "sharding"):
            assert out.count() < left
        left, docs = out.count(), out
