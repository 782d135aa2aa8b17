"""Near duplicates, repeated passages and benchmark passages against brute force."""

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm import decontamination
from strata.llm.decontamination import WindowAutomaton, benchmark_hits, decontaminated, normal_words
from strata.llm.simhash import _links, near_duplicates, without_near_duplicates
from strata.llm.substrings import without_repeats
from strata.operators.components import components
from strata.session import stored

WORD = r"[^\x20\x09-\x0D]+"
DOCS = "doc_id long, text string, component string, path int"


def made_up_words(seed, n):
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 6))) for _ in range(n)]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def texts():
    """Made up: copies, near copies, shared passages within and between texts, and texts without words."""
    long, other, passage = made_up_words(1, 400), made_up_words(2, 300), made_up_words(3, 70)
    edited = [*long[:200], "changed", *long[201:]]
    found = {
        0: " ".join(long), 1: " ".join(long), 2: "  ".join(edited), 3: " ".join(other[:90] + passage + other[90:]),
        4: " ".join(passage + other[200:] + passage), 5: " ".join(passage[:49]), 6: "\n".join(passage[:50]),
        7: None, 8: "", 9: " \n", 10: "one", 11: "One", 12: "de " * 500, 13: "de " * 120 + "la", 14: " ".join(long[350:] + passage),
    }
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], DOCS)


def test_components_of_a_long_path(spark):
    # Two paths, one of 60 nodes in shuffled order.
    nodes = random.Random(2).sample(range(60), 60)
    edges = [(max(a, b), min(a, b)) for a, b in zip(nodes, nodes[1:])] + [(101, 100), (102, 101)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "big long, small long")).collect()}
    assert found == {n: 0 for n in range(1, 60)} | {101: 100, 102: 100}


def test_components_send_no_edges_through_the_driver(spark, monkeypatch):
    """Sides that look small on disk must not be broadcast."""
    plans = []
    monkeypatch.setattr("strata.operators.components.stored", lambda df, purpose: plans.append(plan_of(df)) or stored(df, purpose))
    assert components(spark.createDataFrame([(3, 2), (2, 1)], "big long, small long")).count() == 2
    assert any("SortMergeJoin" in p for p in plans) and not any("BroadcastHashJoin" in p for p in plans)


def test_near_duplicates_match_brute_force(docs, texts):
    prints = {}
    for i, text in texts.items():
        words = re.findall(WORD, (text or "").lower())
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in texts}
    for _ in texts:
        for a, b in itertools.combinations(texts, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {i: (f"{prints[i]:016x}", group[i]) for i in texts}
    kept = without_near_duplicates(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))
    assert near_duplicates(docs.limit(0)).count() == 0


def test_points_of_fingerprints_stay_off_the_driver(spark):
    """A small file of fingerprints has many times its size in points, which the planner cannot know."""
    plan = plan_of(_links(stored(spark.range(100).select(F.col("id").alias("print")), "test-prints"), 2))
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_links_of_fingerprints_match_all_pairs(spark):
    pick = random.Random(5)
    prints = {0, -1, 1 << 62, -(1 << 63), (1 << 63) - 1}
    for _ in range(12):
        # A crowd of fingerprints few bits apart, within one segment and across segments.
        middle, near = pick.getrandbits(64), pick.sample(range(64), 6)
        for _ in range(25):
            value = middle ^ sum(1 << b for b in pick.sample(near, pick.randint(0, 4)))
            prints.add(value - (1 << 64) if value >> 63 else value)
    found = _links(spark.createDataFrame([(p,) for p in prints], "print long"), 2).distinct().collect()
    differ = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    expected = {(max(p), min(p)) for p in itertools.combinations(prints, 2) if differ(*p) <= 2}
    assert {tuple(r) for r in found} == expected and len(expected) > 500


def test_different_texts_with_one_id_are_judged_apart(spark):
    one, other, third = (" ".join(made_up_words(seed, 60)) for seed in (11, 12, 13))
    # Made up: id 5 stands for three texts, one of which is a copy of text 3.
    rows = [(3, one, "a"), (5, one, "a"), (5, other, "b"), (5, other, "a"), (7, other, "a"), (5, third, "a"), (None, one, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = [tuple(r) for r in without_near_duplicates(docs).collect()]
    assert sorted((r[0] or 0, r[1]) for r in kept) == sorted([(3, one), (5, other), (5, third), (0, one)])
    assert {tuple(r) for r in without_near_duplicates(docs.repartition(5, "source")).collect()} == set(kept)
    assert {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()} == {(3, 3), (5, 3), (5, 5), (7, 5), (None, 3)}


def test_repeated_passages_match_brute_force(docs, texts):
    words = {i: re.findall(WORD, t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k : k + 50]), i)
    expected = {}
    for i, own in words.items():
        cut = {j for k in range(len(own) - 49) if first[tuple(own[k : k + 50])] < i for j in range(k, k + 50)}
        kept = " ".join(w for k, w in enumerate(own) if k not in cut)
        expected[i] = (len(own), len(cut), hashlib.sha256(kept.encode()).hexdigest(), kept if cut else texts[i])
    found = {r.doc_id: tuple(r["cut"]) for r in without_repeats(docs).collect()}
    assert found == expected
    assert expected[1][1] == 400 and expected[4][1] == 240 and expected[6][1] == 50
    assert without_repeats(docs.limit(0)).count() == 0


def brute_hits(text, items, window):
    words, hit, names = normal_words(text), set(), set()
    for name, item in items:
        own = normal_words(item)
        size = min(window, len(own))
        for k, j in itertools.product(range(len(own) - size + 1), range(len(words) - size + 1)):
            if size and own[k : k + size] == words[j : j + size]:
                hit.update(range(j, j + size))
                names.add(name)
    return hit, names


def test_automaton_matches_brute_force():
    pick = random.Random(3)
    for _ in range(1500):
        letters, window = "abc"[: pick.randint(1, 3)], pick.randint(1, 5)
        items = [(str(k), " ".join(pick.choice(letters) for _ in range(pick.randint(0, 8)))) for k in range(pick.randint(0, 4))]
        text = " ".join(pick.choice("abcd") for _ in range(pick.randint(0, 14)))
        spans, names = WindowAutomaton(items, window).find(normal_words(text))
        hit, expected = brute_hits(text, items, window)
        assert ({k for a, b in spans for k in range(a, b + 1)}, names) == (hit, expected), (items, text, window)


@pytest.mark.parametrize("block_bytes", [4_000_000, 60])
def test_benchmark_passages(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    item = " ".join(made_up_words(7, 20))
    items = [("b", item), ("a", item.upper()), ("short", "only three words"), (None, None), ("empty", "?!")]
    filler = made_up_words(8, 400)
    texts = [None, "", f"É, {item}! end", " ".join([*filler, item]), "ONLY three\nwords", " ".join(filler)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("items", F.lit(1))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for r in benchmark_hits(docs, benchmark).collect():
        hit, names = brute_hits(r.text, items, 13)
        assert (r.hits.n_hit, r.hits["items"]) == (len(hit), sorted(names))
        assert r.hits.contaminated == bool(hit and 20 * len(hit) >= len(normal_words(r.text)))
    assert [r.doc_id for r in decontaminated(docs, benchmark).orderBy("doc_id").collect()] == [0, 1, 3, 5]
    cut = {r.doc_id: r.text for r in decontaminated(docs, benchmark, max_words=15).collect()}
    assert cut[3] == " ".join(filler) + " " and cut[5] == texts[5]
