"""Toxicity scores on made-up documents: accuracy on unseen ones, and odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from strata.llm import toxicity as module
from strata.llm.toxicity import BLOCK_CHARS, CUTOFF, Scorer, documents_to_learn_from, learn, toxicity, train, windows

# Made-up insults, in made-up prose.
INSULTS = ["blorgface", "snivelwort", "grubbletoad", "muckwanker"]


def made_up(pick, toxic):
    parts = ["ba", "len", "tor", "mi", "sha", "dun", "ke", "ri", "os"]
    words = ["".join(pick.choice(parts) for _ in range(pick.randint(1, 4))) for _ in range(120)]
    for _ in range(4 if toxic else 0):
        words.insert(pick.randrange(len(words)), pick.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(1)
    return [[made_up(pick, toxic) for _ in range(n)] for toxic, n in ((False, 300), (True, 80))]


def test_unseen_documents_are_told_apart(texts):
    scorer = Scorer(train(texts[0][:200], texts[1][:50]))
    caught = [scorer.score(t) >= CUTOFF for t in texts[1][50:]]
    wrong = [scorer.score(t) >= CUTOFF for t in texts[0][200:]]
    assert sum(caught) >= 0.9 * len(caught) and sum(wrong) <= 0.03 * len(wrong)


def test_documents_with_odd_rows(spark, texts):
    rows = [(i, t, "x", 0) for i, t in enumerate([*texts[0], *texts[1], None, "", "12 !", "word " * 300_000, "x" * 100_000])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string, toxic int").repartition(4)
    labels = spark.createDataFrame([(i, int(i >= 300), "y") for i in range(380)] * 2 + [(5, None, "y")], "doc_id long, toxic int, text string")
    found = {r.doc_id: r.s for r in docs.select("doc_id", toxicity(learn(docs, labels), F.col("text")).alias("s")).collect()}
    assert len(found) == len(rows) and all(0 <= s <= 1 for s in found.values())
    assert all(found[i] < CUTOFF for i in range(380, 385))
    assert learn(docs, labels.limit(0)) is None and learn(docs.limit(0), labels) is None
    assert docs.select(toxicity(None, F.col("text")).alias("s")).distinct().first().s == 0


def test_only_picked_texts_are_shuffled(spark, monkeypatch, capsys):
    monkeypatch.setattr(module, "ORDINARY_ROWS", 7)
    monkeypatch.setattr(module, "TOXIC_ROWS", 3)
    docs = spark.range(200).selectExpr("id as doc_id", "concat('made up ', id) as text")
    labels = spark.range(200).selectExpr("id as doc_id", "cast(id % 4 = 0 as int) as toxic")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        picked = documents_to_learn_from(docs, labels)
        picked.explain("formatted")
        found = picked.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    nodes = [n for n in capsys.readouterr().out.split("\n\n") if ") Exchange" in n and "hashpartitioning(doc_id" in n]
    assert nodes and not any("text#" in n for n in nodes)
    by_hash = docs.join(labels, "doc_id").orderBy(F.xxhash64("doc_id")).collect()
    for toxic, n in ((0, 7), (1, 3)):
        first = [r.text for r in by_hash if r.toxic == toxic][:n]
        assert [r.text for r in sorted(found, key=lambda r: r["rank"]) if r.toxic == toxic] == first


def test_blocks_keep_every_word_whole():
    text = "words and more " * (BLOCK_CHARS // 10)
    assert [w for block in windows(text) for w in block] == text.split()
    assert sum(len(w) for block in windows("x" * (BLOCK_CHARS + 9)) for w in block) == BLOCK_CHARS + 9
