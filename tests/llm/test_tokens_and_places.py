"""Token counts, packing and sharding: exact against plain Python."""

import os
import random
import zlib

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from strata.llm import packing
from strata.llm.packing import pack, plan_sequences
from strata.llm.sharding import shard_rows
from strata.llm.token_counts import count_tokens
from strata.llm.tokenizing import TextEncoder, tokenizer_definition

# Made-up texts: white space of all kinds, a special token's string, letters outside ASCII, no words at all.
ODD_TEXTS = [None, "", " ", "\n\n a  b\t c", "one two one two", "<|endoftext|> end", "naïve 漢字 \x1c x\xa0y", "one two one two"]
DOCS = "doc_id long, text string, length int, tokenizer string"


@pytest.fixture(scope="module")
def definition():
    return tokenizer_definition("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def plain(definition):
    tokenizer = tokenizers.Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def docs(spark):
    # Columns named like those the operators make.
    rows = [(i, t, 1, "x") for i, t in enumerate([*ODD_TEXTS, "word " * 3000])]
    return spark.createDataFrame(rows, DOCS)


def test_remembered_pieces_give_the_tokenizers_ids(definition, plain):
    encoder, pick = TextEncoder(definition), random.Random(5)
    parts = ["a", "Foo", " ", "  ", "\n", "\t", "\x1c", "\xa0", "'s", "é", "漢字", "12", "!?", "<|endoftext|>", "🙂", "\r\n"]
    for _ in range(5000):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 9)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain(text), repr(text)


def test_other_vocabularies_go_through_their_own_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    ids = tokenizers.Tokenizer.from_str(definition).encode("Two  words", add_special_tokens=False).ids
    assert np.frombuffer(TextEncoder(definition).encode("Two  words"), "<u4").tolist() == ids


def test_counts_are_exact_and_encoded_once(spark, docs, definition, plain, tmp_path):
    cache = str(tmp_path / "counts")
    first = {tuple(r) for r in count_tokens(docs, definition, cache).collect()}
    assert first == {(r.doc_id, len((r.text or "").encode()), len(plain(r.text))) for r in docs.collect()}
    stored = spark.read.parquet(cache).count()
    assert stored == len({r.text or "" for r in docs.collect()})
    assert {tuple(r) for r in count_tokens(docs, definition, cache).collect()} == first
    assert spark.read.parquet(cache).count() == stored
    assert count_tokens(docs.limit(0), definition).count() == 0


@pytest.mark.parametrize("cell_pieces", [packing.CELL_PIECES, 1])
def test_every_token_is_packed_once(docs, definition, plain, monkeypatch, cell_pieces):
    monkeypatch.setattr(packing, "CELL_PIECES", cell_pieces)
    monkeypatch.setattr(packing, "GROUP_CELLS", min(cell_pieces, packing.GROUP_CELLS))
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = pack(docs, definition, 64).collect()
    ids = {k: np.array([*plain(t), 0], "<u4") for k, t in texts.items()}
    sequences = {}
    for r in rows:
        piece = ids[r.doc_id][r.start : r.start + r.length]
        assert len(piece) == r.length and zlib.crc32(piece.tobytes()) == r.ids_crc32
        assert r.doc_tokens == len(ids[r.doc_id])
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    assert sorted(sequences) == list(range(len(sequences)))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert pack(docs.limit(0), definition).count() == 0


def test_plan_uses_up_the_histogram_with_little_padding():
    lengths = np.random.default_rng(1).gamma(2, 200, 20_000).astype(int) % 1024
    histogram = np.bincount(np.maximum(1, lengths), minlength=1025)
    used = np.zeros(1025, int)
    plan = plan_sequences(histogram)
    for content, repeats in plan:
        assert sum(content) <= 1024
        np.add.at(used, content, repeats)
    assert (used == histogram).all()
    assert sum(r for _, r in plan) * 1024 * 0.999 < (histogram * np.arange(1025)).sum()


def test_shards_are_even_and_few_rows_move(spark):
    rows = spark.range(5000).select("id", F.lit("old").alias("shard"))
    before = {r.id: (r.shard, r.slot) for r in shard_rows(rows, ["id"], 7).collect()}
    assert len(before) == len(set(before.values())) == 5000
    counts = np.bincount([s for s, _ in before.values()], minlength=7)
    assert counts.max() - counts.min() <= 1
    assert all(slot < counts[shard] for shard, slot in before.values())
    after = {r.id: r.shard for r in shard_rows(rows, ["id"], 8).collect()}
    # An eighth must move; dealing anew would move seven eighths.
    assert sum(after[i] != shard for i, (shard, _) in before.items()) < 5000 * 0.4


def test_sharding_of_repeated_null_and_no_keys(spark):
    rows = spark.createDataFrame([(None,), (None,), (3,), (3,), (4,)], "id long")
    placed = [(r.shard, r.slot) for r in shard_rows(rows, ["id"], 2).collect()]
    assert sorted(placed) == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1)]
    assert shard_rows(rows.limit(0), ["id"], 2).count() == 0
