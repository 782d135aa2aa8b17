"""Token alignment against plain loops over bytes, on made-up texts."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from strata.llm import alignment
from strata.llm.alignment import Aligner, align_tokens, linked_tokens, with_pair_counts
from strata.llm.tokenizing import tokenizer_definition
from strata.session import stored

TEXTS = [
    None, "", " ", "  two  spaces ", "one two one two", "<|endoftext|> <s> end", "naïve 漢字 🙂🙂 unbelievableness\n\n x\t y",
    "a ▁mark", "a b", "Internationalisation, supercalifragilistic; zß äöü ñandú", "one two one two", "end \n", "\x00 \x1c z",
]


@pytest.fixture(scope="module")
def models():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return tokenizer_definition("byte_bpe_50k.json"), file.read()


@pytest.fixture(scope="module")
def plain(models):
    """Groups of a text as lists of both sides' ids, by comparing the bytes read so far."""
    first = tokenizers.Tokenizer.from_str(models[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=models[1])
    letters = {v: k for k, v in __import__("strata.llm.tokenizing", fromlist=["x"])._byte_of_char().items()}
    byte = {c: b for b, c in letters.items()}

    def groups(text):
        if not text:
            return []
        whole = f" {text}".encode()
        a = [(i, bytes(byte[c] for c in first.id_to_token(i))) for i in first.encode(f" {text}", add_special_tokens=False).ids]
        names = [(i, second.id_to_piece(i)) for i in second.encode(text)]
        b = [(i, bytes([int(p[3:5], 16)]) if p.startswith("<0x") and len(p) == 6 else p.replace("▁", " ").encode()) for i, p in names]
        if b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            return []
        found, left, right, at_a, at_b = [], [], [], 0, 0
        while a or b:
            if at_a <= at_b and a:
                left.append(a[0][0])
                at_a += len(a.pop(0)[1])
            else:
                right.append(b[0][0])
                at_b += len(b.pop(0)[1])
            if at_a == at_b and left and right:
                found.append((left, right))
                left, right = [], []
        return found

    return groups


def test_products_equal_dense_matrices():
    rng = np.random.default_rng(3)
    for _ in range(50):
        length = int(rng.integers(1, 40))
        cut = lambda: np.append(np.flatnonzero(rng.random(length - 1) < 0.4) + 1, length)
        a, b = cut(), cut()
        cover = lambda ends: np.array([[s <= i < e for i in range(length)] for s, e in zip([0, *ends], ends)], int)
        (_, _, groups, overlaps, shared), = linked_tokens(a, b)
        dense = np.zeros((len(a), len(b)), int)
        dense[overlaps.row_numbers(), overlaps.columns] = overlaps.values
        assert (dense == cover(a) @ cover(b).T).all()
        assert groups.tolist() == sorted(set(a) & set(b))
        assert len(shared.columns) == sum(
            np.searchsorted(groups, x) == np.searchsorted(groups, y) for x in a for y in b)


@pytest.mark.parametrize("block", [3, 1 << 19])
def test_groups_and_links_of_whole_texts(models, plain, monkeypatch, block):
    monkeypatch.setattr(alignment, "BLOCK", block)
    aligner = Aligner(*models)
    for text in [*TEXTS, "long words " * 500]:
        groups = plain(text)
        figures, written, pairs, times = aligner.align(text)
        links = Counter(a << 32 | b for left, right in groups for a in left for b in right)
        assert written == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups), repr(text)
        assert dict(zip(pairs.tolist(), times.tolist())) == links
        assert figures[:4].tolist() == [
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), links.total()]


def test_counts_over_all_documents(spark, models, plain, monkeypatch):
    # Columns named like those the operator makes; a small block spreads the rows over several.
    monkeypatch.setattr(alignment, "BLOCK_PAIRS", 5)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, pairs int")
    found = {r.doc_id: r for r in with_pair_counts(stored(align_tokens(docs, *models), "test")).collect()}
    links = [[(a, b) for left, right in plain(t) for a in left for b in right] for t in TEXTS]
    counts = Counter(p for ps in links for p in set(ps))
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(n, highest.get(a, 0))
    assert len(found) == len(TEXTS)
    for i, ps in enumerate(links):
        assert found[i].count_sum == sum(counts[p] for p in ps)
        assert found[i].n_best == sum(counts[p] == highest[p[0]] for p in ps)
    assert with_pair_counts(stored(align_tokens(docs.limit(0), *models), "test")).count() == 0
    assert hashlib.sha256(found[4].groups.encode()).hexdigest() != hashlib.sha256(b"").hexdigest()
