"""Which tokens of two tokenizers cover the same text, and how firmly they belong together.

Each token is a row of a sparse matrix whose columns are the bytes it covers.
The product of one tokenizer's matrix with the other's transpose lists the
tokens that overlap, with the bytes they share.  Where tokens of both end at
the same byte, a group ends; products of the token-by-group matrices list the
tokens that share a group.  Matrices are kept in compressed rows and multiplied
row by row (Gustavson's method).

Both tokenizers start a new token at a single space after a word, so the matrix
of a text falls into blocks, one per word.  Equal blocks are multiplied once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read_table
from strata.llm.tokenizing import WHITE_SPACE, TextEncoder, tokenizer_definition
from strata.session import stored

# A space after a word, unless the text ends there.
WORD_START = re.compile(rf"(?<=[^{WHITE_SPACE}]) (?!\Z)")
SPACE_MARK = "▁"
BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")
# Long texts are read, and long matrices multiplied, in blocks of about so many characters or bytes.
BLOCK = 1 << 19
REMEMBERED_WORDS = 250_000
# Documents are dealt into blocks with about so many linked pairs of token ids.
BLOCK_PAIRS = 400_000
FIGURES = ["n_a", "n_b", "n_groups", "n_links", "n_overlaps"]


@dataclass(frozen=True)
class Rows:
    """A sparse matrix in compressed rows: row i has columns[starts[i]:starts[i + 1]]."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, row: np.ndarray, column: np.ndarray, value: np.ndarray, n_rows: int) -> Rows:
        """From entries in any order; entries at one place are added up."""
        width = int(column.max(initial=0)) + 1
        place, which = np.unique(row * width + column, return_inverse=True)
        total = np.bincount(which, weights=value, minlength=len(place)).astype(np.int64)
        starts = np.searchsorted(place // width, np.arange(n_rows + 1))
        return cls(starts, place % width, total)

    def row_numbers(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self, n_columns: int) -> Rows:
        return Rows.of(self.columns, self.row_numbers(), self.values, n_columns)

    def times(self, other: Rows) -> Rows:
        """Row i of the product adds up the rows of ``other`` that row i names, times its values."""
        lengths = np.diff(other.starts)[self.columns]
        first = np.repeat(other.starts[self.columns] - np.cumsum(lengths) + lengths, lengths)
        at = first + np.arange(len(first))
        return Rows.of(
            np.repeat(self.row_numbers(), lengths), other.columns[at],
            np.repeat(self.values, lengths) * other.values[at], len(self.starts) - 1)


def _covered(ends: np.ndarray, start: int) -> Rows:
    """Tokens by bytes, for tokens that follow each other from ``start`` on."""
    starts = np.concatenate(([0], ends - start))
    return Rows(starts, np.arange(starts[-1]), np.ones(starts[-1], np.int64))


def _in_groups(ends: np.ndarray, group_ends: np.ndarray) -> Rows:
    """Tokens by groups: each token lies in one."""
    return Rows(np.arange(len(ends) + 1), np.searchsorted(group_ends, ends), np.ones(len(ends), np.int64))


def linked_tokens(ends_a: np.ndarray, ends_b: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, Rows, Rows]]:
    """Links between two ways to cut the same bytes into tokens, given by the ends of the tokens.

    Yields, for one stretch of bytes after the other, the first token of each
    side, the ends of the groups, the overlap links (with shared bytes) and the
    shared-group links; rows and columns count tokens from the first ones.
    """
    common = np.intersect1d(ends_a, ends_b)
    start = 0
    while len(common):
        n = max(1, int(np.searchsorted(common, start + BLOCK)))
        end = common[n - 1]
        a0, b0 = np.searchsorted(ends_a, start, "right"), np.searchsorted(ends_b, start, "right")
        a = ends_a[a0 : np.searchsorted(ends_a, end, "right")]
        b = ends_b[b0 : np.searchsorted(ends_b, end, "right")]
        overlaps = _covered(a, start).times(_covered(b, start).transposed(int(end - start)))
        shared = _in_groups(a, common[:n]).times(_in_groups(b, common[:n]).transposed(n))
        yield int(a0), int(b0), common[:n], overlaps, shared
        common, start = common[n:], end


class Aligner:
    """Aligns the tokens of whole texts, and remembers the words it has met."""

    def __init__(self, definition: str, pieces: bytes):
        import sentencepiece

        self.encoder = TextEncoder(definition)
        if self.encoder.by_ranks is None:
            raise ValueError("the first tokenizer must be a byte-level BPE")
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        if any(SPACE_MARK in n.lstrip(SPACE_MARK) for n in names):
            raise ValueError("the second tokenizer has pieces that run on into the next word")
        self.piece_bytes = [
            bytes([int(m[1], 16)]) if (m := BYTE_PIECE.fullmatch(n)) else n.replace(SPACE_MARK, " ").encode("utf-8")
            for n in names]
        self.piece_lengths = np.array([len(p) for p in self.piece_bytes])
        self._forget()

    def _forget(self) -> None:
        """Start with no words; each has a number, figures, groups, and its linked pairs in compressed rows."""
        self.number: dict[str, int] = {}
        self.figures = np.zeros((0, len(FIGURES)), np.int64)
        self.groups: list[str | None] = []
        self.pair_starts, self.pairs = np.zeros(1, np.int64), np.zeros(0, np.int64)

    def learn(self, words: set[str]) -> None:
        """Align words not met before, all in one matrix."""
        new = [w for w in words if w not in self.number]
        if not new:
            return
        tokens_a, tokens_b = [], self.pieces.encode(new, num_threads=1)
        for n, word in enumerate(new):
            text = f" {word}"
            tokens_a.append(self.encoder.by_ranks.encode_ordinary(text))
            data = text.encode("utf-8", "replace")
            if b"".join([self.piece_bytes[i] for i in tokens_b[n]]) != data or self.encoder.by_ranks.decode_bytes(tokens_a[n]) != data:
                # Bytes get lost: no tokens.
                tokens_a[n] = tokens_b[n] = []
        ids_a, ids_b = (np.array([i for ids in tokens for i in ids], dtype=np.int64) for tokens in (tokens_a, tokens_b))
        ends_a, ends_b = np.cumsum(self.encoder.token_bytes[ids_a]), np.cumsum(self.piece_lengths[ids_b])
        # Where the tokens of each word end, and so which word a token belongs to.
        last_a, last_b = (np.cumsum([len(ids) for ids in tokens]) for tokens in (tokens_a, tokens_b))
        found = np.zeros((len(new), len(FIGURES)), np.int64)
        found[:, 0], found[:, 1] = np.diff(last_a, prepend=0), np.diff(last_b, prepend=0)
        pairs, group_ends = [], []
        for a0, b0, ends, overlaps, shared in linked_tokens(ends_a, ends_b):
            rows = a0 + shared.row_numbers()
            pairs.append(ids_a[rows] << 32 | ids_b[b0 + shared.columns])
            group_ends.append(ends)
            for column, tokens in ((3, rows), (4, a0 + overlaps.row_numbers())):
                found[:, column] += np.bincount(np.searchsorted(last_a, tokens, "right"), minlength=len(new))
        ends = np.concatenate([*group_ends, np.zeros(0, np.int64)])
        cut_a, cut_b = np.searchsorted(ends_a, ends, "right"), np.searchsorted(ends_b, ends, "right")
        found[:, 2] = np.diff(np.searchsorted(cut_a, last_a, "right"), prepend=0)
        text_a, text_b = list(map(str, ids_a.tolist())), list(map(str, ids_b.tolist()))
        written, a, b = [], 0, 0
        for to_a, to_b in zip(cut_a.tolist(), cut_b.tolist()):
            written.append(f"{','.join(text_a[a:to_a])}|{','.join(text_b[b:to_b])}")
            a, b = to_a, to_b
        at = 0
        for n, count in enumerate(found[:, 2].tolist()):
            self.groups.append(";".join(written[at : at + count]) if count else None)
            self.number[new[n]] = len(self.number)
            at += count
        self.figures = np.concatenate((self.figures, found))
        self.pair_starts = np.concatenate((self.pair_starts, self.pair_starts[-1] + np.cumsum(found[:, 3])))
        self.pairs = np.concatenate((self.pairs, *pairs))

    def learn_from(self, texts: list[str | None]) -> None:
        """Learn the words of many short texts together; long texts are left to ``align``."""
        if len(self.number) > REMEMBERED_WORDS:
            self._forget()
        self.learn({w for t in texts if t and len(t) <= BLOCK for w in WORD_START.split(t)})

    def align(self, text: str | None) -> tuple[np.ndarray, str, np.ndarray, np.ndarray]:
        """Figures (tokens of either side, groups, links, overlaps), groups, linked id pairs and their times."""
        nothing = np.zeros(len(FIGURES), np.int64), "", np.zeros(0, np.int64), np.zeros(0, np.int64)
        figures, groups, pairs, times, start = nothing[0].copy(), [], [], [], 0
        text = text or ""
        while start < len(text):
            cut = WORD_START.search(text, start + BLOCK)
            words = WORD_START.split(text[start : cut.start() if cut else len(text)])
            start = cut.end() if cut else len(text)
            if any(w not in self.number for w in words):
                self.learn(set(words))
            numbers = [self.number[w] for w in words]
            written = [self.groups[i] for i in numbers]
            if None in written:
                return nothing
            groups.append(";".join(written))
            met, n = np.unique(numbers, return_counts=True)
            figures += n @ self.figures[met]
            first, many = self.pair_starts[met], self.figures[met, 3]
            at = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
            block, which = np.unique(self.pairs[at], return_inverse=True)
            pairs.append(block)
            times.append(np.bincount(which, np.repeat(n, many)))
        if len(pairs) < 2:
            return (figures, groups[0], pairs[0], times[0].astype(np.int64)) if pairs else nothing
        distinct, which = np.unique(np.concatenate(pairs), return_inverse=True)
        return figures, ";".join(groups), distinct, np.bincount(which, np.concatenate(times)).astype(np.int64)


def align_tokens(docs: DataFrame, definition: str, pieces: bytes, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of both tokenizers, their groups and links, for a space and every whole text.

    ``definition`` is the JSON text of a byte-level BPE tokenizer, ``pieces``
    the model of a sentencepiece one.  Returns a row per row of ``docs``: the
    id, the numbers of tokens, groups, shared-group links and overlap links,
    ``groups`` (``a1,a2|b1;a3|b2,b3``), the linked id pairs (the first id times
    2**32, plus the second) and how often each occurs.  Texts that are null,
    empty or not fully restored by their tokens have none.  ``block`` numbers
    stretches of rows with a bounded number of pairs.
    """
    ids = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner, held, block = Aligner(definition, pieces), 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            # Texts are learned from and given back in parts of about one block, so that memory stays small.
            part = batch["_text"].str.len().fillna(0).cumsum() // BLOCK
            for _, texts in batch.groupby(part):
                rows = []
                aligner.learn_from(texts["_text"].tolist())
                for doc, text in zip(texts["_id"], texts["_text"]):
                    figures, groups, pairs, times = aligner.align(text)
                    if held + len(pairs) > BLOCK_PAIRS:
                        held, block = 0, block + 1
                    held += len(pairs)
                    rows.append((doc, *figures.tolist(), groups, pairs, times, block))
                yield pd.DataFrame(rows, columns=["_id", *FIGURES, "groups", "pairs", "times", "block"])

    id_type = ids.schema["_id"].dataType.simpleString()
    schema = ", ".join([f"_id {id_type}", *(f"{f} long" for f in FIGURES),
                        "groups string, pairs array<long>, times array<long>, block long"])
    return ids.mapInPandas(align, schema).withColumnRenamed("_id", id_col)


def with_pair_counts(aligned: DataFrame) -> DataFrame:
    """Add how common a row's links are: ``count_sum`` and ``n_best``.

    A pair's count is the number of rows that hold it linked.  ``count_sum``
    adds it up over all links of a row; ``n_best`` is the number of links whose
    count is the highest of their first id.  ``aligned`` must be a stored table:
    it is read twice.  Counts travel once per block of rows, not once per row,
    so common pairs make no hot key.
    """
    in_blocks = stored(
        aligned.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count("*").alias("n")),
        "token-pairs")
    counts = stored(in_blocks.groupBy("pair").agg(F.sum("n").alias("count")), "token-pair-counts")
    first_id = F.shiftright("pair", 32)
    highest = counts.groupBy(first_id.alias("first")).agg(F.max("count").alias("highest"))
    judged = counts.join(highest, first_id == F.col("first")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    needed = in_blocks.select("block", "pair").join(judged, "pair")
    kept = [c for c in aligned.columns if c not in ("pairs", "times", "block")]

    def add_up(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("pair")
        pair, count, best = (known[c].to_numpy() for c in ("pair", "count", "best"))
        at = [np.searchsorted(pair, np.asarray(p, np.int64)) for p in rows["pairs"]]
        return rows[kept].assign(
            n_best=[int(np.dot(t, best[i])) if len(i) else 0 for i, t in zip(at, rows["times"])],
            count_sum=[int(np.dot(t, count[i])) if len(i) else 0 for i, t in zip(at, rows["times"])])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.select(kept).schema)
    return aligned.groupBy("block").cogroup(needed.groupBy("block")).applyInPandas(
        add_up, f"{schema}, n_best long, count_sum long")


def document_token_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aligned tokens of every document, byte-level BPE against sentencepiece."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    aligned = align_tokens(read_table(spark, source_dir, "documents"), tokenizer_definition("byte_bpe_50k.json"), pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return with_pair_counts(stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "token-alignment"))
