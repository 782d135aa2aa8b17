"""Removing long passages that an earlier document already has.

Windows of 50 words are the edges of a de Bruijn graph over the whole corpus.
Listing them all would take more room than the texts, so nonbranching paths
are compacted before anything is shuffled: consecutive windows that share
their smallest 12-word k-mer form a path, named by that k-mer and a hash of its
windows.  Then Spark joins settle every path:

* paths whose k-mer only one document has are dropped;
* equal paths of several documents are one path, owned by the smallest id;
  all others are repeats;
* where different paths share a k-mer, the graph branches.  The text of each
  such path is read again at its source coordinates, and its windows are
  compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read_table
from strata.session import stored

WINDOW = 50
KMER = 12
# A path has no more windows than k-mers in a window, so one bit each fits a long.
PATH = WINDOW - KMER + 1
REMEMBERED_WORDS = 500_000

MIX = np.uint64(0x9E3779B97F4A7C15)
WEIGHTS = np.random.default_rng(50).integers(1, 2**63, PATH, dtype=np.uint64) | np.uint64(1)
PATHS = "array<struct<kmer: bigint, path: bigint, start: int, windows: int>>"


class _WordHashes(dict):
    """64-bit hashes of words, remembered within a task."""

    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh64_intdigest

        if len(self) > REMEMBERED_WORDS:
            self.clear()
        self[word] = value = xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").split()


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = (a * MIX) ^ (a >> np.uint64(32))
    x = (x + b) * MIX
    return x ^ (x >> np.uint64(29))


def _doubling(values: np.ndarray, length: int, join) -> np.ndarray:
    """Of every ``length`` neighbours, what ``join`` makes of them, from blocks of doubling size."""
    block, size, out, done = values, 1, None, 0
    while True:
        if length & size:
            out = block if out is None else join(out[: len(block) - done], block[done:])
            done += size
        if done == length:
            return out
        block, size = join(block[:-size], block[size:]), 2 * size


def window_hashes(hashes: np.ndarray) -> np.ndarray:
    return _doubling(hashes, WINDOW, _mixed)


def _paths(hashes: np.ndarray) -> tuple[np.ndarray, ...]:
    """(k-mer, path hash, first window, number of windows) of a document's compacted paths."""
    windows = window_hashes(hashes)
    smallest = _doubling(_doubling(hashes, KMER, _mixed), PATH, np.minimum)
    turns = np.concatenate(([0], np.flatnonzero(smallest[1:] != smallest[:-1]) + 1))
    at = np.arange(len(windows))
    # Repeated phrases can keep one k-mer for long: such a path is cut.
    at -= np.repeat(turns, np.diff(np.append(turns, len(windows))))
    at %= PATH
    starts = np.flatnonzero(at == 0)
    paths = np.add.reduceat(windows * WEIGHTS[at], starts)
    return smallest[starts].view(np.int64), paths.view(np.int64), starts, np.diff(np.append(starts, len(windows)))


def _list_paths():
    def listed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = _WordHashes()
        for texts in batches:
            found = []
            for text in texts:
                words = _words(text)
                columns = [c.tolist() for c in _paths(known.of(words))] if len(words) >= WINDOW else [[]] * 4
                found.append([dict(zip(("kmer", "path", "start", "windows"), row)) for row in zip(*columns)])
            yield pd.Series(found)

    return F.pandas_udf(listed, PATHS)


def _list_windows():
    """Window hashes of the paths that branch, read at their coordinates."""

    def listed(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        known = _WordHashes()
        for texts, paths in batches:
            found = []
            for text, own in zip(texts, paths):
                hashes = window_hashes(known.of(_words(text))).view(np.int64)
                found.append([
                    {"kmer": p["kmer"], "path": p["path"], "windows": hashes[p["start"] : p["start"] + p["windows"]]}
                    for p in own
                ])
            yield pd.Series(found)

    return F.pandas_udf(listed, "array<struct<kmer: bigint, path: bigint, windows: array<bigint>>>")


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, repeats): where each document has windows that also start in one with a smaller id.

    ``repeats`` lists (start, mask): bit k of the mask is set if the window at
    word start + k is a repeat.  Documents without any have no row.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).where("doc is not null")
    paths = stored(texts.select("doc", F.inline(_list_paths()("text"))), "substrings")
    # Stored, so that the join deals both sides out itself and can split a k-mer that very many documents have.
    shared = stored(
        paths.groupBy("kmer").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high").select("kmer"),
        "substrings")
    paths = stored(paths.join(shared, "kmer", "left_semi"), "substrings")

    owned = stored(
        paths.groupBy("kmer", "path").agg(F.min(F.struct("doc", "start", "windows")).alias("own"), F.max("doc").alias("last")),
        "substrings")
    branching = owned.groupBy("kmer").agg(F.min("own.doc").alias("low"), F.max("own.doc").alias("high")).where("low < high")
    sources = (
        owned.join(branching.select("kmer"), "kmer", "left_semi")
        .groupBy(F.col("own.doc").alias("doc"))
        .agg(F.collect_list(F.struct("kmer", "path", "own.start", "own.windows")).alias("paths"))
    )
    windows = stored(
        texts.join(sources, "doc")
        .select("doc", F.inline(_list_windows()("text", "paths")))
        .select("doc", "kmer", "path", F.posexplode("windows").alias("at", "window")),
        "substrings")
    first = windows.groupBy("kmer", "window").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("at"))
    masks = (
        windows.join(first, ["kmer", "window"]).where("doc > low").groupBy("kmer", "path").agg(F.bit_or(bit).alias("mask")))

    # A path is a repeat everywhere but in its owner; there, only the windows that an even smaller id has.
    whole = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("windows")) - 1
    # Stored, so that the join below can split a path that very many documents have.
    settled = stored(owned.join(masks, ["kmer", "path"], "left").where("mask is not null or last > own.doc"), "substrings")
    return (
        paths.join(settled, ["kmer", "path"])
        .select("doc", "start", F.when(F.col("own.doc") < F.col("doc"), whole).otherwise(F.col("mask")).alias("mask"))
        .where("mask is not null")
        .groupBy(F.col("doc").alias(id_col))
        .agg(F.collect_list(F.struct("start", "mask")).alias("repeats"))
    )


def _kept_words(words: list[bytes], repeats) -> list[bytes]:
    """Words outside all repeated windows."""
    edges = np.zeros(len(words) + 1, np.int64)
    for repeat in repeats:
        mask = int(repeat["mask"])
        for at in range(repeat["start"], repeat["start"] + mask.bit_length()):
            edges[at] += mask & 1
            edges[at + WINDOW] -= mask & 1
            mask >>= 1
    keep = np.cumsum(edges[:-1]) == 0
    return [w for w, k in zip(words, keep.tolist()) if k]


def _cut():
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, repeats in batches:
            rows = []
            for text, own in zip(texts, repeats):
                words = _words(text)
                kept = words if own is None else _kept_words(words, own)
                line = b" ".join(kept)
                rows.append((
                    len(words), len(words) - len(kept), hashlib.sha256(line).hexdigest(),
                    text if own is None else line.decode()))
            yield pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256", "text"])

    return F.pandas_udf(
        cut, "n_words long, n_removed long, kept_sha256 string, text string").asNondeterministic()


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs``, with a column ``cut``: (n_words, n_removed, kept_sha256, text).

    Removes each word in a window of 50 words that also starts in a document
    with a smaller id.  ``cut.text`` is the text as it was if nothing is
    removed, else the kept words joined by one space.  Null texts have no
    words and stay null.  Rows without an id are left as they are; rows that
    repeat an id must be equal, and keep what the first of them keeps.
    """
    found = repeated_windows(docs, id_col, text_col).withColumnsRenamed({id_col: "_doc", "repeats": "_repeats"})
    return docs.join(found, docs[id_col] == found["_doc"], "left").select(
        *[docs[c] for c in docs.columns], _cut()(docs[text_col], "_repeats").alias("cut"))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document, how many of them repeat an earlier document, and a digest of the rest."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "cut.n_words", "cut.n_removed", "cut.kept_sha256")
