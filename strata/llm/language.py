"""Languages of documents and of the stretches of mixed ones.

A character n-gram model is fitted on a bounded sample of labelled documents.
The script of a word (Latin, Cyrillic, ...) narrows the languages it can be
in; the model scores the word in each of them; and the Viterbi algorithm finds
the labelling of all words with the best total score, where every switch of
language costs a penalty.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tables import read_table

UNKNOWN = "und"
# Labelled documents per language that the model is fitted on.
SAMPLE_DOCS = 1024
# They are picked in so many cells, so that no task ranks all documents of a language.
SAMPLE_CELLS = 64
# n-grams of one to three characters are counted in so many buckets each.
GRAMS = 3
BUCKETS = 1 << 15
# What a switch of language costs, in natural logarithms of probability.
SWITCH_PENALTY = 25.0
# A script counts for a language that uses it in at least this share of words.
SCRIPT_SHARE = 0.01
# Words are scored in blocks of about so many characters.
BLOCK = 1 << 16

# First code points of ranges of scripts; 0 stands for letters of no listed script.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0780, "other"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "other"),
    (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "other"), (0x0E00, "Thai"), (0x0E80, "other"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1380, "other"), (0x1E00, "Latin"),
    (0x1F00, "Greek"), (0x2000, "other"), (0x3040, "Kana"), (0x3100, "other"), (0x3400, "Han"), (0xA000, "other"),
    (0xAC00, "Hangul"), (0xD7B0, "other"), (0xF900, "Han"), (0xFB00, "other"), (0x20000, "Han"), (0x323B0, "other"),
]
SCRIPT_STARTS = np.array([start for start, _ in SCRIPTS])
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
SCRIPT_NUMBERS = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])


@functools.cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case characters, zero outside words, and the start and end of each word."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    letter = _letters()[chars]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], letter, [False]))))
    return np.where(letter, chars, 0), edges[::2], edges[1::2]


def _grams(chars: np.ndarray) -> list[np.ndarray]:
    """By length, the bucket of the n-gram that ends at each character."""
    buckets, gram, padded = [], chars, np.concatenate((np.zeros(GRAMS, np.int64), chars))
    for n in range(GRAMS):
        if n:
            gram = gram * 0x10FFFF + padded[GRAMS - n : len(padded) - n]
        mixed = (gram * 0x5851F42D4C957F2D) >> 33
        buckets.append((mixed & (BUCKETS - 1)) + n * BUCKETS)
    return buckets


def _scripts(chars: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return SCRIPT_NUMBERS[np.searchsorted(SCRIPT_STARTS, chars[starts], side="right") - 1]


class Model:
    """Log probabilities of n-grams by language, and the scripts of each language."""

    def __init__(self, languages: list[str], grams: np.ndarray, scripts: np.ndarray, penalty: float = SWITCH_PENALTY):
        self.languages, self.penalty = languages, penalty
        smoothed = grams.reshape(len(languages), GRAMS, BUCKETS) + 0.1
        logs = np.log(smoothed / smoothed.sum(axis=2, keepdims=True)).reshape(len(languages), GRAMS * BUCKETS)
        self.logs = np.ascontiguousarray((logs - logs.sum(axis=0) / max(1, len(languages))).T, dtype=np.float32)
        allowed = scripts >= SCRIPT_SHARE * scripts.sum(axis=1, keepdims=True)
        # Words in a script that no language uses tell nothing.
        self.barred = np.where(allowed | ~allowed.any(axis=0), 0.0, -self.penalty).T

    def score_words(self, chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A row per word, a column per language."""
        scores = np.empty((len(starts), len(self.languages)))
        at = 0
        while at < len(starts):
            to = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK)))
            low, high = int(starts[at]), min(len(chars), int(ends[to - 1]) + 1)
            # The character after a word tells its ending.
            buckets = _grams(np.concatenate(([0], chars[low:high], [0])))
            total = sum(self.logs[b] for b in buckets)
            scores[at:to] = np.add.reduceat(total, starts[at:to] - low + 1, axis=0)
            at = to
        return scores + self.barred[_scripts(chars, starts)]

    def best_path(self, scores: np.ndarray) -> np.ndarray:
        """The language of each word on the path with the best score."""
        main = int(scores.sum(axis=0).argmax())
        # No stretch gains half a switch by leaving the main language: then no path with switches is better.
        gain = np.cumsum(np.vstack((np.zeros(scores.shape[1]), scores - scores[:, [main]])), axis=0)
        if (gain - np.minimum.accumulate(gain, axis=0)).max() <= self.penalty / 2:
            return np.full(len(scores), main)
        before, value = [], [0.0] * scores.shape[1]
        for row in scores.tolist():
            before.append(value)
            switched = max(value) - self.penalty
            value = [(v if v >= switched else switched) + r for v, r in zip(value, row)]
        path = np.empty(len(scores), np.int64)
        at = value.index(max(value))
        for t in range(len(scores) - 1, -1, -1):
            path[t] = at
            top = max(before[t])
            if before[t][at] < top - self.penalty:
                at = before[t].index(top)
        return path

    def label(self, text: str | None) -> tuple[str, float, list[dict]]:
        """(language of most letters, their share of all letters, stretches of words)."""
        chars, starts, ends = _words(text or "")
        if not len(starts) or not self.languages:
            return UNKNOWN, 0.0, []
        path = self.best_path(self.score_words(chars, starts, ends))
        letters = np.bincount(path, weights=ends - starts, minlength=len(self.languages))
        turns = np.concatenate(([0], np.flatnonzero(np.diff(path)) + 1, [len(path)])).tolist()
        spans = [{"lang": self.languages[path[a]], "first": a, "last": b - 1} for a, b in zip(turns, turns[1:])]
        best = int(letters.argmax())
        return self.languages[best], float(letters[best] / letters.sum()), spans


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of n-grams and scripts by language: a few rows per task."""
    grams: dict[str, np.ndarray] = {}
    scripts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            chars, starts, ends = _words(text)
            if not len(starts):
                continue
            used = np.concatenate((chars > 0, [False])) | np.concatenate(([False], chars > 0))
            padded = np.concatenate((chars, [0]))
            found = np.concatenate([b[used] for b in _grams(padded)])
            grams[lang] = grams.get(lang, 0) + np.bincount(found, minlength=GRAMS * BUCKETS)
            scripts[lang] = scripts.get(lang, 0) + np.bincount(_scripts(chars, starts), minlength=len(SCRIPT_NAMES))
    if grams:
        yield pd.DataFrame({
            "lang": list(grams), "grams": [g.astype(np.int64).tobytes() for g in grams.values()],
            "scripts": [scripts[k].astype(np.int64).tobytes() for k in grams]})


def fit(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Model:
    """A model from (doc_id, text, lang): at most ``sample_docs`` documents per language, picked by hash.

    Rows without a text or a language teach nothing.
    """
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_CELLS))
    picked = Window.partitionBy("lang", cell).orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = (
        labelled.where("lang is not null and text is not null").select("doc_id", "lang")
        .withColumn("_n", F.row_number().over(picked)).where(F.col("_n") <= max(1, sample_docs // SAMPLE_CELLS))
        .select("doc_id"))
    # At most sample_docs ids per language are broadcast.
    sample = labelled.where("lang is not null and text is not null").join(F.broadcast(ids), "doc_id", "left_semi")
    grams: dict[str, np.ndarray] = {}
    scripts: dict[str, np.ndarray] = {}
    for row in sample.select("lang", "text").repartition(8).mapInPandas(_count, "lang string, grams binary, scripts binary").collect():
        grams[row["lang"]] = grams.get(row["lang"], 0) + np.frombuffer(row["grams"], np.int64)
        scripts[row["lang"]] = scripts.get(row["lang"], 0) + np.frombuffer(row["scripts"], np.int64)
    languages = sorted(grams)
    return Model(
        languages, np.array([grams[k] for k in languages]).reshape(len(languages), GRAMS * BUCKETS),
        np.array([scripts[k] for k in languages]).reshape(len(languages), len(SCRIPT_NAMES)))


def labelled_by(model: Model, text: Column) -> Column:
    """(lang, score, spans) of each text; ``und`` with score 0 for texts without a letter."""
    sent = SparkSession.active().sparkContext.broadcast(model)

    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([sent.value.label(t) for t in texts], columns=["lang", "score", "spans"])

    schema = "lang string, score double, spans array<struct<lang: string, first: int, last: int>>"
    return F.pandas_udf(label, schema).asNondeterministic()(text)


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by a checksum of the id; no model learns from them."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(True))


def in_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` without those that are in no language: null or without a letter.

    Where no document teaches a language, all texts with a letter stay.
    """
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(F.struct("*").alias("row"), labelled_by(model, F.col("text")).alias("found"))
    return found.where(F.col("found.lang") != UNKNOWN).select("row.*")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen the held-out quarter."""
    docs = read_table(spark, source_dir, "documents")
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), labelled_by(model, F.col("text")).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")
