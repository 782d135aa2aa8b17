"""Toxicity scores from compression: toxic text is what a toxic dictionary shortens.

Two zstandard dictionaries are trained, one on ordinary text and one on the
words that set toxic text apart.  Each window of a text (a word, or a stretch
of a very long one) is compressed with ordinary material alone and with the
toxic words beside it; the bytes saved by the second measure how toxic the
window is.  A document's savings become a score by a logistic curve, shifted so
that the best cutoff on labelled documents lies at ``CUTOFF``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tables import read_table

CUTOFF = 0.7
# The model is learned from so many labelled documents of each kind at most, and from none longer than this.
ORDINARY_ROWS = 3000
TOXIC_ROWS = 1500
LEARNED_BYTES = 32_768
WINDOW = re.compile(r"[^\W\d_]{1,32}")
# Texts are read in blocks of so many characters, so a long text takes no more memory than a short one.
BLOCK_CHARS = 1 << 20
# Toxic words hold a stretch of so many characters that is far commoner in toxic than in ordinary documents.
STRETCH = 5
TIMES_COMMONER = 20
LEAST_DOCUMENTS = 5
ORDINARY_DICTIONARY_BYTES = 110_000
TOXIC_DICTIONARY_BYTES = 4096
SAMPLE_WORDS = 16
LEVEL = 19
# Text that both dictionaries hold goes before each window: short input alone would be stored uncompressed.
LEAD_BYTES = 40
MOST_SAVED = 12
REMEMBERED_WINDOWS = 400_000


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionary contents, the text before each window, and the curve's weights."""

    ordinary: bytes
    toxic: bytes
    lead: bytes
    weights: tuple[float, ...] = ()


def windows(text: str | None) -> Iterator[list[str]]:
    """The lower-case words of a whole text, block by block."""
    text = text or ""
    start = 0
    while start < len(text):
        end = start + BLOCK_CHARS
        if end < len(text):
            # Blocks end at a space where there is one, so that no word is cut.
            end = text.rfind(" ", start, end) + 1 or end
            end = end if end > start else start + BLOCK_CHARS
        yield WINDOW.findall(text[start:end].lower())
        start = end


def _stretches(word: str) -> set[str]:
    word = f" {word}"
    return {word[i : i + STRETCH] for i in range(len(word) - STRETCH + 1)}


def _trained(size: int, samples: list[bytes]) -> bytes:
    """A dictionary trained on ``samples``, or the samples themselves where they are too few to train on."""
    import zstandard

    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def train_dictionaries(ordinary: list[str], toxic: list[str]) -> ToxicityModel:
    """Learn both dictionaries from whole texts of either kind."""
    texts = {False: ordinary, True: toxic}
    words = {kind: [[w for block in windows(t) for w in block] for t in texts[kind]] for kind in texts}
    seen = {kind: Counter(s for doc in words[kind] for s in set().union(*map(_stretches, set(doc)))) for kind in texts}
    odds = TIMES_COMMONER * max(1, len(toxic)) / max(1, len(ordinary))
    least = min(LEAST_DOCUMENTS, max(2, len(toxic) // 20))
    marks = {s for s, n in seen[True].items() if n >= least and n > odds * (seen[False][s] + 1)}
    telling = [f" {w}".encode() for doc in words[True] for w in doc if not marks.isdisjoint(_stretches(w))]
    plain = [
        " ".join(["", *doc[i : i + SAMPLE_WORDS]]).encode()
        for doc in words[False] for i in range(0, len(doc), SAMPLE_WORDS)
    ]
    base = _trained(ORDINARY_DICTIONARY_BYTES, plain)
    distinct = sorted(set(telling), key=Counter(telling).__getitem__)
    beside = b"".join(distinct)[-TOXIC_DICTIONARY_BYTES:]
    if len(telling) > 8 * SAMPLE_WORDS:
        joined = [b"".join(telling[i : i + 8]) for i in range(0, len(telling), 8)]
        beside = _trained(TOXIC_DICTIONARY_BYTES, joined)[-len(beside) - 1024 :]
    lead = b"".join(plain)[:LEAD_BYTES]
    filling = b"".join(plain)[: len(beside)]
    return ToxicityModel(base + filling + lead, base + beside + lead, lead)


class Scorer:
    """Scores texts with a trained model, and remembers the windows it has met."""

    def __init__(self, model: ToxicityModel):
        import zstandard

        self.model = model
        self.saved: dict[str, int] = {}

        def compressor(content: bytes):
            settings = zstandard.ZstdCompressionParameters.from_level(
                LEVEL, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_dict_id=0)
            return zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(content), compression_params=settings).compress

        self.plain, self.toxic = compressor(model.ordinary), compressor(model.toxic)

    def _bytes_saved(self, word: str) -> int:
        window = self.model.lead + f" {word} ".encode("utf-8", "replace")
        return min(MOST_SAVED, max(0, len(self.plain(window)) - len(self.toxic(window))))

    def features(self, text: str | None) -> list[float]:
        """How many windows save how much: a fixed number of figures for a text of any length."""
        counts = np.zeros(MOST_SAVED + 1, dtype=np.int64)
        for block in windows(text):
            new = {w: self._bytes_saved(w) for w in set(block).difference(self.saved)}
            if len(self.saved) > REMEMBERED_WINDOWS:
                self.saved = {w: self.saved[w] for w in set(block).difference(new)}
            self.saved.update(new)
            counts += np.bincount([self.saved[w] for w in block], minlength=MOST_SAVED + 1)
        n = max(1, counts.sum())
        above = counts[::-1].cumsum()[::-1]
        most = np.flatnonzero(counts).max(initial=0)
        return [1.0, most, *np.log1p(above[1:9]), *(100 * above[1:7] / n), counts @ np.arange(MOST_SAVED + 1) / n]

    def score(self, text: str | None) -> float:
        z = float(np.dot(self.features(text), self.model.weights))
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def _logistic(x: np.ndarray, y: np.ndarray, rounds: int = 30, ridge: float = 1.0) -> np.ndarray:
    """Weights of a ridge logistic regression, by Newton's method on scaled columns."""
    scale = np.maximum(x.std(axis=0), 1e-6)
    scale[0] = 1
    x, w = x / scale, np.zeros(x.shape[1])
    penalty = ridge * np.eye(len(w))
    penalty[0, 0] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty
        w = w + np.linalg.solve(curve, x.T @ (y - p) - penalty @ w)
    return w / scale


def _cutoff(z: np.ndarray, y: np.ndarray) -> float:
    """The value from which on documents count as toxic, at the best balance of precision and recall."""
    order = np.argsort(-z, kind="stable")
    hits = y[order].cumsum()
    f1 = 2 * hits / (np.arange(1, len(z) + 1) + y.sum())
    best = int(f1.argmax())
    below = z[order[best + 1]] if best + 1 < len(z) else z[order[best]] - 1
    return float((z[order[best]] + below) / 2)


def train(ordinary: list[str], toxic: list[str]) -> ToxicityModel:
    """Dictionaries of all given texts, and a curve fitted on texts that their dictionaries had not seen."""
    x, y = [], []
    for part in (0, 1):
        scorer = Scorer(train_dictionaries(ordinary[part::2], toxic[part::2]))
        for label, texts in enumerate((ordinary[1 - part :: 2], toxic[1 - part :: 2])):
            x += [scorer.features(t) for t in texts]
            y += [label] * len(texts)
    x, y = np.array(x), np.array(y, dtype=float)
    weights = _logistic(x, y)
    weights[0] += np.log(CUTOFF / (1 - CUTOFF)) - _cutoff(x @ weights, y)
    final = train_dictionaries(ordinary, toxic)
    return ToxicityModel(final.ordinary, final.toxic, final.lead, tuple(weights.tolist()))


MODEL_SCHEMA = "ordinary binary, toxic binary, lead binary, weights array<double>"


def _train_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(batches), ignore_index=True)
    if rows.empty:
        return
    rows = rows.sort_values(["rank", "text"])
    ordinary, toxic = (rows.loc[rows["toxic"] == kind, "text"].tolist() for kind in (0, 1))
    if len(ordinary) >= 4 and len(toxic) >= 4:
        m = train(ordinary, toxic)
        yield pd.DataFrame({"ordinary": [m.ordinary], "toxic": [m.toxic], "lead": [m.lead], "weights": [list(m.weights)]})


def _first_of_each_kind(rows: DataFrame) -> DataFrame:
    """The first rows of either kind, of those with doc_id and toxic, with their ``rank`` by a hash of the ids."""
    rank = F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id"))
    most = F.when(F.col("toxic") == 1, TOXIC_ROWS).otherwise(ORDINARY_ROWS)
    return rows.withColumn("rank", rank).where(
        (F.col("rank") <= max(TOXIC_ROWS, ORDINARY_ROWS)) & (F.col("rank") <= most))


def documents_to_learn_from(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, toxic, rank) of a bounded number of labelled documents, picked by a hash of their ids."""
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)").distinct()
    rows = docs.select("doc_id", "text").where(
        F.col("text").isNotNull() & (F.octet_length("text") <= LEARNED_BYTES))
    # Ids are ranked without texts, since every task passes on as many rows as are picked in the end.
    ids = _first_of_each_kind(rows.select("doc_id").join(known, "doc_id")).select("doc_id", "toxic").distinct()
    return _first_of_each_kind(rows.join(F.broadcast(ids), "doc_id")).select("text", "toxic", "rank")


def learn(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """A model from the labelled documents, or None with fewer than four of either kind.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1; others
    are left out).
    """
    # One task trains on the bounded sample.
    found = documents_to_learn_from(docs, labels).coalesce(1).mapInPandas(_train_task, MODEL_SCHEMA).collect()
    return ToxicityModel(*map(bytes, found[0][:3]), tuple(found[0].weights)) if found else None


def toxicity(model: ToxicityModel | None, text: Column) -> Column:
    """Score of every whole text between 0 and 1; null and empty texts get the lowest the curve gives.

    Without a model every score is 0.
    """
    if model is None:
        return F.lit(0.0)

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(model)
        for texts in parts:
            yield pd.Series([scorer.score(t) for t in texts], dtype="float64")

    return score(text)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the held-out third."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = learn(docs.where(~held_out), read_table(spark, source_dir, "labels"))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= CUTOFF).cast("int"))
