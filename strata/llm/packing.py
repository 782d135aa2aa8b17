"""Packing tokenised documents into training sequences of a fixed window.

Every document is cut into full windows and one shorter rest.  The histogram
of rest lengths, at most one entry per length, is all that the plan needs:

* combinations of two or three lengths that fill a window exactly are
  enumerated;
* non-negative least squares finds how often to repeat each of them so that
  together they use up the histogram;
* the counts are rounded down, and what is left is packed greedily, longest
  first.

The plan says which ranks of each length go where, so each piece finds its
place by its length and rank, and no task gathers a sequence or a length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import GROUP_CELLS, number_rows, read_table
from strata.llm.tokenizing import ID_BYTES, TextEncoder, tokenizer_definition
from strata.session import stored

WINDOW = 1024
# The id that ends every document.
END_ID = 0
# Lengths of triples are taken this many tokens apart; pairs cover every length.
TRIPLE_STEP = 16
SOLVER_STEPS = 400
# Pieces of one length are numbered in cells of about so many.
CELL_PIECES = 1_000_000

PIECES = "array<struct<start: bigint, length: bigint, ids_crc32: bigint>>"
PLACES = "length long, from_rank long, to_rank long, first_sequence long, offset long"


def window_fillers(window: int, step: int = TRIPLE_STEP) -> np.ndarray:
    """Rows of three lengths that add up to ``window``; pairs have a zero in front."""
    pairs = [(0, a, window - a) for a in range(1, window // 2 + 1)]
    triples = [(a, b, window - a - b) for a in range(step, window // 3 + 1, step) for b in range(a, (window - a) // 2 + 1)]
    return np.array(pairs + triples, dtype=np.int64)


def repeat_counts(fillers: np.ndarray, histogram: np.ndarray, steps: int = SOLVER_STEPS) -> np.ndarray:
    """Non-negative least squares: counts x >= 0 that bring the fillers' use of each length nearest the histogram.

    Accelerated projected gradient descent; ``histogram[0]`` is not used.
    """
    target = histogram.astype(float)
    target[0] = 0

    def use(x: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(fillers[:, k], weights=x, minlength=len(target)) for k in range(3))
        total[0] = 0
        return total

    def pull(residual: np.ndarray) -> np.ndarray:
        return residual[fillers].sum(axis=1)

    # The largest eigenvalue of the normal equations bounds the step.
    x = np.ones(len(fillers))
    for _ in range(20):
        x = pull(use(x))
        top = np.linalg.norm(x)
        x /= top
    x, ahead, t = np.zeros(len(fillers)), np.zeros(len(fillers)), 1.0
    for _ in range(steps):
        following = np.maximum(0, ahead - pull(use(ahead) - target) / (1.1 * top))
        t_next = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead = following + (t - 1) / t_next * (following - x)
        x, t = following, t_next
    return x


def plan_sequences(histogram: np.ndarray) -> list[tuple[list[int], int]]:
    """Contents of all sequences as (lengths, repeats), using up ``histogram`` exactly.

    ``histogram[n]`` is the number of pieces of n tokens; its last entry is a full window.
    """
    window = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    plan = [([window], int(left[window]))] if left[window] else []
    left[window] = 0
    if left.sum() > 1:
        fillers = window_fillers(window)
        fillers = fillers[((left[fillers] > 0) | (fillers == 0)).all(axis=1)]
        if len(fillers):
            counts = repeat_counts(fillers, left)
            for k in np.argsort(-counts, kind="stable"):
                if counts[k] < 1:
                    break
                lengths, needs = np.unique(fillers[k][fillers[k] > 0], return_counts=True)
                repeats = min(int(counts[k]), int((left[lengths] // needs).min()))
                if repeats:
                    left[lengths] -= needs * repeats
                    plan.append((fillers[k][fillers[k] > 0].tolist()[::-1], repeats))
    # Residuals: the longest piece, then the longest that still fits, as often as the counts allow.
    while left.any():
        content, room = [], window
        while room and (fits := np.flatnonzero(left[: room + 1])).size:
            longest = int(fits[-1])
            content.append(longest)
            left[longest] -= 1
            room -= longest
        lengths, needs = np.unique(content, return_counts=True)
        more = int((left[lengths] // needs).min())
        left[lengths] -= needs * more
        plan.append((content, 1 + more))
    return plan


def _places(plan: list[tuple[list[int], int]]) -> list[tuple[int, int, int, int, int]]:
    """For each length, which ranks go to which run of sequences, and at which offset."""
    places, used, sequence = [], {}, 0
    for lengths, repeats in plan:
        offset = 0
        for n in lengths:
            rank = used.get(n, 0)
            places.append((n, rank, rank + repeats, sequence, offset))
            used[n] = rank + repeats
            offset += n
        sequence += repeats
    return places


def _tokenise(definition: str, window: int):
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, end = TextEncoder(definition), np.array([END_ID], "<u4").tobytes()
        for texts in batches:
            totals, cut = [], []
            for text in texts:
                ids = encoder.encode(text) + end
                n = len(ids) // ID_BYTES
                totals.append(n)
                cut.append([
                    {"start": a, "length": min(window, n - a),
                     "ids_crc32": zlib.crc32(ids[a * ID_BYTES : (a + window) * ID_BYTES])}
                    for a in range(0, n, window)
                ])
            yield pd.DataFrame({"doc_tokens": totals, "pieces": cut})

    return F.pandas_udf(pieces, f"doc_tokens long, pieces {PIECES}").asNondeterministic()


def pack(
    docs: DataFrame, definition: str, window: int = WINDOW, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Places of all documents' tokens in sequences of at most ``window`` tokens.

    A row per piece: (id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset).  The pieces of a row cover its tokens and the end id that follows
    them, once each.  A null or empty text is its end id alone; repeated rows
    are packed each on their own; other columns are ignored; an empty table
    gives no rows.
    """
    spark = docs.sparkSession
    # Only lengths and checksums are kept: each text is read and encoded once.
    found = docs.select(F.col(id_col).alias("_id"), _tokenise(definition, window)(F.col(text_col)).alias("_found"))
    pieces = stored(found.select("_id", "_found.doc_tokens", F.inline("_found.pieces")), "packing")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    histogram = np.zeros(window + 1, dtype=np.int64)
    histogram[list(counts)] = list(counts.values())
    places = spark.createDataFrame(_places(plan_sequences(histogram)), PLACES)
    order = [F.col("_id"), F.col("start"), F.col("ids_crc32")]
    # Full windows are far more than pieces of any other length, so they take more cells.
    cells = lambda n: F.lit(max(GROUP_CELLS, int(n) // CELL_PIECES))
    ranked = number_rows(
        pieces, "length", order, "_rank",
        F.when(F.col("length") == window, cells(histogram[window])).otherwise(cells(histogram[:window].max())))
    # The plan has a few rows per length, whatever the corpus.
    return (
        ranked.join(F.broadcast(places), "length")
        .where((F.col("_rank") >= F.col("from_rank")) & (F.col("_rank") < F.col("to_rank")))
        .select(
            F.col("_id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens",
            (F.col("first_sequence") + F.col("_rank") - F.col("from_rank")).alias("sequence_id"), "offset",
        )
    )


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into windows of 1,024 tokens."""
    return pack(read_table(spark, source_dir, "documents"), tokenizer_definition("byte_bpe_50k.json"))
