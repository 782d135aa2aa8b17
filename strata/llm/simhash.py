"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is embedded as the bit counts of its sixteen 4-bit segments; the
Manhattan distance of two such vectors never exceeds the number of differing
bits.  On the grid of these vectors, each one is listed at its own point and at
all points one step away: two vectors at distance two or less share such a
point.  Fingerprints that meet at a point are then compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read_table
from strata.operators.components import components
from strata.session import stored

SHINGLE_WORDS = 3
MAX_BITS = 2
BITS = 64
SEGMENT_BITS = 4
HASH_SEED = 42
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
# Shingles are counted in blocks, so that a long text takes little memory.
BLOCK = 1 << 15


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Majority bits of the XXH64 hashes of all word shingles, as a signed 64-bit number."""
    from xxhash import xxh64_digest

    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[shingle_words - 1 :].tolist() or [len(line)]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(ends), BLOCK):
        part = zip(starts[at : at + BLOCK], ends[at : at + BLOCK])
        hashes = np.frombuffer(b"".join([xxh64_digest(line[a:b], HASH_SEED) for a, b in part]), np.uint8)
        ones += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(ends)).tobytes(), "big", signed=True)


def _fingerprints(shingle_words: int):
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return F.pandas_udf(of_texts, "long")


def segment_counts(print_col: str) -> Column:
    """The set bits of each 4-bit segment of a 64-bit number, each count in the place of its segment."""
    lowest = F.lit(0x1111111111111111)
    return reduce(add, (F.shiftrightunsigned(print_col, k).bitwiseAND(lowest) for k in range(SEGMENT_BITS)))


def _grid_points(counts: Column) -> Column:
    """The point of a vector of segment counts and all points one step from it, as an array."""
    steps = []
    for at in range(0, BITS, SEGMENT_BITS):
        here = F.shiftrightunsigned(counts, at).bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1))
        steps += [F.when(here < SEGMENT_BITS, counts + F.lit(1 << at)), F.when(here > 0, counts - F.lit(1 << at))]
    return F.array_compact(F.array(counts, *steps))


def _links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """All pairs of fingerprints that differ in at most ``max_bits``, as (big, small); a pair may come more than once."""
    listed = nodes.select("print", segment_counts("print").alias("counts")).select(
        "print", F.explode(_grid_points(F.col("counts"))).alias("point"))
    # Compared inside the join, which can split crowded points since both sides are dealt out by it alone.  A merge join:
    # the planner measures the points by the far smaller file of fingerprints, and would send them all through the driver.
    big, small = listed.withColumnRenamed("print", "big"), listed.withColumnRenamed("print", "small").hint("merge")
    near = F.bit_count(F.col("big").bitwiseXOR(F.col("small"))) <= max_bits
    return big.alias("b").join(small.alias("s"), (F.col("b.point") == F.col("s.point")) & (F.col("big") > F.col("small")) & near).select(
        "big", "small")


def _groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """(print, first, group): every fingerprint with its smallest id, and the smallest fingerprint reachable over links.

    Groups are named by fingerprints, since different texts can have one id.
    """
    if max_bits not in (0, 2):
        raise ValueError("fingerprints are linked at 0 or 2 differing bits")
    # Copies meet in one row per fingerprint.
    nodes = prints.groupBy("print").agg(F.min("_id").alias("first"))
    if not max_bits:
        return nodes.withColumn("group", F.col("print"))
    found = components(_links(nodes.where("first is not null"), max_bits)).withColumnRenamed("node", "print")
    return stored(nodes.join(found, "print", "left").select("print", "first", F.coalesce("component", "print").alias("group")), "simhash")


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, *,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """(id, fingerprint, component_id) for every row.

    Documents whose fingerprints differ in at most ``max_bits`` bits (0 or 2)
    are linked; component_id is the smallest id reachable over links.  Texts
    that are null, empty or without words have the fingerprint zero.  A row
    without an id takes part, but names no component.
    """
    prints = stored(docs.select(F.col(id_col).alias("_id"), _fingerprints(shingle_words)(text_col).alias("print")), "simhash")
    groups = _groups(prints, max_bits)
    # Both are stored, so that joins deal their sides out themselves and can split large groups and the copies of one text.
    names = stored(groups.groupBy("group").agg(F.min("first").alias("node")), "simhash")
    nodes = stored(groups.join(names, "group").select("print", "node"), "simhash")
    return prints.join(nodes, "print").select(
        F.col("_id").alias(id_col),
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.col("node").alias("component_id"),
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The row with the smallest doc_id of each group of near duplicates, all columns as they are.

    Different texts with the same doc_id are judged apart.  Of rows in a group
    that repeat its smallest doc_id, one stays, by the order of fingerprints and
    then of checksums.  Rows without a doc_id are not judged and stay.
    """
    # Kept with their rows, so that fingerprints are computed once.
    printed = stored(docs.select("doc_id", F.struct("*").alias("row"), _fingerprints(shingle_words)("text").alias("print")), "simhash")
    prints = printed.select(F.col("doc_id").alias("_id"), "print")
    first = (
        _groups(prints, max_bits).where("first is not null").groupBy("group").agg(F.min(F.struct("first", "print")).alias("row"))
        .select(F.col("row.first").alias("doc_id"), F.col("row.print").alias("print")))
    # Maps have no checksum.
    plain = [c for c, kind in docs.dtypes if "map<" not in kind]
    kept = printed.join(first, ["doc_id", "print"], "left_semi").groupBy("doc_id", "print").agg(
        F.min_by("row", F.xxhash64(*(F.col("row")[c] for c in plain))).alias("row"))
    return kept.select("row.*").unionByName(docs.where("doc_id is null"))


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, source_dir, "documents"))
