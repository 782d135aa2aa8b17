"""Finding passages of benchmark items in a corpus.

All items go into one generalised suffix automaton over words.  Each text
streams through it once while the length of the longest match ending at the
current word is tracked; where it reaches a window's length, the window's
words are hit.  A stretch of words that no item uses resets the match, so most
of a text is passed over without a step.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read_table
from strata.session import stored

WINDOW = 13
# A document is contaminated from this share of hit words on (one in so many).
ONE_IN = 20
# An automaton holds items of about so many bytes; larger benchmarks are scanned block by block.
BLOCK_BYTES = 4_000_000

_WORD_BYTES = {*range(48, 58), *range(97, 123), *range(128, 256)}
# A-Z in lower case; everything else outside words becomes a space.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b in _WORD_BYTES else 32 for b in range(256))
FOUND = "struct<n_words: bigint, spans: array<struct<first: int, last: int, begin: int, end: int>>, items: array<string>>"


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(NORMAL).split()


class WindowAutomaton:
    """Suffix automaton of word sequences that reports where windows of items end."""

    def __init__(self, items: Iterable[tuple[str, str | None]], window: int):
        self.window = window
        self.number: dict[bytes, int] = {}
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        known = [(name, [self.number.setdefault(w, len(self.number)) for w in normal_words(text)]) for name, text in items]
        known = [(name, words) for name, words in known if words]
        self.shortest = min([window, *(len(words) for _, words in known)])
        for _, words in known:
            last = 0
            for w in words:
                last = self._extend(last, w)
        # By state: items with a full window there, and short items that end there as a whole.
        self.full: dict[int, set[str]] = {}
        self.short: dict[int, list[tuple[int, str]]] = {}
        for name, words in known:
            state = length = 0
            for w in words:
                state, length = self.advance(state, length, w)
                if length == window:
                    self.full.setdefault(state, set()).add(name)
            if len(words) < window:
                self.short.setdefault(state, []).append((len(words), name))

    def _extend(self, last: int, w: int) -> int:
        if w in self.step[last]:
            follower = self.step[last][w]
            if self.length[follower] == self.length[last] + 1:
                return follower
            return self._split(last, w, follower)
        new = self._state(self.length[last] + 1, {}, 0)
        at = last
        while at >= 0 and w not in self.step[at]:
            self.step[at][w] = new
            at = self.link[at]
        if at >= 0:
            follower = self.step[at][w]
            exact = self.length[follower] == self.length[at] + 1
            self.link[new] = follower if exact else self._split(at, w, follower)
        return new

    def _state(self, length: int, step: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.step.append(step)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, at: int, w: int, follower: int) -> int:
        """The shorter strings of ``follower`` get a state of their own."""
        own = self._state(self.length[at] + 1, dict(self.step[follower]), self.link[follower])
        self.link[follower] = own
        while at >= 0 and self.step[at].get(w) == follower:
            self.step[at][w] = own
            at = self.link[at]
        return own

    def advance(self, state: int, length: int, w: int) -> tuple[int, int]:
        """The longest match, of at most a window, that ends with ``w``."""
        while state and w not in self.step[state]:
            state = self.link[state]
            length = self.length[state]
        if w not in self.step[state]:
            return 0, 0
        state, length = self.step[state][w], length + 1
        length = min(length, self.window)
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state, length

    def find(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Stretches of hit words as [first, last], and the items with windows in them."""
        numbers = np.fromiter((self.number.get(w, -1) for w in words), np.int64, len(words))
        gaps = np.concatenate(([-1], np.flatnonzero(numbers < 0), [len(words)]))
        spans: list[list[int]] = []
        items: set[str] = set()
        for k in np.flatnonzero(np.diff(gaps) > self.shortest):
            first, state, length = int(gaps[k]) + 1, 0, 0
            for at, w in enumerate(numbers[first : gaps[k + 1]].tolist(), first):
                state, length = self.advance(state, length, w)
                hit = 0
                if length == self.window and state in self.full:
                    hit = length
                    items |= self.full[state]
                if self.short:
                    suffix = state
                    while suffix > 0:
                        for size, name in self.short.get(suffix, ()):
                            if size <= length:
                                hit = max(hit, size)
                                items.add(name)
                        suffix = self.link[suffix]
                if hit:
                    start = at - hit + 1
                    while spans and spans[-1][0] >= start:
                        spans.pop()
                    if spans and spans[-1][1] >= start - 1:
                        spans[-1][1] = at
                    else:
                        spans.append([start, at])
        return spans, items


def _bytes_of(text: str, spans: list[list[int]]) -> list[dict[str, int]]:
    """Spans of words with the bytes of the text that they take."""
    data = np.frombuffer(text.encode("utf-8", "replace").translate(NORMAL), np.uint8)
    inside = np.concatenate(([False], data != 32, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return [{"first": a, "last": b, "begin": int(edges[2 * a]), "end": int(edges[2 * b + 1])} for a, b in spans]


def _scan(items: list[tuple[str, str | None]], window: int):
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = WindowAutomaton(items, window)
        for texts in batches:
            rows = []
            for text in texts:
                words = normal_words(text)
                spans, names = automaton.find(words)
                rows.append((len(words), _bytes_of(text, spans) if spans else [], sorted(names)))
            yield pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return F.pandas_udf(scanned, FOUND).asNondeterministic()


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[str, str | None]]]:
    """Items in blocks of bounded size: what the driver and a task hold at once."""
    size = benchmark.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    count = size // BLOCK_BYTES + 1
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.col(text_col).alias("text"))
    for k in range(count):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(count)) == k).collect()]


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, *,
    text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Every row of ``docs``, with a column ``hits``: (n_words, n_hit, spans, items, contaminated).

    A window is ``window`` consecutive words of an item, or all words of a
    shorter one.  Words are runs of letters, digits and non-ASCII characters in
    lower case.  ``spans`` lists hit stretches by word and by UTF-8 byte.  Null
    texts have no words, and items without words hit nothing.
    """
    scanned = docs.withColumn("hits", F.lit(None).cast(FOUND))
    for k, items in enumerate(_blocks(benchmark, item_col, item_text_col)):
        if k:
            # One automaton at a time is in memory.
            scanned = stored(scanned, "decontamination")
        new = _scan(items, window)(F.col(text_col))
        scanned = scanned.withColumn("_new", new).withColumn("hits", F.struct(
            F.col("_new.n_words").alias("n_words"),
            F.when(F.col("hits").isNull(), F.col("_new.spans"))
            .otherwise(F.array_sort(F.concat("hits.spans", "_new.spans"))).alias("spans"),
            F.when(F.col("hits").isNull(), F.col("_new.items"))
            .otherwise(F.array_sort(F.array_distinct(F.concat("hits.items", "_new.items")))).alias("items"),
        )).drop("_new")
    n_hit = F.aggregate(
        "hits.spans",
        F.struct(F.lit(-1).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda a, s: F.struct(
            F.greatest(a["last"], s["last"]).alias("last"),
            (a["n"] + F.greatest(F.lit(0), s["last"] - F.greatest(a["last"], s["first"] - 1))).alias("n")),
        lambda a: a["n"],
    )
    counted = scanned.withColumn("hits", F.col("hits").withField("n_hit", n_hit))
    rule = (F.col("hits.n_hit") > 0) & (ONE_IN * F.col("hits.n_hit") >= F.col("hits.n_words"))
    return counted.withColumn("hits", F.col("hits").withField("contaminated", rule))


def without_spans(text: F.Column, spans: F.Column) -> F.Column:
    """The text without the hit stretches."""
    data = text.cast("binary")
    start = F.struct(F.lit(0).alias("at"), F.lit("").cast("binary").alias("kept"))
    return F.aggregate(
        spans, start,
        lambda a, s: F.struct(
            F.greatest(a["at"], s["end"]).alias("at"),
            F.concat(a["kept"], F.substring(data, a["at"] + 1, F.greatest(F.lit(0), s["begin"] - a["at"]))).alias("kept")),
        lambda a: F.concat(a["kept"], F.substring(data, a["at"] + 1, F.octet_length(text))).cast("string"),
    )


def decontaminated(docs: DataFrame, benchmark: DataFrame, max_words: int | None = None) -> DataFrame:
    """``docs`` without contaminated documents, all columns as they are.

    Fewer hit words leave a document alone, unless a stretch has more than
    ``max_words`` words: such stretches are cut out of its text.
    """
    # The row travels in one column, so that its columns may have any name.
    rows = docs.select("text", F.struct("*").alias("row"))
    kept = benchmark_hits(rows, benchmark).where(~F.col("hits.contaminated"))
    if max_words is not None:
        long = F.filter("hits.spans", lambda s: s["last"] - s["first"] + 1 > max_words)
        kept = kept.withColumn("text", F.when(F.size(long) > 0, without_spans(F.col("text"), long)).otherwise(F.col("text")))
    return kept.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def document_benchmark_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark words and items found in every document, and whether it is contaminated."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return benchmark_hits(docs, read_table(spark, source_dir, "benchmark")).select(
        "doc_id", "hits.n_words", "hits.n_hit", F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"), "hits.contaminated")
