"""Quality rules whose cutoffs are certified on labelled documents.

Each document gets a few signals (symbols, capitals, repeated lines and
phrases).  A cutoff on a signal is used only where the labelled good documents
of the same stratum prove, by an exact binomial test, that it rejects few of
them.  All cutoffs of all strata and signals together are wrong with a stated
small probability.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tables import read_table
from strata.session import stored

BETWEEN_WORDS = r"[\x20\x09-\x0D]+"
IN_WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
REPEAT_WINDOW = 3
# Share of good documents that all rules together may reject in a stratum,
# and the chance that any certified cutoff breaks its part of it.
MAX_FALSE_REJECTIONS = 0.05
MAX_ERROR = 0.05
# Signals are shares; cutoffs are tested from the most lenient to the strictest.
CUTOFFS = [0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05]


def measured(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """Counts of every whole text, beside the columns in ``keep``.

    A null text counts as empty.  ``n_repeat_words`` is the number of words in
    windows of three words that occur at least twice in the text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(IN_WORD))
    split = docs.select(
        *keep,
        (F.size(F.split(text, SYMBOLS)) - 1).cast("long").alias("n_symbols"),
        (F.size(F.split(text, "[A-Z]")) - 1).cast("long").alias("n_capitals"),
        lines.alias("_lines"),
        F.array_remove(F.split(text, BETWEEN_WORDS), "").alias("_words"),
    )
    # Windows are compared by 64-bit hash: sorted, equal ones are neighbours.
    last = F.size("_words") - REPEAT_WINDOW
    windows = F.when(last > 0, F.sort_array(F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.struct(F.xxhash64(*[F.get("_words", i + k) for k in range(REPEAT_WINDOW)]).alias("h"), i.alias("i")),
    )))
    counted = split.select(
        *keep, "n_symbols", "n_capitals",
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        windows.alias("_windows"),
    )
    again = F.filter("_windows", lambda x, i: (
        (x["h"] == F.get("_windows", i + 1)["h"]) | ((i > 0) & (x["h"] == F.get("_windows", i - 1)["h"]))))
    covered = F.aggregate(
        F.sort_array(F.transform(again, lambda x: x["i"])),
        F.struct(F.lit(-REPEAT_WINDOW).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(REPEAT_WINDOW), i - a["last"])).alias("n")),
        lambda a: a["n"],
    )
    return counted.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0))).drop("_windows")


def signals() -> dict[str, Column]:
    """Shares from 0 to 1 (null for a text without words) that grow as a text gets worse."""
    return {
        "symbols": F.try_divide("n_symbols", "word_chars"),
        "capitals": F.try_divide("n_capitals", "word_chars"),
        "repeated_lines": F.try_divide("n_dup_lines", "n_lines"),
        "repeated_words": F.try_divide("n_repeat_words", "n_words"),
    }


def _log_factorial(n: Column) -> Column:
    """Stirling's series seven steps further up, where it is exact to ten digits."""
    z = n + 8.0
    series = (z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z * z * z)
    return series - sum((F.log(n + float(k)) for k in range(2, 8)), F.log(n + 1.0))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X from Binomial(n, p); 1 where k exceeds the mean.

    Sums the exact terms from k downwards, which shrink there, over twelve
    standard deviations; what lies beyond is below double precision.
    """
    first = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
                  + k * math.log(p) + (n - k) * math.log1p(-p))
    terms = F.least(k, F.ceil(12 * F.sqrt(n * p) + 50).cast("long"))
    total = F.aggregate(
        F.sequence(F.lit(0).cast("long"), terms),
        F.struct(first.alias("term"), F.lit(0.0).alias("sum")),
        lambda a, i: F.struct(
            (a["term"] * (k - i) / (n - k + i + 1) * ((1 - p) / p)).alias("term"), (a["sum"] + a["term"]).alias("sum")),
        lambda a: a["sum"],
    )
    return F.when(k > n * p, 1.0).otherwise(F.least(F.lit(1.0), total))


def certified_cutoffs(
    good: DataFrame, stratum: str, risk: float = MAX_FALSE_REJECTIONS, error: float = MAX_ERROR
) -> DataFrame:
    """The strictest certified cutoff of each signal per stratum; null where none is.

    ``good``: measured documents labelled good.  Every signal may falsely
    reject an equal part of ``risk``.  The error is divided among all pairs of
    stratum and signal.  Within a pair, cutoffs are tested from the most
    lenient on and testing stops at the first failure, which needs no further
    correction.
    """
    shares = signals()
    part = risk / len(shares)
    exceeding = [
        F.struct(F.lit(name).alias("signal"), F.lit(c).alias("cutoff"), F.count_if(share > c).alias("k"))
        for name, share in shares.items() for c in CUTOFFS
    ]
    tests = (
        good.groupBy(stratum).agg(F.count("*").alias("n"), F.array(*exceeding).alias("tests"))
        .withColumn("strata", F.count("*").over(Window.partitionBy(F.lit(0))))
        .select(stratum, "n", "strata", F.inline("tests"))
    )
    from_lenient = Window.partitionBy(stratum, "signal").orderBy(F.desc("cutoff"))
    passed = binomial_tail(F.col("k"), F.col("n"), part) <= error / (len(shares) * F.col("strata"))
    return (
        tests.withColumn("certified", F.min(passed).over(from_lenient))
        .groupBy(stratum)
        .agg(*[F.min(F.when(F.col("certified") & (F.col("signal") == s), F.col("cutoff"))).alias(f"max_{s}") for s in shares])
    )


def judge(
    docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", stratum: str = "lang"
) -> DataFrame:
    """Measure every document and keep those that no certified rule rejects.

    ``labels`` has (id, quality), 1 for good; a document labelled both ways
    counts as bad.  A null stratum is one of its own.  A stratum with too few
    labelled documents to certify anything rejects only by the basic rules
    (under 50 words, or over half of the words in repeated phrases).
    """
    counts = stored(measured(docs.select(
        F.col(id_col).alias("_id"), F.col(stratum).alias("_stratum"), F.col(text_col).alias("_text")),
        ["_id", "_stratum"], "_text"), "quality")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = counts.withColumn("base_failed", failed)
    marked = labels.groupBy(F.col(id_col).alias("_id")).agg(F.min("quality").alias("_quality")).where("_quality = 1")
    cutoffs = certified_cutoffs(counts.where(~failed).join(marked, "_id", "left_semi"), "_stratum")
    cutoffs = cutoffs.withColumnRenamed("_stratum", "_of")
    rejected = [F.coalesce(share > F.col(f"max_{name}"), F.lit(False)) for name, share in signals().items()]
    kept = ~F.col("base_failed")
    for rule in rejected:
        kept = kept & ~rule
    return (
        counts.join(cutoffs, F.col("_stratum").eqNullSafe(F.col("_of")), "left")
        .withColumn("kept", kept)
        .withColumnsRenamed({"_id": id_col, "_stratum": stratum})
        .drop("_of")
    )


def judged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts of all documents and the verdict of the certified rules, by language."""
    return judge(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "lang", "n_capitals", "max_symbols", "max_capitals", "max_repeated_lines", "max_repeated_words")
