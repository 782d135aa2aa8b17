"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, written as Parquet and read
again, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontamination import decontaminated
from strata.llm.language import in_known_language
from strata.llm.packing import pack
from strata.llm.simhash import without_near_duplicates
from strata.llm.substrings import without_repeats
from strata.llm.tables import read_table
from strata.llm.tokenizing import tokenizer_definition
from strata.session import stored

SHINGLE_WORDS = 3
MAX_BITS = 2


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a letter go."""
    return in_known_language(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id stays."""
    return without_near_duplicates(docs, SHINGLE_WORDS, MAX_BITS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages of 50 words and more that an earlier document has are cut out; documents stay."""
    # The row travels in one column, so that its columns may have any name.
    cut = without_repeats(docs.select("doc_id", "text", F.struct("*").alias("row")))
    new = {"text": F.col("cut.text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("cut.n_removed") > 0, F.length("cut.text").cast("long")).otherwise(F.col("row.n_chars"))
    return cut.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which benchmark items make up a twentieth or more go."""
    return decontaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all tokens in training sequences."""
    return pack(docs, tokenizer_definition("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_near_copy),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
