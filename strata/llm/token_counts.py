"""Token counts of a corpus, encoding each distinct text once per tokenizer.

Counts live in a cache table keyed by a digest of the text and a digest of the
tokenizer's definition.  Documents are joined to it by digest; only texts
without a stored count are encoded, one copy each, and appended.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read_table
from strata.llm.tokenizing import ID_BYTES, TextEncoder, tokenizer_definition
from strata.session import new_run_dir

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"
# The context window that long documents are told apart by.
TOKEN_LIMIT = 512


def _text_digest(text) -> F.Column:
    return F.unhex(F.sha2(text, 256))


def _count_new(definition: str):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TextEncoder(definition)
        for batch in batches:
            yield pd.DataFrame({
                "digest": batch["digest"],
                "n_tokens": pd.Series([len(encoder.encode(t)) // ID_BYTES for t in batch["text"]], dtype="int64"),
            })

    return count


def count_tokens(
    docs: DataFrame, definition: str, cache_dir: str | None = None, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokens of every whole text: (id, n_bytes, n_tokens), a row per row of ``docs``.

    ``definition`` is the tokenizer's JSON text.  Null texts count as empty
    and have no tokens; repeated rows stay; other columns are ignored.
    ``cache_dir`` keeps counts between runs: runs that share it must not write
    at the same time.  Without it, the counts serve this call alone.
    """
    spark = docs.sparkSession
    version = spark.range(1).select(F.sha2(F.lit(definition), 256)).first()[0]
    cache_dir = cache_dir or new_run_dir(spark, "token-counts")
    # An empty append creates the table where there is none.
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_dir)
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(
        F.col(id_col), _text_digest(text).alias("digest"), F.octet_length(text).cast("long").alias("n_bytes"))
    known = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).where(F.col("tokenizer") == version)
    missing = (
        docs.select(_text_digest(text).alias("digest"), text.alias("text"))
        .join(known, "digest", "left_anti")
        # Tasks drop their own copies before the shuffle, so a text with very many copies makes no large group.
        .groupBy("digest")
        .agg(F.any_value("text").alias("text"))
        .mapInPandas(_count_new(definition), "digest binary, n_tokens long")
    )
    missing.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache_dir)
    counts = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).where(F.col("tokenizer") == version)
    # Copies of one text share a digest, so the copies, not the counts, make a join key hot: these are few bytes a row.
    return keyed.join(counts, "digest").select(id_col, "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context window."""
    counts = count_tokens(read_table(spark, source_dir, "documents"), tokenizer_definition("byte_bpe_50k.json"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
