"""Access to raw extracts stored as Parquet (one file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.schemas import RAW, columns


def raw_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one raw table, columns in declared order and cast to declared types."""
    df = spark.read.parquet(raw_path(source_dir, table))
    schema = RAW[table]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def check_layouts(spark: SparkSession, source_dir: str) -> None:
    """Refuse raw tables whose stored columns or types differ from the declared ones."""
    for table, schema in RAW.items():
        found = [(f.name, f.dataType.simpleString()) for f in spark.read.parquet(raw_path(source_dir, table)).schema]
        declared = [(f.name, f.dataType.simpleString()) for f in schema]
        if found != declared:
            raise ValueError(f"{table} has the columns {found}, declared are {declared}")


def read_all_raw(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {t: read_raw(spark, source_dir, t) for t in RAW}


__all__ = ["read_raw", "read_all_raw", "check_layouts", "raw_path", "columns"]
