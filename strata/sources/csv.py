"""CSV extracts: typed, position-bound reads, faithful writes and validation.

Extract conventions: a header line, columns in table order, NULL as an
unquoted empty field, an empty string as a quoted empty field ``""``, a
doubled quote inside a quoted field.  Outer spaces and tabs are data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schemas import RAW, RAW_WIDTHS

# Spark reads an unquoted empty field as NULL only if it equals ``nullValue``;
# pointing ``nullValue`` at an unused control character keeps '' and NULL apart.
_NULL_MARK = "\u0001"

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": _NULL_MARK,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

COMPRESSED_ROWS = 1_000_000


def _text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])


# A cast alone also takes a bare year, and dates with anything behind them.
DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
WHOLE_TEXT = {
    T.DateType: DATE_TEXT + r"\z",
    T.TimestampType: DATE_TEXT + r"([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?\z",
}
WHOLE_TEXT[T.TimestampNTZType] = WHOLE_TEXT[T.TimestampType]


def _typed(text: Column, field: T.StructField) -> Column:
    """The text as the field's type, NULL if it is not written as one."""
    if isinstance(field.dataType, T.StringType):
        return text
    typed = text.try_cast(field.dataType)
    whole = WHOLE_TEXT.get(type(field.dataType))
    return typed if whole is None else F.when(text.rlike(whole), typed)


def enforce_layout(df: DataFrame, schema: T.StructType, widths: dict[str, int]) -> DataFrame:
    """Cast text columns to ``schema``; fail on an unparsable value or over-long text.

    Uses ``try_cast`` plus ``raise_error`` so the failure does not depend on
    the session's ANSI setting.
    """
    cols = []
    for f in schema.fields:
        text = F.col(f.name)
        typed = _typed(text, f)
        bad_value = text.isNotNull() & typed.isNull()
        checked = F.when(
            bad_value, F.raise_error(F.concat(F.lit(f"not a {f.dataType.simpleString()} in {f.name}: "), text))
        )
        width = widths.get(f.name)
        if width is not None:
            checked = checked.when(
                F.char_length(text) > width,
                F.raise_error(F.concat(F.lit(f"longer than {width} characters in {f.name}: "), text)),
            )
        cols.append(checked.otherwise(typed).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_extract(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    widths: dict[str, int] | None = None,
    *,
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV extract by column position into ``schema``.

    Any row with a wrong field count, an unparsable value or text longer
    than its declared width fails the job that consumes the DataFrame; write
    every column to make sure every value is checked.  ``multi_line`` allows
    quoted line breaks but stops a file from being split across tasks.
    """
    reader = spark.read.schema(_text_schema(schema)).options(**READ_OPTIONS).option("mode", "FAILFAST")
    if multi_line:
        reader = reader.option("multiLine", "true")
    return enforce_layout(reader.csv(path), schema, widths or {})


def read_raw_extract(spark: SparkSession, path: str, table: str, *, multi_line: bool = False) -> DataFrame:
    return read_extract(spark, path, RAW[table], RAW_WIDTHS[table], multi_line=multi_line)


def write_extract(df: DataFrame, path: str, *, files: int | None = None, compress: bool = False) -> None:
    """Write ``df`` as a CSV extract that ``read_extract`` reads back unchanged.

    Compressed files can't be split between tasks, so they hold at most ``COMPRESSED_ROWS``.
    """
    out = df.repartition(files) if files else df
    options = WRITE_OPTIONS | ({"compression": "gzip", "maxRecordsPerFile": str(COMPRESSED_ROWS)} if compress else {})
    out.write.options(**options).mode("errorifexists").csv(path)


def _field_count(line: Column) -> Column:
    """Number of fields in a CSV line, quoted commas excluded."""
    unquoted = F.regexp_replace(line, r'"[^"]*+(?:""[^"]*+)*+"', "q")
    return F.size(F.split(unquoted, ",", -1))


def number_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path`` with its file and 1-based line number.

    Lines are numbered per file split in parallel; a small table with one row
    per split supplies the lines of the earlier splits of the same file.  It is
    sent to all tasks, so that the lines stay where they are read.
    """
    lines = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    splits = lines.groupBy("file", "_block").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.withColumn("_offset", F.coalesce(before, F.lit(0)))
    numbered = lines.join(F.broadcast(splits.select("file", "_block", "_first", "_offset")), ["file", "_block"])
    return numbered.select(
        "file", (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).alias("line_number"), "line"
    )


def validate_lines(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Every data line of an extract with ``reason`` (NULL when the line is good)."""
    schema, widths = RAW[table], RAW_WIDTHS[table]
    ddl = ", ".join(f"`{f.name}` string" for f in schema.fields)
    parsed = F.from_csv(F.col("line"), ddl, {"quote": '"', "escape": '"', "nullValue": _NULL_MARK})
    n = len(schema.fields)
    count = _field_count(F.col("line"))

    def first_fault(fields: Column) -> Column:
        checks = []
        for f in schema.fields:
            text = fields[f.name]
            checks.append(F.when(text.isNotNull() & _typed(text, f).isNull(), F.lit(f"not a {f.dataType.simpleString()} in {f.name}")))
            if f.name in widths:
                checks.append(F.when(F.char_length(text) > widths[f.name], F.lit(f"longer than {widths[f.name]} characters in {f.name}")))
        return F.coalesce(*checks)

    # As the one element of an array, a line is parsed once for all checks, also where a filter asks for the reason.
    reason = F.when(count != n, F.concat(F.lit(f"expected {n} fields, found "), count.cast("string"))).otherwise(
        F.transform(F.array(parsed), first_fault)[0])
    return number_lines(spark, path).filter(F.col("line_number") > 1).select("file", "line_number", "line", reason.alias("reason"))


def validate_extracts(spark: SparkSession, extracts: dict[str, str], quarantine_dir: str) -> DataFrame:
    """Check extracts without loading them.

    Rejected lines (table, file, line number, reason, text) are written to
    ``quarantine_dir``; the result has one row per table with the number of
    data lines read, good and bad.  Lines are checked once: the bad ones are
    counted where they were written.
    """
    named = lambda part, table: part.withColumn("table_name", F.lit(table))
    checked = reduce(DataFrame.unionByName, [named(validate_lines(spark, path, table), table) for table, path in extracts.items()])
    # Files are listed here, before the folder of rejected lines is written.
    lines = reduce(DataFrame.unionByName, [
        named(number_lines(spark, path).filter(F.col("line_number") > 1), table) for table, path in extracts.items()])
    rejected = checked.select("table_name", "file", "line_number", "line", "reason").filter(F.col("reason").isNotNull())
    rejected.write.mode("errorifexists").parquet(quarantine_dir)
    bad = spark.read.schema(rejected.schema).parquet(quarantine_dir).groupBy("table_name").agg(F.count(F.lit(1)).alias("_bad"))
    bad_lines = F.coalesce("_bad", F.lit(0))
    return lines.groupBy("table_name").agg(F.count(F.lit(1)).alias("lines_read")).join(bad, "table_name", "left").select(
        "table_name", "lines_read", (F.col("lines_read") - bad_lines).alias("good_lines"), bad_lines.alias("bad_lines"))
