"""Raw CSV export lines to typed transactions, all as column expressions.

The input has one row per physical line: ``(line_id, file_name, line_no, line)``.
Parsing is a projection and a filter, so it runs in parallel over any number of files;
only the per-file and per-column summaries aggregate.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.schema import INTEGER_SOURCE_COLUMNS, MONEY_COLUMNS, SOURCE_COLUMNS, SOURCE_SCHEMA

HEADER = ",".join(SOURCE_COLUMNS)
FIELD_END = "\0"
INTEGER_TEXT = r"^[+-]?[0-9]+$"
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def line_text(line: Column) -> Column:
    """The line without one leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^﻿", ""), "\r$", "")


def line_kind(text: Column) -> Column:
    """``blank``, ``comment``, ``header`` or ``data``."""
    return (
        F.when(F.trim(F.regexp_replace(text, r"\s", " ")) == "", F.lit("blank"))
        .when(text.startswith("#"), F.lit("comment"))
        .when(text == HEADER, F.lit("header"))
        .otherwise(F.lit("data"))
    )


def clean_field(field: Column) -> Column:
    """Trim white space, then remove one pair of enclosing double quotes; empty is NULL."""
    trimmed = F.regexp_replace(field, r"^\s+|\s+$", "")
    quoted = trimmed.startswith('"') & trimmed.endswith('"') & (F.length(trimmed) >= 2)
    unquoted = F.when(quoted, trimmed.substr(F.lit(2), F.length(trimmed) - 2)).otherwise(trimmed)
    return F.when(unquoted != "", unquoted)


def as_integer(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def as_number(text: Column) -> Column:
    return F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))


def split_fields(text: Column) -> Column:
    """The fields between commas outside double quotes; a quote that isn't closed reaches to the end."""
    parts = F.transform(F.split(text, '"', -1), lambda part, i: F.when(i % 2 == 0, F.replace(part, F.lit(","), F.lit(FIELD_END))).otherwise(part))
    return F.split(F.array_join(parts, '"'), FIELD_END, -1)


def split_lines(lines: DataFrame) -> DataFrame:
    """Adds ``_kind`` and, for data lines, ``_fields`` (the comma-separated fields)."""
    text = line_text(F.col("line"))
    out = lines.withColumn("_text", text).withColumn("_kind", line_kind(F.col("_text")))
    return out.withColumn(
        "_fields", F.when(F.col("_kind") == "data", split_fields(F.col("_text")))
    )


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows of the well-formed data lines, and the quarantined malformed lines.

    Typed rows: ``file_name, line_no`` and the 11 source fields in header order. Integer
    fields take optionally signed digits, money fields decimal or exponent numbers; other
    text becomes NULL. Quarantine: ``file_name, line_no, line, reason``.
    """
    split = split_lines(lines)
    data = split.where(F.col("_kind") == "data")
    well = data.where(F.size("_fields") == len(SOURCE_COLUMNS))
    cleaned = well.select(
        "file_name", "line_no", *[clean_field(F.col("_fields")[i]).alias(c) for i, c in enumerate(SOURCE_COLUMNS)]
    )
    typed = cleaned.select(
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        *[
            (as_integer(F.col(c)) if c in INTEGER_SOURCE_COLUMNS else as_number(F.col(c)) if c in MONEY_COLUMNS else F.col(c)).alias(c)
            for c in SOURCE_COLUMNS
        ],
    )
    missing_header = (F.col("line_no") == 1) & (F.col("_kind") != "header")
    malformed = (F.col("_kind") == "data") & (F.size("_fields") != len(SOURCE_COLUMNS))
    fields = F.concat(F.lit("fields:"), F.size("_fields").cast("string"))
    reason = F.when(missing_header, F.lit("missing_header")).when(malformed, fields)
    return typed, split.withColumn("reason", reason).where("reason is not null").select("file_name", "line_no", "line", "reason")


def infer_schema(lines: DataFrame) -> DataFrame:
    """``(column, position, dtype_inferred)`` from every value of the well-formed data lines.

    A column is the first of ``int``, ``bigint``, ``double``, ``string`` that all of its
    non-empty values fit; without any value it is ``string``. No sampling.
    """
    split = split_lines(lines)
    well = split.where((F.col("_kind") == "data") & (F.size("_fields") == len(SOURCE_COLUMNS)))
    values = well.select(
        F.posexplode(F.transform("_fields", lambda f: F.regexp_replace(f, r"^\s+|\s+$", ""))).alias("_pos", "_raw")
    )
    values = values.withColumn(
        "_v",
        F.when(
            F.col("_raw").startswith('"') & F.col("_raw").endswith('"') & (F.length("_raw") >= 2),
            F.col("_raw").substr(F.lit(2), F.length("_raw") - 2),
        ).otherwise(F.col("_raw")),
    ).where(F.col("_v") != "")
    digits = F.col("_v").rlike(INTEGER_TEXT)
    agg = values.groupBy("_pos").agg(
        F.count(F.lit(1)).alias("_n"),
        F.bool_and(digits & F.col("_v").try_cast("int").isNotNull()).alias("_int"),
        F.bool_and(digits & F.col("_v").try_cast("bigint").isNotNull()).alias("_bigint"),
        F.bool_and(F.col("_v").rlike(NUMBER_TEXT)).alias("_double"),
    )
    spark = lines.sparkSession
    names = spark.createDataFrame([(i, c) for i, c in enumerate(SOURCE_COLUMNS)], "_pos int, column string")
    out = names.join(agg, "_pos", "left")
    dtype = (
        F.when(F.col("_n").isNull(), F.lit("string"))
        .when(F.col("_int"), F.lit("int"))
        .when(F.col("_bigint"), F.lit("bigint"))
        .when(F.col("_double"), F.lit("double"))
        .otherwise(F.lit("string"))
    )
    return out.select("column", (F.col("_pos") + 1).alias("position"), dtype.alias("dtype_inferred")).orderBy("position")


def row_counts(lines: DataFrame) -> DataFrame:
    """Lines per file and data rows as lines less the header."""
    agg = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("line_count"))
    return agg.withColumn("row_count", F.col("line_count") - 1)


def read_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headed transaction CSV files with the fixed schema (no inference).

    Quotes inside quoted text are doubled, and text may hold commas and line breaks, so a file is
    read by one task: save large exports as many files. Empty fields are NULL; everything else stays
    as it is. A value that doesn't fit its column, or a header that lacks one, fails the job.
    """
    options = {"header": True, "enforceSchema": False, "mode": "FAILFAST", "multiLine": True, "quote": '"', "escape": '"'}
    return spark.read.schema(SOURCE_SCHEMA).options(**options).csv(path)


def write_ingested(typed: DataFrame, quarantine: DataFrame, out_dir: str) -> dict[str, str]:
    """Typed rows to Parquet with the fixed schema; quarantined lines beside them.

    ``out_dir`` should be a new folder (see ``fs.new_run_folder``); nothing is replaced.
    """
    rows = os.path.join(out_dir, "transactions")
    bad = os.path.join(out_dir, "quarantine")
    typed.write.parquet(rows)
    quarantine.write.parquet(bad)
    return {"transactions": rows, "quarantine": bad}
