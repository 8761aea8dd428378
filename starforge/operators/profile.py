"""Profiles of a table's columns: gaps, distinct values, the weight of the most frequent one, and lengths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Longer values are compared by their SHA-256, so that the shuffle doesn't carry them.
WHOLE_VALUES = 64


def _entry(name: str, kind: T.DataType) -> Column:
    """One column's value as text that is equal for equal values only, with its length."""
    value, text = F.col(name), F.col(name).cast("string")
    length, blank = F.lit(None).cast("int"), F.lit(False)
    if isinstance(kind, T.StringType):
        length, blank = F.char_length(value), F.trim(value) == ""
        # A digest has 64 characters and no mark, a whole value begins with one.
        text = F.when(length > WHOLE_VALUES, F.sha2(value.cast("binary"), 256)).otherwise(F.concat(F.lit("="), value))
    elif isinstance(kind, T.BinaryType):
        length, text = F.octet_length(value), F.sha2(value, 256)
    return F.struct(F.lit(name.lower()).alias("column_name"), text.alias("value"),
                    blank.alias("blank"), length.cast("long").alias("length"))


def profile_columns(table: DataFrame) -> DataFrame:
    """One row per column: ``row_count``, ``null_count``, ``blank_count``, ``distinct_count``, ``top_count``, ``max_length``.

    The table is scanned once.  Equal values are counted before the shuffle, so a value
    that most rows have costs no more than a rare one.  Blank strings are empty or hold only
    spaces.  Lengths are characters of strings and bytes of binary columns.  An empty
    table gives zeros."""
    entries = F.array(*[_entry(f.name, f.dataType) for f in table.schema.fields])
    values = table.select(F.inline(entries)).groupBy("column_name", "value").agg(
        F.count("*").alias("n"), F.count(F.when(F.col("blank"), 1)).alias("blank"), F.max("length").alias("length"))
    known = F.col("value").isNotNull()
    found = values.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(~known, F.col("n"))).alias("null_count"),
        F.sum("blank").alias("blank_count"), F.count("value").alias("distinct_count"),
        F.max(F.when(known, F.col("n"))).alias("top_count"), F.max("length").alias("max_length"))
    names = F.array(*[F.lit(c.lower()) for c in table.columns])
    every = table.sparkSession.range(1).select(F.explode(names).alias("column_name"))
    counts = ["row_count", "null_count", "blank_count", "distinct_count", "top_count"]
    return every.join(found, "column_name", "left").fillna(0, counts).select("column_name", *counts, "max_length")
