"""Typing of landed all-string rows into the silver schemas, by column name.

Landing files are CSV written by the daily extraction, so every value arrives as text: padded,
empty, ``N/D`` or out of range. Conforming never fails: a value that does not fit its type
becomes NULL. Rules per silver type:

* every value first loses leading and trailing spaces (U+0020); an empty result is NULL;
* BIGINT: optional sign and ASCII digits within 64 bits (``1.234`` and ``1,5 mi`` are NULL);
* DATE: ``Y-M-D`` (4-digit year, 1- or 2-digit month and day), optionally followed by ``T`` or a
  space and anything, if that calendar date exists;
* BOOLEAN: true, t, yes, y, 1 / false, f, no, n, 0, in any case;
* STRING: the trimmed text unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StructType

from .text import strict_bigint, strict_date

# Accepted spellings of booleans in landing files.
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]


def trimmed(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(F.trim(c), F.lit(""))


def flexible_bool(text: Column) -> Column:
    low = F.lower(text)
    return F.when(low.isin(TRUE_WORDS), F.lit(True)).when(low.isin(FALSE_WORDS), F.lit(False))


def conform_value(c: Column | str, dtype) -> Column:
    """Trimmed text typed as ``dtype``; NULL when it does not fit."""
    text = trimmed(c)
    if isinstance(dtype, LongType):
        return strict_bigint(text)
    if isinstance(dtype, DateType):
        return strict_date(text)
    if isinstance(dtype, BooleanType):
        return flexible_bool(text)
    return text


def conform(landed: DataFrame, schema: StructType) -> DataFrame:
    """Landed rows in ``schema`` order and types; a missing column is an analysis error."""
    return landed.select(*[conform_value(f.name, f.dataType).alias(f.name) for f in schema.fields])


def unfit_cells(landed: DataFrame, schema: StructType, keep: list[str]) -> DataFrame:
    """One row per landed cell of a typed (non-string) column that has text but conforms to NULL.

    Columns: ``keep``, ``column_name`` and ``raw_value`` (the landed text, untrimmed).
    """
    typed = [f for f in schema.fields if isinstance(f.dataType, (LongType, DateType, BooleanType))]
    cells = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("raw_value"),
                 (trimmed(f.name).isNotNull() & conform_value(f.name, f.dataType).isNull()).alias("bad"))
        for f in typed
    ])).alias("_cell")
    return (
        landed.select(*keep, cells)
        .where(F.col("_cell.bad"))
        .select(*keep, F.col("_cell.column_name").alias("column_name"),
                F.col("_cell.raw_value").alias("raw_value"))
    )
