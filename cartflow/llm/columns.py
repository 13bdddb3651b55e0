"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string. Nulls become empty, and invalid UTF-8 (found in crawled data) becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Array functions would otherwise recompute it per element."""
    return F.transform(F.array(value), body)[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, replacing any existing column with the same name."""
    field_names = df.select(struct_col).schema[0].dataType.names
    return df.withColumns({name: struct_col[name] for name in field_names})
