"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "ba de ki lo mu na pe ri so tu wa ché".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "one two three four",
    "ONE two\tthree\nfour",
    "\N{GRINNING FACE} İstanbul ΟΔΟΣ e\N{COMBINING ACUTE ACCENT} no\N{NO-BREAK SPACE}break a\x00b \x1c <|endoftext|>",
    "same line\nsame line\n\n\n \nsame line\r\nsame line",
    "go go go go go go",
    "x" * 20_000,
]


def generate_text(seed: int, num_words: int = 80) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 10 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def make_near_duplicate(text: str, seed: int, num_edits: int) -> str:
    """Return a near duplicate of ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(2)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, "doc_id long, text string", enumerate(texts))


def make_labels_df(spark: SparkSession, labels: Iterable[int | None]) -> DataFrame:
    return table(spark, "doc_id long, label int", enumerate(labels))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's output and intermediate columns, plus a map with a dotted name."""
    extra_columns = dict.fromkeys([*names, "row", "count", "label"], F.lit("extra"))
    return df.withColumns(
        extra_columns | {"odd.name": F.create_map(F.lit("key"), F.lit(1))}
    )


def read_parquet_rows(directory: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(directory, f"{table_name}.parquet")).to_pylist()


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
