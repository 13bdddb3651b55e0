"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes the full output
of the previous stage. All but the last return the columns of ``documents``; other columns are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.llm import mixing, near_duplicates, personal_data, queries
from cartflow.sources.scratch import new_scratch_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by their nearest labelled neighbours. Keep all if no example is toxic."""
    scored = queries.with_toxicity_scores(spark, docs.select(DOCUMENT_COLUMNS), sf_dir)
    return scored.filter(F.col("score") < queries.TOXICITY_THRESHOLD).select(
        DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per group of exact or near duplicates. Documents with no words are all kept."""
    groups = near_duplicates.group_near_duplicates(docs)
    return near_duplicates.drop_near_duplicates(docs.select(DOCUMENT_COLUMNS), groups)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. No documents are dropped, and text without PII is unchanged."""
    return _recompute_char_counts(personal_data.redact(docs.select(DOCUMENT_COLUMNS)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document appears once per epoch that uses any of its words."""
    doc_sizes = mixing.compute_document_sizes(docs)
    mixed = mixing.mix_sources(doc_sizes, queries.build_default_mixture(doc_sizes))
    return _recompute_char_counts(
        mixing.mixed_documents(docs.select(DOCUMENT_COLUMNS), mixed)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Documents repeated by mixing are packed once per copy."""
    return queries.build_packing_plan(docs)


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, passing data between them as Parquet in shared scratch storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}.parquet")
        docs = queries.read_table(spark, scratch_dir, name)
    return docs
