"""Queries that run each operator with its production settings on the tables in a corpus folder.

The folder holds ``documents``, ``labels``, ``pages``, ``conversations`` and ``embeddings``, as ``<name>.parquet``.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.llm import mixing, packing, quality_rules, vector_search
from cartflow.llm.main_text import fit_block_labeller
from cartflow.llm.near_duplicates import group_near_duplicates
from cartflow.llm.personal_data import BASE_KINDS, find_personal_data
from cartflow.llm.quality_model import fit_quality_model
from cartflow.llm.toxicity import fit_toxicity_model
from cartflow.sources.scratch import materialize

TOXICITY_THRESHOLD = 0.3

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_GOOD_QUALITY_THRESHOLD = 0.5
_END_OF_DOCUMENT = 1
_SOURCE_WEIGHTS = (5, 2, 1)
_MIX_EPOCHS, _MAX_EPOCHS = 1.5, 2


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MiB unless the session already sets a limit. This does not affect results.

    Each batch is copied several times off-heap during transfer to a Python worker.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 8 << 20)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_small_batches(spark)
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def _is_in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def _quality_holdout_flag() -> Column:
    return _is_in_fold(1, 3).alias("held_out")


def _toxicity_holdout_flag() -> Column:
    return _is_in_fold(2, 4).alias("held_out")


def _read_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    return read_table(spark, folder, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute document quality metrics and apply rules calibrated to bound false rejections in every language."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    metrics = materialize(quality_rules.with_quality_counts(docs).drop("text"))
    results = quality_rules.apply_quality_rules(
        metrics,
        quality_rules.calibrate(metrics, _read_labels(spark, folder, "quality")),
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    broken_rules = F.array_join("broken_rules", ",").alias("broken_rules")
    return results.select("doc_id", *count_cols, "base_failed", "kept", broken_rules)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize every document and bin-pack its pieces into 4,096-token sequences."""
    return build_packing_plan(read_table(spark, folder, "documents"))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each document piece to a sequence. Token ids are reduced to a checksum before any shuffle."""
    pieces = packing.tokenize_and_split(
        docs, packing.word_tokenizer_file(), _END_OF_DOCUMENT, by_word=True
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document quality with a passage-level attention model, holding out a third of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality_model(
        docs, _read_labels(spark, folder, "quality").filter(~_quality_holdout_flag())
    )
    predicted = (
        (F.col("score") >= _GOOD_QUALITY_THRESHOLD).cast("int").alias("predicted")
    )
    return model.score(docs).select(
        "doc_id",
        _quality_holdout_flag(),
        "score",
        predicted,
        "n_passages",
        "key_passage",
    )


def mixed_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the sources by weight and count the words sampled from each document."""
    doc_sizes = mixing.compute_document_sizes(read_table(spark, folder, "documents"))
    mixture = build_default_mixture(doc_sizes)
    return mixing.words_taken(
        doc_sizes, mixing.mix_sources(doc_sizes, mixture), mixture
    )


def build_default_mixture(doc_sizes: DataFrame) -> mixing.Mixture:
    """Build a 1.5-epoch mixture with source weights cycling through 5, 2, 1 and at most two epochs per source."""
    sizes = mixing.collect_source_sizes(doc_sizes)
    weights = dict(zip(sizes, cycle(_SOURCE_WEIGHTS)))
    return mixing.Mixture(
        sizes,
        mixing.allocate_word_budget(
            sizes, weights, _MIX_EPOCHS * sum(sizes.values()), _MAX_EPOCHS
        ),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with Jaccard similarity of at least 0.75 on five-word shingles and flag one per group to keep."""
    return group_near_duplicates(read_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Detect PII in every document: email and IP addresses, and card, phone, account and social security numbers."""

    def serialize_spans(spans: Column | str) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    detections = find_personal_data(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    base_spans = F.filter("spans", lambda span: span["base"])
    digest = F.sha2(serialize_spans(base_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        digest,
        serialize_spans("spans").alias("spans"),
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page, removing boilerplate such as menus, adverts and comments."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    articles = fit_block_labeller(pages).extract(pages)
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document toxicity with a k-nearest-neighbour model, holding out a quarter of the labels."""
    scored = with_toxicity_scores(
        spark, read_table(spark, folder, "documents").select("doc_id", "text"), folder
    )
    return scored.select(
        "doc_id",
        _toxicity_holdout_flag(),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.array_join("terms", ",").alias("terms"),
        F.array_join(F.col("nearest.doc_id").cast("array<string>"), ",").alias(
            "nearest_examples"
        ),
    )


def with_toxicity_scores(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Fit a toxicity model on ``docs`` using the folder's non-holdout labels, then score all of ``docs``."""
    return fit_toxicity_model(
        docs, _read_labels(spark, folder, "toxic").filter(~_toxicity_holdout_flag())
    ).score(docs)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the exact top 20 other vectors by inner product for each embedding whose id is divisible by 20."""
    vectors = vector_search.quantise(read_table(spark, folder, "embeddings"), scale=64)
    return vector_search.search(
        vector_search.build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )
