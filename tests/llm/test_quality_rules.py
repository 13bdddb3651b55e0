import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from cartflow.llm import queries
from cartflow.llm.quality_rules import (
    COUNT_COLUMNS,
    binomial_p_value,
    calibrate,
    apply_quality_rules,
    with_quality_counts,
)
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_labels_df,
    generate_text,
    uses_python_udf,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)
from tests.support import values


def with_symbols(text: str, interval: int = 1) -> str:
    return " ".join(
        word + "###" * (i % interval == 0) for i, word in enumerate(text.split())
    )


def test_quality_counts_match_reference_on_edge_case_and_very_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e f a b c d e g #$ <|>",
        generate_text(1, 40_000) + " " + generate_text(1, 700),
    ]
    counts_df = with_quality_counts(
        with_conflicting_columns(make_documents_df(spark, texts), "n_words")
    )
    expected = [(i, *brute_force.text_counts(text)) for i, text in enumerate(texts)]
    assert values(counts_df, "doc_id", *COUNT_COLUMNS[:5]) == expected
    assert not uses_python_udf(counts_df)


def test_p_values_match_exact_binomial_cdf(spark):
    cases = [(0, 1), (0, 59), (1, 20), (3, 100), (30, 1000), (180, 4000), (200, 4000)]
    actual = table(
        spark,
        "events long, trials long",
        [*cases, (201, 4000), (4_999_000, 100_000_000)],
    )
    actual = values(
        actual.select(
            "*", binomial_p_value(F.col("events"), F.col("trials"), 0.05).alias("p")
        )
    )
    expected = [
        Fraction(sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n)
        for k, n in cases
    ]
    assert [row[2] for row in actual[:-1]] == pytest.approx(
        [*map(float, expected), 1], rel=1e-9
    )
    assert actual[-1][2] == pytest.approx(
        math.erfc(999.5 / math.sqrt(2 * 4_750_000)) / 2, rel=1e-3
    )


def test_thresholds_are_certified_per_stratum_from_its_own_labels(spark):
    rows = [
        (lang, 1, generate_text(seed))
        for seed, lang in enumerate(["en"] * 900 + [None] * 220 + ["rare"] * 15)
    ]
    rows += [
        (lang, 0, with_symbols(generate_text(seed)))
        for seed, lang in enumerate(["en"] * 100 + [None, "rare", "new"])
    ]
    rows += [("en", None, None), ("en", None, "too short")]
    docs_df = table(
        spark,
        "doc_id long, lang string, text string",
        ((i, row[0], row[2]) for i, row in enumerate(rows)),
    )
    counts_df = with_quality_counts(
        with_conflicting_columns(
            docs_df.union(docs_df.filter("doc_id = 0")),
            "kept",
            "stratum",
            "rung",
            "good",
        )
    )
    calibration = calibrate(counts_df, make_labels_df(spark, (row[1] for row in rows)))
    assert values(calibration.certified, "stratum.value", "rejected") == [
        ("en", 0),
        (None, 0),
    ]

    actual = values(apply_quality_rules(counts_df, calibration), "doc_id", "kept")
    expected = [
        (i, label == 1 or lang in ("rare", "new"))
        for i, (lang, label, _) in enumerate(rows)
    ]
    assert actual == [(0, True), *expected]


def test_false_rejection_rate_is_bounded_for_symbol_heavy_stratum(spark):
    rows = [("en", 1, generate_text(seed, 30)) for seed in range(300)]
    rows += [
        ("en", 0, with_symbols(generate_text(seed, 30), 3)) for seed in range(5000)
    ]
    rows += [
        ("code", 1, with_symbols(generate_text(seed, 30), 3)) for seed in range(160)
    ]
    docs_df = table(
        spark,
        "doc_id long, lang string, text string",
        ((i, row[0], row[2]) for i, row in enumerate(rows)),
    )
    counts_df = with_quality_counts(docs_df)
    result_df = apply_quality_rules(
        counts_df, calibrate(counts_df, make_labels_df(spark, (row[1] for row in rows)))
    )
    rejected_counts = dict(
        values(result_df.groupBy("lang").agg(F.count_if(~F.col("kept"))))
    )
    assert rejected_counts["en"] == 5000 and rejected_counts["code"] <= 0.05 * 160


@pytest.mark.parametrize("texts", [[], [None, with_symbols(generate_text(0))]])
def test_only_base_rules_apply_without_labels(spark, texts):
    counts_df = with_quality_counts(
        make_documents_df(spark, texts).withColumn("lang", F.lit("en"))
    )
    result_df = apply_quality_rules(
        counts_df, calibrate(counts_df, make_labels_df(spark, []))
    )
    assert (
        values(result_df, "doc_id", "base_failed", "kept")
        == [(0, True, False), (1, False, True)][: len(texts)]
    )


def test_quality_rule_verdicts_on_sample_corpus(spark, medium_shop):
    results_by_id = {
        row[0]: row for row in values(queries.quality_rule_verdicts(spark, medium_shop))
    }
    for doc in read_parquet_rows(medium_shop, "documents"):
        counts = brute_force.text_counts(doc["text"])
        assert results_by_id[doc["doc_id"]][1:7] == (
            *counts,
            counts[0] < 10 or 100 * counts[4] > 20 * counts[0],
        )
    high_quality_rows = [
        results_by_id[row["doc_id"]]
        for row in read_parquet_rows(medium_shop, "labels")
        if row["quality"] == 1
    ]
    assert sum(not row[6] and not row[7] for row in high_quality_rows) <= 0.01 * len(
        high_quality_rows
    )
