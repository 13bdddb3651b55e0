"""The insult and email address in this module are synthetic test data."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from cartflow.sources.scratch import materialize
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_near_duplicate,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import values

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = dict(
        enumerate(
            generate_text(seed) + " you snarfhead" * (seed % 4 == 0)
            for seed in range(200)
        )
    )
    # The first near-duplicate is filtered out as toxic, so deduplication should keep the second.
    texts |= {
        300: generate_text(300, 200) + " snarfhead you",
        301: generate_text(300, 200),
        302: make_near_duplicate(generate_text(300, 200), 1, 2),
    }
    texts |= {
        303: "write to jo@example.com today",
        304: None,
        305: "",
        306: EDGE_CASE_TEXTS[6],
        307: generate_text(307, 9000),
    }
    rows = [
        (doc_id, text, None, ["a", "b", None][doc_id % 3], None)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, None, int(doc_id % 4 == 0)) for doc_id in range(160)]
    table(spark, LABEL_SCHEMA, labels).write.parquet(f"{tmp_path}/labels.parquet")

    stage_dfs = [
        with_conflicting_columns(
            table(spark, DOCUMENT_SCHEMA, rows + rows[1:2]),
            "score",
            "kept",
            "size",
            "length",
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(tmp_path))))
    assert all(df.columns == corpus_pipeline.DOCUMENT_COLUMNS for df in stage_dfs[1:-1])
    non_toxic, deduplicated, redacted, mixed = (
        values(df, "doc_id", "text") for df in stage_dfs[1:-1]
    )

    assert dict(non_toxic) == {
        doc_id: text
        for doc_id, text in texts.items()
        if "snarfhead" not in (text or "")
    }
    assert deduplicated == [row for row in dict(non_toxic).items() if row[0] != 302]
    assert dict(redacted) == dict(deduplicated) | {303: "write to [EMAIL] today"}
    word_count, mixed_word_count = (
        sum(len((text or "").encode().split()) for _, text in docs)
        for docs in (redacted, mixed)
    )
    assert abs(mixed_word_count - 1.5 * word_count) <= 2
    copies_per_doc = Counter(doc_id for doc_id, _ in mixed)
    assert max(copies_per_doc.values()) == 2
    assert (
        Counter(
            doc_id for (doc_id,) in values(stage_dfs[-1].filter("piece = 0"), "doc_id")
        )
        == copies_per_doc
    )


def test_invalid_utf8_passes_through_all_stages(spark, tmp_path):
    # Deliberately include invalid UTF-8 bytes.
    text = F.concat(
        F.lit(generate_text(0, 3000).encode()), F.lit(b" 1 \xff\xc3 jo@example.com")
    ).cast("string")
    docs_df = table(spark, DOCUMENT_SCHEMA, [(1,)]).withColumn("text", text)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, LABEL_SCHEMA, [(1, 1, 0), (9, None, 1)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert values(
        corpus_pipeline.run(spark, str(tmp_path)).filter("piece = 0"), "doc_id"
    ) == [(1,), (1,)]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    table(spark, DOCUMENT_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, LABEL_SCHEMA, []).write.parquet(f"{tmp_path}/labels.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in packed_df.columns and packed_df.count() == 0
