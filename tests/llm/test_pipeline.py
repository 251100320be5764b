"""Tests that each pipeline stage applies its filter, retains clean documents, and handles edge-case tables."""

from pyspark.sql.functions import lit

import corpus_pipeline
from fieldmark.llm.tables import read_corpus_table
from fieldmark.runtime import materialize
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, write_corpus
from tests.llm.test_toxicity import generate_toxic_text
from tests.support import as_tuples


def test_each_stage_drops_only_targeted_documents_and_preserves_columns(
    spark, tmp_path
):
    clean_texts = [generate_text(n, 150) for n in range(100, 160)]
    texts_by_category = {
        "clean": [*clean_texts, generate_text(1, 50_000)],
        "toxicity": [generate_toxic_text(n) for n in range(20, 40)],
        "quality_rules": [
            *EDGE_CASE_TEXTS,
            generate_text(2, 200).upper(),
            "again and again " * 40,
        ],
        "near_duplicates": [
            clean_texts[0],
            clean_texts[1] + " and more",
            clean_texts[2].replace(" ", "\n"),
        ],
    }
    texts = [
        (text, category)
        for category, group in texts_by_category.items()
        for text in group
    ]
    rows = [(n, text, "en", category) for n, (text, category) in enumerate(texts)] + [
        (None, generate_text(3, 150), None, "clean")
    ]
    labels = [(n, 1, int(category == "toxicity")) for n, _, _, category in rows]
    corpus_dir = write_corpus(tmp_path, documents=[*rows, rows[5]], labels=labels)

    conflicting_columns = dict.fromkeys(
        ("score", "predicted", "kept", "n_words", "document", "shard", "_input_0"),
        lit("mine"),
    )
    docs_df = read_corpus_table(spark, corpus_dir, "documents").withColumns(
        conflicting_columns
    )
    expected, (*filters, (_, pack)) = as_tuples(docs_df), corpus_pipeline.STAGES
    for name, stage in filters:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        expected = [row for row in expected if row[3] != name]
        assert as_tuples(docs_df) == (
            list(dict.fromkeys(expected)) if name == "near_duplicates" else expected
        ), name
    assert as_tuples(
        pack(spark, docs_df, corpus_dir).filter("start = 0"), "doc_id"
    ) == as_tuples(docs_df, "doc_id")


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
