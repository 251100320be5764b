"""Tests that quality metrics match a pure Python implementation and that only low-quality documents are rejected."""

import math
import unicodedata
from collections import Counter

import pandas as pd
import pytest

from fieldmark.llm import jobs
from fieldmark.llm.quality import evaluate_quality, build_language_references
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, words
from tests.support import (
    as_dicts,
    as_tuples,
    assert_same_rows,
    get_physical_plan,
    read_stored_rows,
)

DOCS_SCHEMA = "doc_id bigint, text string, lang string, words int, kept int"

# Synthetic texts, deliberately degraded to fail the quality checks.
LOW_QUALITY_TEXTS = [
    generate_text(1, 200).upper(),
    generate_text(2, 200).replace(" ", "### "),
    generate_text(3, 400, ["qua", "quo", "qui", "quae"]),
]


def compute_base_counts(text):
    tokens = words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    lines = [line for line in (text or "").split("\n") if words(line)]
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens),
    }


def class_of(char):
    category = unicodedata.category(char)
    class_matches = [
        category in ("Ll", "Lo", "Lm") or category[0] == "M",
        not words(char),
        category in ("Lu", "Lt"),
        category[0] == "N",
    ]
    return [
        *class_matches,
        char in ".,;:'\"()-",
        char in "!?",
        char in "#*$%&|<>",
        True,
    ].index(True)


def jensen_shannon_distance(bin_indices, reference_probs):
    observed_probs = [
        bin_indices.count(n) / len(bin_indices) for n in range(len(reference_probs))
    ]
    return math.sqrt(
        sum(
            x * math.log2(2 * x / (p + q))
            for p, q in zip(observed_probs, reference_probs)
            for x in (p, q)
            if x
        )
        / 2
    )


def test_edge_case_metrics_are_exact_and_low_quality_duplicates_do_not_skew_reference(
    like_a_cluster, frame
):
    clean_texts = [generate_text(n, 60 + 20 * n) for n in range(10, 30)] + [
        generate_text(4, 100_000)
    ]
    edge_cases = [
        *EDGE_CASE_TEXTS,
        "a b c a b c d",
        "x x x x",
        "line\n\n \n \nline\nline\r\n<b>|",
        "so it goes " * 40,
    ]
    rows = [
        (n, text, "en", 1, 1)
        for n, text in enumerate(clean_texts + LOW_QUALITY_TEXTS + edge_cases)
    ] + [(99, LOW_QUALITY_TEXTS[0], "en", 1, 1)] * 20
    docs_df = frame(
        DOCS_SCHEMA,
        [
            *rows,
            (None, LOW_QUALITY_TEXTS[0], None, 1, 1),
            (100, clean_texts[0], "rare", 1, 1),
        ],
    )
    references_df = build_language_references(docs_df)
    (reference,), evaluated_rows = as_dicts(references_df), as_dicts(
        evaluate_quality(docs_df, references_df)
    )
    assert len(evaluated_rows) == len(rows) + 2
    for row in evaluated_rows:
        text = row["text"]
        assert row | compute_base_counts(text) | {"words": 1} == row
        assert row["kept"] == (text in clean_texts or row["lang"] is None)
        if row["lang"] == "en" and words(text):
            word_indices = [
                [*reference["common_words"], word].index(word) for word in words(text)
            ]
            assert row["word_distance"] == pytest.approx(
                jensen_shannon_distance(word_indices, reference["word_shares"])
            )
            assert row["char_distance"] == pytest.approx(
                jensen_shannon_distance(
                    list(map(class_of, text)), reference["char_shares"]
                )
            )
        else:
            assert row["word_distance"] is None


def test_sample_document_results_match_labels_without_shuffling_text(spark, sample_dir):
    result_df = jobs.quality_verdicts(spark, sample_dir)
    plan = get_physical_plan(result_df.where("kept AND n_repeat_words > 0"))
    assert (
        "Exchange hashpartitioning" not in plan
        and "Python" not in plan
        and plan.count("arrays_zip") == 1
    )
    rows = as_dicts(result_df)
    texts_by_id = {
        row["doc_id"]: row["text"] for row in read_stored_rows(sample_dir, "documents")
    }
    assert len(rows) == len(texts_by_id) and all(
        row | compute_base_counts(texts_by_id[row["doc_id"]]) == row for row in rows
    )
    labeled_pdf = pd.DataFrame(rows).merge(
        pd.DataFrame(read_stored_rows(sample_dir, "labels"))
    )
    pass_rates = labeled_pdf[~labeled_pdf.base_failed].groupby("quality").kept.mean()
    assert (
        pass_rates[1] >= 0.99
        and pass_rates[0] <= 0.05
        and not labeled_pdf[labeled_pdf.base_failed].kept.any()
    )


def test_counts_are_computed_once_for_references_and_evaluation(frame):
    texts = (
        [generate_text(n, 60 + 20 * n) for n in range(10, 30)]
        + LOW_QUALITY_TEXTS
        + list(EDGE_CASE_TEXTS)
    )
    docs_df = frame(
        DOCS_SCHEMA,
        [
            (n, text, lang, 1, 1)
            for n, text in enumerate(texts)
            for lang in ("en", None)
        ],
    )
    single_pass_df = evaluate_quality(docs_df)
    two_pass_df = evaluate_quality(docs_df, build_language_references(docs_df))
    uppercase_pattern = r"\p{Lu}"
    assert uppercase_pattern in get_physical_plan(
        two_pass_df
    ) and uppercase_pattern not in get_physical_plan(single_pass_df)
    assert_same_rows(single_pass_df, two_pass_df.toArrow())


def test_empty_input_returns_no_rows(frame):
    assert as_tuples(evaluate_quality(frame(DOCS_SCHEMA, []))) == []
