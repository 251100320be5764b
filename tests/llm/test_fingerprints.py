"""Tests that sketches are exact for short texts, approximate long texts closely, and merge losslessly."""

import pytest
from pyspark.sql.functions import lit

from fieldmark.llm import fingerprints
from fieldmark.llm.fingerprints import (
    estimate_containment,
    merge_sketches,
    estimate_jaccard,
    compute_sketch,
    with_fingerprints,
)
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, words
from tests.support import as_dicts, as_tuples, get_physical_plan


def shingles(text):
    tokens = words(text and text.lower())
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, min(len(tokens), 1)))
    }


def compute_similarities(frame, pairs):
    pairs_df = frame(
        "n int, a string, b string", [(n, *pair) for n, pair in enumerate(pairs)]
    )
    sketches_df = pairs_df.select(
        "n", compute_sketch("a").alias("a"), compute_sketch("b").alias("b")
    )
    similarities_df = sketches_df.select(
        "n",
        estimate_jaccard("a", "b").alias("r"),
        estimate_containment("a", "b").alias("c"),
    )
    return [row[1:] for row in as_tuples(similarities_df)]


def compute_exact_similarity(left, right):
    a, b = shingles(left), shingles(right)
    return len(a & b) / len(a | b) if a | b else 1, len(a & b) / len(a) if a else 1


def test_similarity_is_exact_for_short_and_edge_case_texts(frame):
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        generate_text(1, 100),
        generate_text(1, 100)[:300],
        generate_text(1, 100) + " " + generate_text(2, 20),
    ]
    pairs = [(left, right) for left in texts for right in texts]
    assert compute_similarities(frame, pairs) == [
        pytest.approx(compute_exact_similarity(*pair)) for pair in pairs
    ]


def test_similarity_estimates_are_unbiased_for_long_texts(frame):
    pairs = [
        [
            f"{generate_text(n, 3000)} {generate_text(n + 100 * k, 1000 * k)}"
            for k in (1, 2)
        ]
        for n in range(30)
    ]
    errors = [
        [
            estimate - exact
            for estimate, exact in zip(row, compute_exact_similarity(*pair))
        ]
        for row, pair in zip(compute_similarities(frame, pairs), pairs)
    ]
    for metric_errors in zip(*errors):
        assert (
            max(map(abs, metric_errors)) < 0.16
            and abs(sum(metric_errors) / len(metric_errors)) < 0.03
        )


def test_preserves_columns_and_adds_distinct_counts_without_shuffle(frame):
    texts = [None, "a b c d e " * 50, generate_text(3, 300_000)] * 2
    result_df = with_fingerprints(
        frame("text string, sketch int, words int", [(text, 0, 1) for text in texts])
    )
    assert result_df.columns == ["text", "words", "sketch", "distinct_shingles"]
    assert not any(
        operator in get_physical_plan(result_df) for operator in ("Exchange", "Python")
    )
    assert [row["distinct_shingles"] for row in as_dicts(result_df)] == [
        0,
        5,
        pytest.approx(300_000, rel=0.3),
    ] * 2
    assert with_fingerprints(frame("text string", [])).isEmpty()


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(
    like_a_cluster, frame
):
    tokens = words(generate_text(4, 5000))
    rows = [
        (None, " ".join(tokens[start : start + 104])) for start in range(0, 5000, 100)
    ]
    chunks_df = with_fingerprints(
        frame(
            "rank int, text string", [*rows, (1, " ".join(tokens)), (2, None)]
        ).repartition(4)
    )
    (_, merged_sketch), (_, full_sketch), (_, empty_sketch) = as_tuples(
        merge_sketches(chunks_df, ["rank"])
    )
    assert (
        merged_sketch == full_sketch and len(full_sketch) == 128 and empty_sketch == []
    )

    halves_df = frame(
        "a string, b string", [(" ".join(tokens[:2504]), " ".join(tokens[2500:]))]
    )
    merged_df = halves_df.select(
        fingerprints.merged(compute_sketch("a"), compute_sketch("b")).alias("sketch")
    )
    assert (
        merged_df.select(
            fingerprints.sketch_from_hex(fingerprints.sketch_to_hex("sketch"))
        ).first()[0]
        == full_sketch
    )
    assert (
        merged_df.select(
            estimate_jaccard("sketch", lit(None).cast("array<long>"))
        ).first()[0]
        is None
    )
