"""Test the Kneser-Ney language models and likelihood-ratio toxicity detection on held-out documents."""

import zlib

import numpy as np
import pandas as pd
import pytest

from fieldmark.llm import jobs
from fieldmark.llm.calibration import calibrate
from fieldmark.llm.kneser_ney import KneserNey, shared_base_distribution
from fieldmark.llm.toxicity import train_toxicity
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, write_corpus
from tests.support import (
    as_dicts,
    as_tuples,
    assert_same_rows,
    get_dataset_path,
    read_stored_rows,
)

DOCS = "doc_id bigint, text string"
LABELS = "doc_id bigint, toxic int"


def generate_toxic_text(seed, toxic_word="grobnik"):
    """Generate synthetic text with a fictional toxic word after every twenty words."""
    return " ".join(
        f"{generate_text(seed * 10 + n, 20)} {toxic_word}" for n in range(4)
    )


def test_bigram_probabilities_match_formula():
    # Vocabulary {0, 1, 2}: "0 1" occurs three times, "0 2" and "2 1" once each.
    model = KneserNey(np.array([1, 2, 7]), np.array([3, 1, 1]), 2, np.full(3, 1 / 3))
    continuation_probs = [0.5 / 3, 1.75 / 3, 0.75 / 3]
    probs_given_zero = [
        (count + 1.5 * prob) / 4
        for count, prob in zip((0, 2.25, 0.25), continuation_probs)
    ]
    assert model.probability(np.arange(6)) == pytest.approx(
        [*probs_given_zero, *continuation_probs]
    )


@pytest.mark.parametrize("n_grams", [0, 1, 60])
def test_probabilities_are_positive_and_sum_to_one_per_context(n_grams):
    grams, counts = np.unique(
        np.random.default_rng(1).integers(0, 5**3, n_grams), return_counts=True
    )
    probs = (
        KneserNey(grams, counts, 3, shared_base_distribution(grams, 5))
        .probability(np.arange(5**3))
        .reshape(-1, 5)
    )
    assert probs.min() > 0 and probs.sum(axis=1) == pytest.approx(1)


def test_calibration_recovers_logistic_curve(spark):
    df = spark.range(40_000).selectExpr("id / 10000 - 2 AS x")
    df = df.selectExpr("x", "rand(1) < 1 / (1 + exp(1 - 3 * x)) AS y")
    curve = calibrate(df, "x", "y")
    assert (curve.slope, curve.intercept) == pytest.approx((3, -1), abs=0.15)
    assert calibrate(df.selectExpr("-x AS x", "y"), "x", "y").slope == 0


def test_held_out_recall_is_high_and_false_positive_rate_is_low(spark):
    labels = pd.DataFrame(read_stored_rows(get_dataset_path("sf0.1"), "labels"))
    scored_pdf = jobs.toxicity_scores(spark, get_dataset_path("sf0.1")).toPandas()
    assert len(scored_pdf) == 10_000 and scored_pdf.score.between(0, 1).all()
    assert (scored_pdf.predicted == (scored_pdf.score >= 0.3)).all()
    assert list(scored_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scored_pdf.doc_id
    ]
    positive_rates = (
        scored_pdf[scored_pdf.held_out].merge(labels).groupby("toxic").predicted.mean()
    )
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.005


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    baseline = jobs.toxicity_scores(spark, sample_dir).toArrow()
    held_out_ids = {row["doc_id"] for row in as_dicts(baseline) if row["held_out"]}
    labels = [
        row | {"toxic": row["toxic"] ^ (row["doc_id"] in held_out_ids)}
        for row in read_stored_rows(sample_dir, "labels")
    ]
    relabeled_dir = write_corpus(
        tmp_path, documents=read_stored_rows(sample_dir, "documents"), labels=labels
    )
    assert_same_rows(jobs.toxicity_scores(spark, relabeled_dir), baseline)


def test_handles_edge_cases_rare_word_variants_and_duplicate_texts(
    like_a_cluster, frame
):
    duplicate_text = generate_toxic_text(999)
    texts = [generate_toxic_text(n, f"grobnik{n % 15}") for n in range(30)] + [
        duplicate_text
    ] * 200
    texts += [generate_text(-n, 80) for n in range(1, 120)]
    docs_df = frame(DOCS, [*enumerate(texts + EDGE_CASE_TEXTS), (None, "no id")])
    labels = [(n, int(n < 230)) for n in range(400)] + [(0, 0), (None, 1), (300, None)]
    model = train_toxicity(docs_df, frame(LABELS, labels))

    clean_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(5000, 200_000),
        duplicate_text.replace(" grobnik", ""),
    ]
    rows = [(text, 0, "x") for text in clean_texts] + [
        (generate_toxic_text(777, "GROBNIKS!"), 1, "x")
    ] * 2
    scored_df = model.score(frame("text string, toxic int, score string", rows))
    assert scored_df.columns == ["text", "toxic", "score", "predicted", "log_ratio"]
    assert (
        as_tuples(scored_df, "toxic", "predicted")
        == [(0, 0)] * len(clean_texts) + [(1, 1)] * 2
    )
    assert model.score(docs_df.limit(0)).isEmpty()


def test_predicts_non_toxic_when_a_training_class_is_missing(frame):
    docs_df = frame(DOCS, [(1, "some words"), (2, None)])
    for labels in ([], [(1, 1)]):
        assert (
            as_tuples(
                train_toxicity(docs_df, frame(LABELS, labels)).score(docs_df),
                "score",
                "predicted",
            )
            == [(0, 0)] * 2
        )
