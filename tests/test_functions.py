"""Test column functions on hand-picked values. The misspelled labels and malformed numbers are synthetic."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, corr, lit

from fieldmark.functions import chance, dates, labels, paths, ratios, text, vectors
from tests.awkward import name_of


@pytest.fixture
def apply(frame):
    def evaluate(column_fn, values, data_type="string"):
        return [
            row[0]
            for row in frame(f"x {data_type}", [(value,) for value in values])
            .select(column_fn("x"))
            .collect()
        ]

    return evaluate


def test_trimming_matches_python_strip(apply):
    values = [" a ", "\ta b\r\n", "\u00a0a\u3000", "\x1c\x85", "\u200ba", ""]
    assert apply(text.trimmed, values) == [value.strip() for value in values]


def test_finite_number_parses_only_finite_decimals(apply):
    assert apply(text.finite_number, [" -1.5\n", "+.5", "5.", "1E3", "1e-999"]) == [
        -1.5,
        0.5,
        5.0,
        1000.0,
        0.0,
    ]
    assert not any(
        apply(
            text.finite_number,
            ["1,5", "NaN", "inf", "1e999", "1d", "0x1p3", ".", "1e", "", None],
        )
    )


def test_rejects_long_non_numeric_strings_without_backtracking(apply):
    assert apply(text.decimal_number, ["1" * 200_000 + "x"]) == [None]


@pytest.mark.parametrize(
    "spelling, lenient, day_first, strict",
    [
        ("03/04/2020", date(2020, 4, 3), True, True),
        (" 3/4/2020\t10:30", date(2020, 4, 3), True, False),
        ("2020-4-3", date(2020, 4, 3), True, False),
        ("3-4-2020", date(2020, 4, 3), True, False),
        ("04/25/2020", date(2020, 4, 25), False, False),
        ("10/10/1582", date(1582, 10, 10), True, True),
        ("31/02/2020", None, False, False),
        ("3/4/20", None, False, False),
    ],
)
def test_date_parsers(apply, spelling, lenient, day_first, strict):
    assert apply(dates.lenient_date, [spelling]) == [lenient]
    assert apply(dates.day_first_date, [spelling]) == [lenient if day_first else None]
    assert apply(dates.strict_date, [spelling]) == [lenient if strict else None]


@pytest.mark.parametrize(
    "spellings, verdicts",
    [
        (["H", "hybrid", "híbrido", " Hybrid? ", "non hybrid"], "HHH"),
        (["N-H", "nao-hibrido", "não-hibrido", "nh", "", None], "NNN"),
        (["hibrido", "nao_hibrido", "NÃO HÍBRIDO", " h "], "HHN"),
        (["non-hybrid"], "NNH"),
        (["hýbrido"], "HNN"),
        (["hybr."], "NHH"),
    ],
)
def test_label_rules(apply, spellings, verdicts):
    for rule, expected in zip(
        (labels.DOWNLOAD_RULE, labels.PREPARE_RULE, labels.RECONCILE_RULE), verdicts
    ):
        assert set(apply(rule.classify, spellings)) == {
            labels.HYBRID if expected == "H" else labels.NON_HYBRID
        }


def test_custom_pattern_adds_hybrids_without_overriding_non_hybrid_labels(apply):
    classes = apply(
        lambda x: labels.DOWNLOAD_RULE.classify(x, "MESTIÇO|-"),
        ["mestiço", "N-H", "puro"],
    )
    assert classes == [labels.HYBRID, labels.NON_HYBRID, labels.NON_HYBRID]


def test_derives_names_from_paths(apply):
    assert apply(paths.stem, ["a/b.c/d.e.jpg", "a.b/c", "a/"]) == ["d.e", "c", ""]
    assert apply(paths.last_folder, ["a/b//", "b", "/"]) == ["b", "b", ""]
    assert apply(paths.source_tag, ["x/raw_Aurita Sul (cópia).csv"]) == [
        "aurita_sul_cpia"
    ]
    assert apply(lambda x: paths.hashed_photo_name(x, lit("ç")), ["u", None]) == [
        name_of("u", "ç"),
        None,
    ]


def test_softmax_and_cross_entropy_are_numerically_stable(apply):
    logits = [[800.0, -800.0], [3.0, 3.0]]
    assert apply(vectors.softmax, logits, "array<float>") == [[1.0, 0.0], [0.5, 0.5]]
    losses = apply(lambda x: vectors.cross_entropy(x, lit(1)), logits, "array<float>")
    assert losses == pytest.approx([1600, math.log(2)])
    assert apply(vectors.argmax, logits, "array<float>") == [0, 0]


@pytest.mark.parametrize("kind", ["array<float>", "array<double>"])
def test_all_finite(apply, kind):
    arrays = [
        [1.0, -3e38],
        [],
        None,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf],
        [0.0, -math.inf],
    ]
    assert apply(vectors.all_finite, arrays, kind) == [True] + [False] * 6


def test_one_hot(apply):
    assert apply(lambda x: vectors.one_hot(x, 3), [0, 2, None], "int") == [
        [1, 0, 0],
        [0, 0, 1],
        [0, 0, 0],
    ]


def test_percent_labels_round_half_to_even(apply):
    numerators = [100, 101, 125, 127, 2000]
    formatted = apply(
        lambda x: ratios.percent_label(col(x), lit(2000), 5), numerators, "bigint"
    )
    assert formatted == ["", "5.0%", "6.2%", "6.4%", "100.0%"]


def test_random_values_are_uniform_and_uncorrelated_across_seeds(spark):
    samples_df = spark.range(100_000).select(
        chance.uniform(1, "id").alias("a"), chance.uniform(2, "id").alias("b")
    )
    minimum, maximum, mean, correlation = samples_df.agg(
        F.min("a"), F.max("a"), avg("a"), corr("a", "b")
    ).first()
    assert 0 < minimum < 0.001 and 0.999 < maximum < 1
    assert abs(mean - 0.5) < 0.005 and abs(correlation) < 0.02
