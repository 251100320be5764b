"""Tests that the Bloom filter split preserves all rows and has no false negatives, even when saturated."""

import pytest

from fieldmark.llm.sieve import MAX_BLOOM_WORDS, split_by_bloom_filter
from tests.support import as_tuples


@pytest.mark.parametrize(
    "n_keys, max_words, most_passed",
    [(0, MAX_BLOOM_WORDS, 0), (500, MAX_BLOOM_WORDS, 600), (500, 1, 5000)],
)
def test_no_false_negatives_and_few_false_positives_until_saturated(
    frame, n_keys, max_words, most_passed
):
    rows = [(None,), *[(n,) for n in range(1, 5000)]]
    split_dfs = split_by_bloom_filter(
        frame("id bigint", rows), frame("id bigint", rows[:n_keys]), "id", max_words
    )
    candidates, non_matches = map(as_tuples, split_dfs)
    assert set(rows[:n_keys]) <= set(candidates) and len(candidates) <= most_passed
    assert len(candidates) + len(non_matches) == len(rows) and {
        *candidates,
        *non_matches,
    } == set(rows)
