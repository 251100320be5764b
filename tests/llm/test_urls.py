"""Test rule-based URL filtering, and check the fallback character models against a reference implementation."""

import math
from collections import Counter, defaultdict

import pytest

from fieldmark.llm import urls
from fieldmark.llm.jobs import URL_RULES
from fieldmark.llm.urls import UrlRule, filter_urls
from fieldmark.validation import InputError
from tests.support import as_dicts, as_tuples

# Synthetic URLs mapped to their expected host, path and longest matching rule.
EXPECTED_URL_PARTS = {
    "https://WWW.Example.ORG/es/1?q=/x#y": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
    ),
    "http://example.org/en/15": ("example.org", "/en/15", "example.org/en/1"),
    "http://example.org/en/2": ("example.org", "/en/2", "org/"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/"),
    "http://example.org?to=/es/": ("example.org", "", None),
    "http://a.com:80/de/": ("a.com:80", "/de/", None),
    "x://É.com/de/?u=http://b.org/": ("É.com", "/de/", "com/de/"),
    "a.com/fr/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
    "http://com/fr/" + "long/" * 40_000: ("com", "/fr/" + "long/" * 40_000, "com/fr/"),
}


def log_likelihood(examples, text, order, min_context_count):
    def extract_ngrams(sequence):
        padded = "\x02" * (order - 1) + sequence + "\x03"
        return [
            ([padded[i - n : i] for n in range(order)], padded[i])
            for i in range(order - 1, len(padded))
        ]

    context_counts = defaultdict(Counter)
    for example in examples:
        for contexts, char in extract_ngrams(example):
            for context in contexts:
                context_counts[context][char] += 1
    log_prob = 0
    for contexts, char in extract_ngrams(text):
        prob = 1 / 70
        for counts in (
            context_counts[context]
            for context in contexts
            if context_counts[context].total() >= min_context_count
        ):
            prob = (counts[char] + len(counts) * prob) / (counts.total() + len(counts))
        log_prob += math.log(prob)
    return log_prob / (len(text) + 1)


def test_rule_matching_handles_edge_cases_duplicates_and_column_name_collisions(
    like_a_cluster, frame
):
    rows = [(url, "mine", "old", 1) for url in EXPECTED_URL_PARTS] * 2
    results = as_dicts(
        filter_urls(
            frame("url string, key string, Verdict string, spelling int", rows),
            URL_RULES,
        )
    )
    assert len(results) == len(rows) and {
        (row["key"], row["spelling"]) for row in results
    } == {("mine", 1)}
    verdict_by_rule = {rule.name: rule.verdict for rule in URL_RULES}
    for row in results:
        assert (row["host"], row["path"], row["rule"]) == EXPECTED_URL_PARTS[row["url"]]
        assert row["verdict"] == verdict_by_rule.get(
            row["rule"], "block" if row["p_block"] > 0.5 else "allow"
        )


def test_log_ratios_match_reference_witten_bell_models(frame):
    allowed = ["news.org/a", "news.org/ab", "wiki.org/b"]
    blocked = ["pills.com/buy", "pills.com/buy2"]
    examples = [(text, "allow") for text in allowed] + [
        (text, "block") for text in blocked
    ]
    context_counts = urls.count_contexts(
        frame("spelling string, label string", examples), 3, 2
    )
    texts = ["news.com/buy", "", "zzz", "pills.com/buy"]
    ratios = as_tuples(
        urls.log_ratios(
            frame("key int, spelling string", list(enumerate(texts))), context_counts, 3
        )
    )
    expected = [
        log_likelihood(blocked, text, 3, 2) - log_likelihood(allowed, text, 3, 2)
        for text in texts
    ]
    assert [ratio for _, ratio in ratios] == pytest.approx(expected, abs=1e-8)


def test_unmatched_urls_are_classified_like_similar_matched_urls(frame):
    templates = {
        "org": "http://library{}.{}/books/history",
        "biz": "http://win-casino{}.{}/free-bonus",
    }
    rows = [
        (template.format(n, tld),)
        for rule_tld, template in templates.items()
        for tld in (rule_tld, "net")
        for n in range(60)
    ]
    result_df = filter_urls(
        frame("url string", rows), [UrlRule("allow", "org"), UrlRule("block", "biz")]
    )
    unmatched = as_tuples(result_df.filter("rule IS NULL"), "url", "verdict", "p_block")
    assert len(unmatched) == 120
    assert all(
        ("casino" in url) == (verdict == "block") and abs(p - 0.5) > 0.2
        for url, verdict, p in unmatched
    )


def test_allows_all_urls_without_training_examples(frame):
    pages_df = frame("url string", [("http://a.net/",)])
    assert as_tuples(filter_urls(pages_df, []), "verdict", "p_block") == [
        ("allow", 0.5)
    ]
    assert filter_urls(pages_df.limit(0), URL_RULES).isEmpty()
    with pytest.raises(InputError, match="allow or block"):
        UrlRule("maybe", "org")
