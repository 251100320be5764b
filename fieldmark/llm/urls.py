"""Rule-based URL filtering, with a fallback to the likelihood ratio of two character-level language models.

One variable-order Markov model is trained on the URLs that the rules allow, and another on those they block. Each URL
is scored by its mean log-likelihood ratio per character, which is calibrated on held-out, rule-labelled URLs.
Everything runs in Spark SQL.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    first,
    lit,
    log,
    lower,
    map_from_entries,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    rint,
    sort_array,
    struct,
    substring,
    try_element_at,
    when,
    xxhash64,
)

from fieldmark.functions import ColumnOrName
from fieldmark.llm.calibration import calibrate
from fieldmark.llm.columns import (
    ascii_lower,
    null_to_empty,
    stash_columns,
    restore_columns,
)
from fieldmark.operators.joins import lookup_join
from fieldmark.runtime import materialize
from fieldmark.validation import InputError

ALLOW, BLOCK = VERDICTS = ("allow", "block")

# The alphabet is printable ASCII without uppercase letters, plus an out-of-vocabulary token and an end token.
_START, _END, _OTHER = "\x02", "\x03", "\x1a"
_ALPHABET_SIZE = 70

# One fold of the rule-labelled URLs is held out from training and used for calibration.
_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in VERDICTS:
            raise InputError(
                f"a rule's verdict is allow or block, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        """The rule's display name, such as ``example.org/en/``."""
        return self.host + self.path


def extract_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty without ``://``."""
    return ascii_lower(regexp_extract(null_to_empty(url), "://([^/?#]*)", 1))


def extract_path(url: ColumnOrName) -> Column:
    """Extract the path, excluding the query string and fragment; empty without ``://``."""
    return regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    order: int = 4,
    min_context_count: int = 2,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Classify each row's ``url`` as allowed or blocked.

    Adds ``host``, ``path``, ``rule`` (the longest match, preferring block rules on ties, or null), ``log_ratio``,
    ``p_block`` and ``verdict``, overwriting existing columns with those names. The verdict comes from the matching
    rule; without one, a URL is blocked if ``p_block`` exceeds ``block_threshold``. A null URL or one without ``://``
    matches no rule and is scored as an empty string. Duplicate rows are all classified, but URLs are deduplicated
    for training. If no URL matches a rule, ``p_block`` is 0.5.
    """
    normalized_url = lower(
        regexp_replace(
            regexp_extract(null_to_empty("url"), "(?s)://(.*)", 1), "[^!-~]", _OTHER
        )
    )
    parsed = stash_columns(pages, "url").withColumns(
        {
            "host": extract_host("url"),
            "path": extract_path("url"),
            "spelling": normalized_url,
        }
    )
    parsed = parsed.withColumns(
        {"fitting": _longest_matching_rule(rules), "key": xxhash64("spelling")}
    )

    urls = materialize(
        parsed.groupBy("key", "spelling").agg(F.max("fitting.verdict").alias("label"))
    )
    is_holdout = pmod("key", lit(_CALIBRATION_FOLDS)) == 0
    labelled = urls.filter(col("label").isNotNull())
    contexts = materialize(
        count_contexts(labelled.filter(~is_holdout), order, min_context_count)
    )
    ratios = materialize(log_ratios(urls, contexts, order))
    holdout = (
        labelled.filter(is_holdout)
        .join(ratios, "key")
        .withColumn("blocked", col("label") == BLOCK)
    )
    p_block = calibrate(holdout, "log_ratio", "blocked").probability("log_ratio")

    verdict = coalesce(
        "fitting.verdict", when(p_block > block_threshold, BLOCK).otherwise(ALLOW)
    )
    classified = lookup_join(parsed, ratios, ["key"]).withColumns(
        {"rule": col("fitting.name"), "p_block": p_block, "verdict": verdict}
    )
    return restore_columns(
        classified, pages, "host", "path", "rule", "verdict", "log_ratio", "p_block"
    )


def count_contexts(
    examples: DataFrame, order: int, min_context_count: int
) -> DataFrame:
    """Train both models on ``spelling`` and ``label``, returning one row per context of up to ``order - 1`` characters.

    Each verdict has a struct of next-character ``counts``, their ``total`` and the number of distinct next characters
    (``kinds``). Contexts seen fewer than ``min_context_count`` times are pruned, so the order varies with the data.
    """
    ngram_counts = (
        examples.select("label", _explode_ngrams("spelling", order).alias("gram"))
        .groupBy("label", "gram")
        .count()
    )
    transitions = ngram_counts.select(
        "label",
        "count",
        right("gram", lit(1)).alias("next"),
        _explode_contexts("gram", order),
    )
    transition_counts = transitions.groupBy("context", "label", "next").agg(
        F.sum("count").alias("n")
    )
    counts = map_from_entries(collect_list(struct("next", "n")))
    stats = struct(
        counts.alias("counts"), F.sum("n").alias("total"), F.count("*").alias("kinds")
    )
    stats_by_label = (
        transition_counts.groupBy("context", "label")
        .agg(stats.alias("seen"))
        .filter(col("seen.total") >= min_context_count)
    )
    pivot_aggs = [
        first(when(col("label") == label, col("seen")), True).alias(label)
        for label in VERDICTS
    ]
    return stats_by_label.groupBy("context").agg(*pivot_aggs)


def log_ratios(urls: DataFrame, contexts: DataFrame, order: int) -> DataFrame:
    """For each ``key``, average log P(block) - log P(allow) over the characters of ``spelling`` and the end token.

    The models are evaluated once per distinct n-gram, and the fixed alphabet bounds the number of those.
    """
    ngrams = urls.select("key", _explode_ngrams("spelling", order).alias("gram"))
    ngram_contexts = (
        ngrams.select("gram")
        .distinct()
        .select("gram", _explode_contexts("gram", order))
    )
    stats = struct(
        F.length("context"), *[_context_stats(label).alias(label) for label in VERDICTS]
    )
    backoff_chains = lookup_join(
        materialize(ngram_contexts), contexts, ["context"]
    ).groupBy("gram")
    backoff_chains = backoff_chains.agg(sort_array(collect_list(stats)).alias("chain"))
    log_ratio = log(
        _witten_bell_probability(col("chain")[BLOCK])
        / _witten_bell_probability(col("chain")[ALLOW])
    )
    # Use fixed-point integers so the sum is deterministic regardless of task order.
    ngram_scores = materialize(
        backoff_chains.select("gram", rint(log_ratio * 1e9).cast("long").alias("nanos"))
    )
    scored = lookup_join(ngrams, ngram_scores, ["gram"])
    return scored.groupBy("key").agg(
        (F.sum("nanos") / F.count("*") / 1e9).alias("log_ratio")
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), "host")
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def _explode_ngrams(text_col: str, order: int) -> Column:
    """Explode text into padded n-grams of length ``order``: one per character and one for the end token."""
    padded = concat(lit(_START * (order - 1)), text_col, lit(_END))
    return explode(regexp_extract_all(padded, lit(f"(?=(.{{{order}}}))"), 1))


def _explode_contexts(ngram_col: str, order: int) -> Column:
    """Explode an n-gram into the contexts of its last character, from empty to longest."""
    return explode(
        array(
            *[substring(ngram_col, order - length, length) for length in range(order)]
        )
    ).alias("context")


def _context_stats(label: str) -> Column:
    stats = col(label)
    count = try_element_at(stats["counts"], right("gram", lit(1)))
    return struct(
        coalesce(count, lit(0)).alias("n"),
        stats["total"].alias("total"),
        stats["kinds"].alias("kinds"),
    )


def _witten_bell_probability(backoff_chain: Column) -> Column:
    """Apply Witten-Bell smoothing over a uniform base distribution; unseen contexts back off to the lower order."""

    def interpolate(lower_order_prob: Column, stats: Column) -> Column:
        return coalesce(
            (stats["n"] + stats["kinds"] * lower_order_prob)
            / (stats["total"] + stats["kinds"]),
            lower_order_prob,
        )

    return aggregate(backoff_chain, lit(1 / _ALPHABET_SIZE), interpolate)
