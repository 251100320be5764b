"""Quality rules based on how far a document's character and word distributions diverge from its language's reference.

``build_language_references`` learns reference distributions from a corpus, and ``evaluate_quality`` compares each
document against them using the Jensen-Shannon distance. Both use only Spark SQL, and neither shuffles document text
as long as the references are small enough to broadcast.
"""

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    get,
    length,
    lit,
    log2,
    median,
    regexp_replace,
    rint,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from fieldmark.llm.columns import (
    WORD_PATTERN,
    split_on_whitespace,
    let,
    null_to_empty,
    stash_columns,
    stashed_column,
    restore_columns,
    extract_words,
)
from fieldmark.operators.joins import lookup_join
from fieldmark.runtime import materialize, materialize_with_cleanup

# Most text is lowercase or caseless letters and whitespace; an explicit character list is the fastest way to match it.
_PLAIN_TEXT_PATTERN = f"[{string.ascii_lowercase} ]+"
_LETTERS_AND_SPACE_PATTERN = r"[\s\p{Ll}\p{Lo}\p{Lm}\p{M}]+"

# Character classes for the remaining characters.
_SYMBOLS = "#*$%&|<>"
_RARE_CHAR_CLASSES = (r"\p{Lu}\p{Lt}", r"\p{N}", ".,;:'\"()-", "!?", _SYMBOLS)
_N_CHAR_CLASSES = len(_RARE_CHAR_CLASSES) + 3

_COUNT_COLUMNS = (
    "n_words",
    "n_chars",
    "word_chars",
    "n_symbols",
    "char_counts",
    "word_counts",
)

RESULT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "char_distance",
    "word_distance",
)


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. Distances range from 0 for identical distributions to 1 for disjoint ones."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.2
    max_word_distance: float = 0.3
    common_words: int = 20
    min_reference_docs: int = 10


def build_language_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute the reference ``common_words``, ``word_shares`` and ``char_shares`` per ``lang`` from ``text``.

    Distinct texts with at least ``min_words`` words are weighted equally, and character proportions are medians, so
    neither junk nor heavily duplicated text skews a reference. Null languages and languages with too few qualifying
    texts get no reference.
    """
    docs = docs.select("lang", null_to_empty("text").alias("text")).filter(
        col("lang").isNotNull()
    )
    common_words = materialize(_find_common_words(docs, rules.common_words))
    return _compute_reference_distributions(
        _with_histograms(lookup_join(docs, common_words, ["lang"], "inner"), rules),
        common_words,
        rules,
    )


def _compute_reference_distributions(
    histograms: DataFrame, common_words: DataFrame, rules: QualityRules
) -> DataFrame:
    deduped = materialize(
        histograms.select(
            "lang", "n_words", "n_chars", "char_counts", "word_counts"
        ).distinct()
    )
    # Rounding bounds the number of distinct values the exact median has to hold in memory.
    char_shares = [
        median(rint(col("char_counts")[i] / col("n_chars") * 1e4))
        for i in range(_N_CHAR_CLASSES)
    ]
    word_bins = range(rules.common_words + 1)
    word_shares = [
        F.sum(rint(col("word_counts")[i] / col("n_words") * 1e4)) for i in word_bins
    ]
    lang_stats = (
        deduped.filter(col("n_words") >= max(rules.min_words, 1))
        .groupBy("lang")
        .agg(
            array(*char_shares).alias("chars"),
            array(*word_shares).alias("words"),
            F.count("*").alias("n_docs"),
        )
        .filter(col("n_docs") >= rules.min_reference_docs)
    )
    share_cols = _normalize_counts(col("words")).alias(
        "word_shares"
    ), _normalize_counts(col("chars")).alias("char_shares")
    return materialize(
        lang_stats.join(common_words, "lang").select(
            "lang", "common_words", *share_cols, "n_docs"
        )
    )


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add ``RESULT_COLUMNS``, computed from ``text`` and ``lang``, overwriting any columns with the same names.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line. ``n_repeat_words`` counts words
    covered by repeated word trigrams. ``base_failed`` flags texts that are too short (including null or empty ones) or
    too repetitive. ``kept`` additionally requires both distances to be within their thresholds, which are relaxed to
    allow for sampling noise in short texts. If the language has no reference, the distances are null and only the base
    checks apply.

    ``references`` must have been built with the same ``common_words`` setting. If omitted, they are built from
    ``docs``, which are materialized to a scratch table with their histograms so that each histogram is computed once.
    """
    df = _with_repetitions(_with_counts_and_references(docs, references, rules))
    n_words = col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    df = df.withColumns(
        {
            "base_failed": (n_words < rules.min_words) | too_repetitive,
            "char_distance": js_distance(
                _normalize_counts(col("char_counts")), col("char_shares")
            ),
            "word_distance": js_distance(
                _normalize_counts(col("word_counts")), col("word_shares")
            ),
        }
    )
    is_char_outlier = _exceeds_threshold(
        "char_distance", rules.max_char_distance, _N_CHAR_CLASSES, "n_chars"
    )
    is_word_outlier = _exceeds_threshold(
        "word_distance", rules.max_word_distance, rules.common_words + 1, "n_words"
    )
    return restore_columns(
        df.withColumn(
            "kept", ~(col("base_failed") | is_char_outlier | is_word_outlier)
        ),
        docs,
        *RESULT_COLUMNS,
    )


def js_distance(left: Column, right: Column) -> Column:
    """Compute the base-2 Jensen-Shannon distance between two probability arrays that each sum to 1."""

    def divergence_term(p: Column, q: Column) -> Column:
        return (
            sum(
                when(prob == 0, 0.0).otherwise(prob * log2(2 * prob / (p + q)))
                for prob in (p, q)
            )
            / 2
        )

    return sqrt(F.abs(_array_sum(zip_with(left, right, divergence_term))))


def _exceeds_threshold(
    distance_col: str, threshold: float, n_bins: int, sample_size_col: str
) -> Column:
    """Check whether the squared distance exceeds the squared threshold plus twice the expected sampling divergence."""
    sampling_divergence = try_divide(
        lit((n_bins - 1) / (8 * math.log(2))), col(sample_size_col)
    )
    return coalesce(
        col(distance_col) ** 2 > threshold**2 + 2 * sampling_divergence, lit(False)
    )


def _with_counts_and_references(
    docs: DataFrame, references: DataFrame | None, rules: QualityRules
) -> DataFrame:
    df, share_cols = stash_columns(docs, "text", "lang").withColumn(
        "text", null_to_empty("text")
    ), ("word_shares", "char_shares")
    if references is not None:
        return _with_histograms(
            lookup_join(
                df, references.select("lang", "common_words", *share_cols), ["lang"]
            ),
            rules,
        )
    has_lang = col("lang").isNotNull()
    common_words = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_common_words(df.filter(has_lang), rules.common_words),
    )
    histograms = _with_histograms(lookup_join(df, common_words, ["lang"]), rules)
    histograms = materialize(
        histograms.select(*df.drop("text").columns, *_COUNT_COLUMNS)
    )
    references = _compute_reference_distributions(
        histograms.filter(has_lang), common_words, rules
    )
    df = histograms.withColumn("text", null_to_empty(stashed_column(docs, "text")))
    return lookup_join(df, references.select("lang", *share_cols), ["lang"])


def _find_common_words(docs: DataFrame, top_k: int) -> DataFrame:
    counts = (
        docs.select("lang", explode(extract_words("text")).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    # Spark pushes the top-k limit down to each task before shuffling by language.
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    top_words = counts.withColumn("rank", rank).filter(col("rank") <= top_k)
    words_by_rank = sort_array(collect_list(struct("rank", "word")))["word"]
    return top_words.groupBy("lang").agg(words_by_rank.alias("common_words"))


def _with_histograms(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Add character class and common word histograms. The last bin of each counts everything else."""
    remaining_chars = regexp_replace(
        regexp_replace("text", _PLAIN_TEXT_PATTERN, ""), _LETTERS_AND_SPACE_PATTERN, ""
    )
    tokenized = docs.withColumns(
        {
            "parts": split_on_whitespace("text"),
            "rest": remaining_chars,
            "n_chars": length("text").cast("long"),
        }
    )
    hashed = tokenized.withColumn(
        "hashes", _hash_words(array_remove("parts", ""))
    ).withColumns(
        {
            "n_words": size("hashes").cast("long"),
            "word_chars": col("n_chars") - (size("parts") - 1),
            "n_symbols": _count_remaining_chars(_SYMBOLS),
        }
    )
    n_chars, n_words, word_chars = map(col, ("n_chars", "n_words", "word_chars"))
    class_counts = array(
        word_chars - length("rest"),
        n_chars - word_chars,
        *map(_count_remaining_chars, _RARE_CHAR_CLASSES),
    )
    common_hashes = [
        xxhash64(get("common_words", i)) for i in range(rules.common_words)
    ]
    word_counts = array(
        *[
            n_words - size(array_remove("hashes", word_hash))
            for word_hash in common_hashes
        ]
    ).cast("array<bigint>")
    # The ``let`` stops codegen from fusing the ``word_counts`` loops into one method that is too large for the JIT.
    counted = hashed.withColumns(
        {"classes": let(class_counts, lambda counts: counts), "uses": word_counts}
    )
    return counted.withColumns(
        {
            "char_counts": _append_remainder_bin("classes", n_chars),
            "word_counts": _append_remainder_bin("uses", n_words),
        }
    )


def _with_repetitions(docs: DataFrame) -> DataFrame:
    """Add the repetition metrics ``n_repeat_words`` and ``n_dup_lines``.

    Word trigrams are sorted so that duplicates are adjacent. A text's last two trigrams are null-padded and never match.
    """
    hashes = col("hashes")
    trigrams = col("windows")
    lines = col("lines")
    fields = ("first", "second", "third")
    shifted = [
        F.slice(hashes, start, size(hashes)).alias(field)
        for start, field in enumerate(fields, 1)
    ]
    zipped = arrays_zip(*shifted, sequence(lit(0), size(hashes)).alias("at"))

    def equals_previous(index: Column) -> Column:
        matches = [
            get(trigrams, index)[field] == get(trigrams, index - 1)[field]
            for field in fields
        ]
        return matches[2] & matches[1] & matches[0]

    def get_pair_positions(index: Column) -> Column:
        return array(
            *[
                trigrams[index - lag]["at"] + offset
                for lag in (0, 1)
                for offset in range(len(fields))
            ]
        )

    duplicate_indices = F.filter(sequence(lit(0), size(trigrams)), equals_previous)
    repeated_positions = array_distinct(
        flatten(transform(duplicate_indices, get_pair_positions))
    )
    lines_with_words = F.filter(
        split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    n_dup_lines = size(lines) - size(array_distinct(lines))
    hashed = docs.withColumn("hashes", _hash_words(extract_words("text")))
    return hashed.withColumns(
        {"windows": sort_array(zipped), "lines": lines_with_words}
    ).withColumns(
        {
            "n_repeat_words": size(repeated_positions).cast("long"),
            "n_dup_lines": n_dup_lines.cast("long"),
        }
    )


def _hash_words(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _count_remaining_chars(characters: str) -> Column:
    return length(regexp_replace("rest", f"[^{characters}]+", "")).cast("long")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _append_remainder_bin(counts_col: str, total: Column) -> Column:
    return array_append(counts_col, total - _array_sum(col(counts_col)).cast("long"))


def _normalize_counts(counts: Column) -> Column:
    return let(
        _array_sum(counts),
        lambda total: transform(counts, lambda count: try_divide(count, total)),
    )
