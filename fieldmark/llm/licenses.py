"""Licence detection: match notices and licence files to templates; other files inherit their directory's licence.

Passages and templates are sparse TF-IDF vectors of unigrams and bigrams, stored as one row per term, so cosine
similarity reduces to a join and a sum. Identical passages are deduplicated before matching. Everything runs in Spark
SQL, and only the passages, not the full texts, are shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    left,
    length,
    lit,
    log,
    lower,
    max_by,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from fieldmark.functions.paths import base_name
from fieldmark.llm.columns import let, null_to_empty, stash_columns, restore_columns
from fieldmark.llm.license_texts import TEMPLATES
from fieldmark.operators.joins import lookup_join
from fieldmark.runtime import materialize

# The SPDX value for a licence that could not be identified.
UNIDENTIFIED = "NOASSERTION"

_LICENSE_FILE_PATTERN = r"(?i)^(?:(?:un)?licen[sc]e|copying)(?:[-_][\w-]+(?:\.\d+)?)?(?:\.(?:txt|md|rst|lesser|mit))?\z"
# Every paragraph of a licence or notice contains at least one of these substrings.
_LICENSE_KEYWORDS = (
    "licens",
    "licenc",
    "rights reserved",
    "public domain",
    "cc0",
    "permission",
    "redistribut",
    "warrant",
)
# A line containing only whitespace and comment markers ends a paragraph.
_PARAGRAPH_BREAK_PATTERN = r"\n[ \t\r#*/;!%-]*+\n"
# Copyright notices are stripped before matching because the holder is irrelevant to the licence.
_COPYRIGHT_NOTICE_PATTERN = r"(?:copyright[ \t]*+(?:\(c\)|©|\d{4})|©)[^.\n]*+"


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Detect each file's licence from its ``repo``, ``path`` and ``text``, keeping all columns except ``text``.

    Adds ``license``; ``origin``, which is ``notice``, ``license_file`` or ``inherited``; ``license_path``, the file
    that declares the licence; and the ``similarity`` of that declaration to its template. All four overwrite existing
    columns of the same names, and are null if no licence applies.

    The full text is searched for notices. If there are several, the one with the greatest overlap with its template
    is used. A file without one inherits the best-matching licence file of its nearest enclosing directory in the same
    ``repo``. A licence file that matches no template is ``UNIDENTIFIED`` and still overrides those in ancestor
    directories. Ties go to the identifier and path that sort last.
    A null ``repo``, ``path`` or ``text`` is treated as empty, and duplicate rows are preserved.
    """
    path = concat_ws(
        "/",
        F.filter(
            split(null_to_empty("path"), "/"), lambda segment: ~segment.isin("", ".")
        ),
    )
    df = stash_columns(files, "repo", "path", "text", leave_out="text").withColumns(
        {
            "repo": null_to_empty("repo"),
            "path": path,
            "text": lower(null_to_empty("text")),
        }
    )
    df = df.withColumns(
        {
            "folder": _folder("path"),
            "is_license_file": base_name("path").rlike(_LICENSE_FILE_PATTERN),
        }
    )
    df = df.withColumn(
        "passages", _extract_candidate_passages(col("text"), col("is_license_file"))
    )
    scanned = materialize(df.drop("text").withColumn("key", xxhash64("passages")))

    weights = materialize(_template_weights(files.sparkSession, templates))
    matches = materialize(
        _find_best_matches(
            scanned.filter(size("passages") > 0), weights, min_similarity
        )
    )
    is_license_file = col("is_license_file")
    license_info = struct(
        "similarity", coalesce("matched", lit(UNIDENTIFIED)).alias("license"), "path"
    )
    declared_license = when(is_license_file | col("matched").isNotNull(), license_info)
    file_licenses = materialize(
        lookup_join(scanned.drop("passages"), matches, ["key"]).withColumn(
            "own", declared_license
        )
    )

    with_inherited = lookup_join(
        file_licenses,
        materialize(_inherit_directory_licenses(file_licenses)),
        ["repo", "folder"],
    )
    effective_license = coalesce("own", "inherited")
    origin = when(is_license_file, "license_file").when(
        col("own").isNotNull(), "notice"
    )
    result_columns = {
        "license": effective_license["license"],
        "origin": origin.when(col("inherited").isNotNull(), "inherited"),
        "license_path": effective_license["path"],
        "similarity": effective_license["similarity"],
    }
    return restore_columns(
        with_inherited.withColumns(result_columns), files, *result_columns
    )


def _folder(path: str) -> Column:
    """Return the path up to and including the last slash, or an empty string for the root directory."""
    return left(path, length(path) - length(base_name(path)))


def _has_license_keyword(text: Column) -> Column:
    return greatest(*[text.contains(keyword) for keyword in _LICENSE_KEYWORDS])


def _extract_candidate_passages(text: Column, is_license_file: Column) -> Column:
    """Extract lines and paragraphs with a keyword, those paragraphs concatenated, and the full text of a licence file."""
    lines = F.filter(split(text, "\n"), _has_license_keyword)
    paragraphs = F.filter(split(text, _PARAGRAPH_BREAK_PATTERN), _has_license_keyword)
    paragraph_passages = let(
        paragraphs, lambda matches: array_append(matches, concat_ws("\n", matches))
    )
    empty_array = array().cast("array<string>")
    notices = when(
        _has_license_keyword(text), concat(lines, paragraph_passages)
    ).otherwise(empty_array)
    return array_distinct(
        concat(notices, when(is_license_file, array(text)).otherwise(empty_array))
    )


def _term_weights(texts: DataFrame, key: str) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` per ``key`` for each unigram and bigram of the lowercase ``text``."""
    normalized = replace(
        regexp_replace("text", _COPYRIGHT_NOTICE_PATTERN, ""),
        lit("licenc"),
        lit("licens"),
    )
    words = col("words")
    bigrams = transform(
        words, lambda word, idx: concat(word, lit(" "), get(words, idx + 1))
    )
    tokenized = texts.select(
        key,
        regexp_extract_all(normalized, lit(r"\p{L}+|\d+(?:\.\d+)?"), 0).alias("words"),
    )
    terms = tokenized.select(
        key, explode(concat(words, array_compact(bigrams))).alias("term")
    )
    return terms.groupBy(key, "term").agg((1 + log(count("*"))).alias("tf"))


def _template_weights(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per ``term`` with its ``idf`` across licences and its weight in each L2-normalized template using it.

    The ``idf`` is scaled so that an out-of-vocabulary term would have 1. Each licence's SPDX tag is also a template.
    """
    template_texts = [
        (name, text)
        for name in templates
        for text in (*templates[name], f"SPDX-License-Identifier: {name}")
    ]
    literals = [
        struct(
            struct(lit(name).alias("license"), lit(idx).alias("number")),
            lit(text.lower()),
        )
        for idx, (name, text) in enumerate(template_texts)
    ]
    terms = _term_weights(
        spark.range(1).select(inline(array(*literals))).toDF("template", "text"),
        "template",
    )
    n_licenses = size(collect_set("template.license").over(Window.partitionBy("term")))
    idf = (1 + log((1 + len(templates)) / (1 + n_licenses))) / (
        1 + log(lit(1 + len(templates)))
    )
    weighted = terms.withColumn("idf", idf).withColumn("weight", col("tf") * col("idf"))
    normalized_weight = col("weight") / sqrt(
        F.sum(col("weight") ** 2).over(Window.partitionBy("template"))
    )
    postings = collect_list(struct("template", "unit")).alias("uses")
    return (
        weighted.withColumn("unit", normalized_weight)
        .groupBy("term", "idf")
        .agg(postings)
    )


def _find_best_matches(
    scanned: DataFrame, weights: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best ``matched`` licence and its ``similarity`` for each passage-list ``key`` that has a match."""
    passages = scanned.select("key", explode("passages").alias("text")).withColumn(
        "passage", xxhash64("text")
    )
    terms = materialize(
        _term_weights(passages.select("passage", "text").distinct(), "passage")
    )
    vectors = lookup_join(terms, weights, ["term"]).withColumn(
        "weight", col("tf") * coalesce("idf", lit(1.0))
    )
    norms = vectors.groupBy("passage").agg(
        sqrt(F.sum(col("weight") ** 2)).alias("norm")
    )
    dot_products = vectors.select("passage", "weight", inline("uses")).groupBy(
        "passage", "template"
    )
    dot_products = dot_products.agg(
        F.sum(col("weight") * col("unit")).alias("dot")
    ).join(norms, "passage")
    # Round away floating-point differences caused by summation order.
    similarity = F.round(col("dot") / col("norm"), 6).alias("similarity")
    overlap = F.round("dot", 6).alias("shared")
    closest_template = F.max(
        struct(similarity, col("template.license").alias("matched"), overlap)
    ).alias("closest")
    passage_matches = (
        dot_products.groupBy("passage")
        .agg(closest_template)
        .select("passage", "closest.*")
    )
    passage_matches = materialize(
        passage_matches.filter(col("similarity") >= min_similarity)
    )
    keyed_matches = lookup_join(
        passages.select("key", "passage").distinct(),
        passage_matches,
        ["passage"],
        "inner",
    )
    best_match = F.max(struct("shared", "matched", "similarity")).alias("strongest")
    return (
        keyed_matches.groupBy("key")
        .agg(best_match)
        .select("key", "strongest.matched", "strongest.similarity")
    )


def _inherit_directory_licenses(file_licenses: DataFrame) -> DataFrame:
    """Join each directory and its ancestors to the directories with a licence file, and keep the deepest match."""
    licensed_dirs = file_licenses.filter("is_license_file").groupBy(
        "repo", col("folder").alias("ancestor")
    )
    licensed_dirs = materialize(licensed_dirs.agg(F.max("own").alias("stated")))
    depths = explode(sequence(lit(0), regexp_count("folder", lit("/"))))
    ancestor_path = expr(
        "IF(depth = 0, '', substring_index(folder, '/', depth) || '/')"
    )
    levels = (
        file_licenses.select("repo", "folder").distinct().withColumn("depth", depths)
    )
    ancestor_licenses = lookup_join(
        levels.withColumn("ancestor", ancestor_path),
        licensed_dirs,
        ["repo", "ancestor"],
        "inner",
    )
    return ancestor_licenses.groupBy("repo", "folder").agg(
        max_by("stated", "depth").alias("inherited")
    )
