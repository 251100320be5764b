"""Near-duplicate detection: an exact Jaccard self-join of shingle sets using grouped prefix filtering.

1. Identical sets are deduplicated, and sets with too many shingles that occur in no other set are pruned.
2. The shingles of the remaining sets are sorted by ascending frequency. Similar sets must share a shingle in their
   prefixes. Sets with the same prefix and size are grouped, since no filter can distinguish them.
3. Pairs of groups are filtered by prefix, size and position, then expanded to their members and verified.

The result is the connected components, so a pair that is already connected need not be verified. Step 3 therefore
runs twice. The first pass compares each set only with a central set for each of its prefix shingles, which connects a
cluster of near duplicates with a linear number of pairs. The second pass verifies all remaining candidates between
different components, so no connection is missed. Shingles and sets are identified by 64-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fieldmark.functions import prevent_inlining
from fieldmark.llm.columns import stash_columns, restore_columns
from fieldmark.llm.components import connected_components
from fieldmark.llm.probes import summarize_shingle_set, count_shared_probes
from fieldmark.llm.shingles import shingle_set
from fieldmark.llm.sieve import split_by_bloom_filter
from fieldmark.operators.joins import (
    join_group_stats,
    lookup_join,
    prefilter_by_keys,
    salt_hot_keys,
)
from fieldmark.runtime import materialize, materialize_with_cleanup
from fieldmark.validation import InputError

# Pruning samples a fraction of the hash range equal to 1 - threshold plus this margin.
# A smaller margin shuffles less data but prunes fewer sets; the result is the same.
_PROBE_MARGIN = 0.2


@dataclass(frozen=True)
class SimilaritySettings:
    """Two documents match if the Jaccard similarity of their shingle sets is at least ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise InputError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    def reached(self, intersection_size: Column, union_size: Column) -> Column:
        """Check whether ``intersection_size / union_size`` meets the threshold, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return (
            intersection_size.cast("long") * ratio.denominator
            >= union_size.cast("long") * ratio.numerator
        )


def cluster_similar_documents(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A null or blank ``text`` matches nothing. Each row is compared by its own text even if its id is duplicated or
    null; ``component_id`` is null only if all ids in the component are. Other columns are ignored.
    """
    return materialize_with_cleanup(
        docs.sparkSession, lambda: _assign_clusters(docs, similarity)
    ).select(
        col("document.doc_id").alias("doc_id"),
        col("size").alias("n_shingles"),
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the smallest id in each component of ``cluster_similar_documents``, with all its columns.

    Ties between rows with the same ``doc_id`` and ``text`` are broken arbitrarily.
    """
    duplicates = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_duplicates(_assign_clusters(docs, similarity))
    )
    keyed_docs = (
        stash_columns(docs, "doc_id", "text")
        .withColumn("document", _identity())
        .drop("doc_id", "text")
    )
    candidates, non_duplicates = split_by_bloom_filter(
        keyed_docs, duplicates, "document"
    )
    deduplicated = candidates.dropDuplicates(["document"]).join(
        duplicates.filter("is_copy"), "document", "left_anti"
    )
    return restore_columns(non_duplicates.unionByName(deduplicated), docs)


def _find_duplicates(clustered: DataFrame) -> DataFrame:
    """Return the documents that have multiple rows or are near duplicates of another document (``is_copy``)."""
    is_copy = bool_or(col("document") != col("leader")).alias("is_copy")
    documents = clustered.groupBy("document").agg(is_copy, count("*").alias("n_rows"))
    return documents.filter(col("is_copy") | (col("n_rows") > 1)).drop("n_rows")


def _identity() -> Column:
    """Build a document key that distinguishes rows with duplicate or null ids by text, and sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    )


def _assign_clusters(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return each row's ``document``, ``size`` and ``leader``, the smallest document key in its component."""
    texts = docs.select(_identity().alias("document"), "text")
    summary_col = summarize_shingle_set(
        "text", similarity.shingle_words, 1 - similarity.threshold + _PROBE_MARGIN
    )
    summaries = materialize(
        texts.withColumn("probed", prevent_inlining(summary_col)).select(
            "document", "probed.*"
        )
    )
    sets = materialize(_select_candidate_sets(texts, summaries, similarity))
    members = materialize(_assign_prefix_groups(sets, similarity))

    initial_components = connected_components(
        _verify_pairs(_central_candidate_pairs(members, similarity), sets, similarity)
    )
    members = materialize(_with_components(members, initial_components))
    cross_component_edges = _verify_pairs(
        _cross_component_pairs(members, similarity), sets, similarity
    )
    components = connected_components(cross_component_edges.union(initial_components))

    return _with_representatives(
        materialize(
            _with_components(summaries.select("document", "set", "size"), components)
        )
    )


def _with_representatives(clustered: DataFrame) -> DataFrame:
    """Add each row's ``leader``. Only multi-row components are joined; singletons and empty documents use their own key."""
    representative = F.min("document").alias("leader")
    n_rows = count("*").alias("n_rows")
    components = (
        clustered.filter(col("size") > 0)
        .groupBy("component")
        .agg(representative, n_rows)
    )
    joined = join_group_stats(
        clustered, components.filter(col("n_rows") > 1).drop("n_rows"), ["component"]
    )
    return joined.select(
        "document", "size", coalesce("leader", "document").alias("leader")
    )


def _select_candidate_sets(
    texts: DataFrame, summaries: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Prune sets with too many unshared probes to meet the threshold, and compute the full shingle sets of the rest."""
    min_aggs = [F.min(name).alias(name) for name in ("document", "size", "n_probes")]
    distinct_sets = summaries.filter(col("size") > 0).groupBy("set").agg(*min_aggs)
    n_unshared = col("n_probes") - coalesce("n_shared", lit(0))
    is_candidate = similarity.reached(col("size") - n_unshared, col("size"))
    probe_counts = distinct_sets.join(count_shared_probes(summaries), "set", "left")
    candidates = materialize(
        probe_counts.filter(is_candidate).select("document", "set", "size")
    )
    prefiltered, _ = split_by_bloom_filter(texts, candidates, "document")
    candidate_texts = prefiltered.dropDuplicates(["document"]).join(
        candidates, "document"
    )
    return candidate_texts.select(
        "set", "size", shingle_set("text", similarity.shingle_words).alias("shingles")
    )


def _assign_prefix_groups(sets: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Compute the ``prefix`` and ``group`` of each set.

    Shingles unique to a set sort first and never match, so only their count matters; ``reach`` counts the rest.
    The prefix ends where the remaining shingles are too few to meet the threshold on their own.
    """
    occurrences = sets.select("set", explode("shingles").alias("shingle"))
    frequencies = materialize(
        occurrences.groupBy("shingle").count().filter(col("count") > 1)
    )
    sorted_by_frequency = sort_array(collect_list(struct("count", "shingle")))[
        "shingle"
    ]
    shared_shingles = lookup_join(
        occurrences, frequencies, ["shingle"], "inner"
    ).groupBy("set")
    shared_shingles = shared_shingles.agg(
        sorted_by_frequency.alias("shared"), count("*").alias("reach")
    ).join(sets.drop("shingles"), "set")
    size, max_overlap = col("size"), col("reach")
    prefix = F.filter(
        "shared", lambda _, idx: similarity.reached(max_overlap - idx, size)
    )
    prefixes = shared_shingles.filter(similarity.reached(max_overlap, size)).select(
        "set", "size", "reach", prefix.alias("prefix")
    )
    return prefixes.withColumn("group", xxhash64("size", "reach", "prefix"))


def _build_postings(members: DataFrame, *keys: str) -> DataFrame:
    """Group members by ``keys`` and emit one posting per prefix shingle, with ``reach`` counted from that shingle on."""
    groups = members.groupBy(*keys, "size", "reach", "prefix").agg(
        F.min("set").alias("first_set")
    )
    exploded = groups.select("*", posexplode("prefix").alias("at", "shingle"))
    return exploded.select(
        "shingle", *keys, "first_set", "size", (col("reach") - col("at")).alias("reach")
    )


def _passes_positional_filter(similarity: SimilaritySettings) -> Column:
    """Build the positional filter, which implies the size filter: overlap starts at the first shared shingle."""
    max_overlap = least("reach", "other.reach")
    return similarity.reached(
        max_overlap, col("size") + col("other.size") - max_overlap
    )


def _central_candidate_pairs(
    members: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Pair each set with the first set of its own group and of the central group of each of its prefix shingles.

    The central group has the smallest fraction of rarer shingles, so it is the least edited among near duplicates.
    """
    postings = materialize(_build_postings(members, "group"))
    central_group = F.max(
        struct(
            (col("reach") / col("size")).alias("share"), "first_set", "size", "reach"
        )
    )
    centres = postings.groupBy("shingle").agg(central_group.alias("other"))
    candidates = (
        lookup_join(postings, centres, ["shingle"])
        .filter(_passes_positional_filter(similarity))
        .select("group", "other.first_set")
    )
    target_sets = candidates.union(postings.select("group", "first_set")).distinct()
    pairs = _skew_join(members.select("group", "set"), target_sets, "group").filter(
        col("set") != col("first_set")
    )
    return pairs.select(col("set").alias("left"), col("first_set").alias("right"))


def _cross_component_postings(
    members: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Find the postings that could still connect two components, each with the ``largest`` component for its shingle.

    The smaller set of a similar pair passes the positional filter against its own size. A posting that fails against
    the smallest such set for its shingle cannot match there, so texts that only share a long passage are never paired.
    """
    postings = materialize(
        _build_postings(members, "group", "component").drop("first_set")
    )
    size, max_overlap = col("size"), col("reach")
    min_size = F.min(
        when(similarity.reached(max_overlap, 2 * size - max_overlap), size)
    ).alias("least_size")
    component_stats = postings.groupBy("shingle", "component").agg(
        count("*").alias("n_postings"), min_size
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.max(struct("n_postings", "component"))["component"].alias("largest"),
        F.min("least_size").alias("least_size"),
        count("*").alias("n_components"),
    )
    shared_postings = lookup_join(
        postings, shingle_stats.filter(col("n_components") > 1), ["shingle"], "inner"
    )
    is_candidate = similarity.reached(
        max_overlap, size + col("least_size") - max_overlap
    )
    return materialize(
        shared_postings.filter(is_candidate).select(*postings.columns, "largest")
    )


def _cross_component_pairs(
    members: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return all candidate pairs whose sets belong to different components.

    One side of the join excludes each shingle's largest component, so that component is never joined with itself.
    """
    postings = _cross_component_postings(members, similarity)
    component = col("component")
    in_largest = col("component") == col("largest")
    other_posting = struct("group", "component", "size", "reach").alias("other")
    candidates = _skew_join(
        postings,
        postings.filter(~in_largest).select("shingle", other_posting),
        "shingle",
    )
    candidates = candidates.filter(
        (in_largest | (component < col("other.component")))
        & _passes_positional_filter(similarity)
    )
    join_key = struct("group", "component")
    other_join_key = struct(
        col("other.group").alias("group"), col("other.component").alias("component")
    )
    pairs = candidates.select(
        join_key.alias("left_part"), other_join_key.alias("right_part")
    ).distinct()
    for side in ("left", "right"):
        pairs = pairs.join(
            members.select(join_key.alias(f"{side}_part"), col("set").alias(side)),
            f"{side}_part",
        )
    return pairs.select("left", "right")


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Keep the candidate pairs whose exact Jaccard similarity meets the threshold."""
    pairs = materialize(pairs)
    right_sets = prefilter_by_keys(
        sets, pairs.select(col("right").alias("set")), ["set"]
    )
    for side, table in (("left", sets), ("right", right_sets)):
        pairs = lookup_join(
            pairs,
            table.select(col("set").alias(side), col("shingles").alias(f"{side}_set")),
            [side],
        )
    overlap = col("shared")
    with_overlap = pairs.withColumn(
        "shared", prevent_inlining(F.size(array_intersect("left_set", "right_set")))
    )
    verified = with_overlap.filter(
        similarity.reached(overlap, F.size("left_set") + F.size("right_set") - overlap)
    )
    return verified.select("left", "right")


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``set``; a set with no edges forms its own component."""
    joined = lookup_join(df, components.withColumnRenamed("node", "set"), ["set"])
    return joined.withColumn("component", coalesce("component", "set"))


def _skew_join(skewed_df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Run a salted inner join in which a key may be hot in ``skewed_df`` and duplicated in ``other_df``."""
    skewed_df, other_df, join_keys = salt_hot_keys(skewed_df, other_df, [key])
    return skewed_df.join(other_df, join_keys).drop(*join_keys[1:])
