"""Document fingerprints: bottom-k sketches of shingle hashes, as Spark SQL expressions.

A sketch is the sorted array of the ``k`` smallest distinct 64-bit hashes of a text's word shingles. For texts with
fewer than ``k`` shingles every hash is retained, so all metrics are exact. Otherwise the Jaccard estimate has a
standard error of at most 0.5 / sqrt(k), and the distinct count has a relative standard error of about 1 / sqrt(k).
Sketches that are compared or merged must use the same ``k`` and shingle size. A null sketch yields null metrics.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    array_union,
    asc_nulls_last,
    col,
    collect_list,
    conv,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from fieldmark.functions import ColumnOrName, as_column
from fieldmark.llm.columns import let, stash_columns, restore_columns, extract_words

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_LARGEST_HASH = 2**63 - 1


def compute_sketch(
    text: ColumnOrName, k: int = SKETCH_SIZE, shingle_size: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch of the full text, ignoring differences in case and whitespace.

    A text with fewer than ``shingle_size`` words yields one shingle. Null or blank text yields an empty sketch.
    """

    def hash_shingles(words: Column) -> Column:
        start_words = F.slice(
            words, 1, greatest(size(words) - shingle_size + 1, lit(1))
        )
        # Indexing past the end of a short text returns nulls, which xxhash64 ignores.
        return transform(
            start_words,
            lambda _, i: xxhash64(*[get(words, i + n) for n in range(shingle_size)]),
        )

    return F.slice(
        sort_array(array_distinct(let(extract_words(lower(text)), hash_shingles))), 1, k
    )


def with_fingerprints(
    docs: DataFrame, k: int = SKETCH_SIZE, shingle_size: int = SHINGLE_WORDS
) -> DataFrame:
    """Add the ``sketch`` and estimated ``distinct_shingles`` columns, computed from ``text``.

    Existing columns with these names are replaced. No shuffle is required, and duplicate rows are preserved.
    """
    df = stash_columns(docs, "text").withColumn(
        "sketch", compute_sketch("text", k, shingle_size)
    )
    df = df.withColumn("distinct_shingles", estimate_distinct_count("sketch", k))
    return restore_columns(df, docs, "sketch", "distinct_shingles")


def merged(left: ColumnOrName, right: ColumnOrName, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingle sets."""
    return F.slice(sort_array(array_union(left, right)), 1, k)


def merge_sketches(
    df: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Group by ``keys``, including null keys, and merge each group's ``sketch`` values, e.g. per document or source.

    Chunks that overlap by the shingle size minus one word merge to exactly the sketch of the full text. Null sketches
    are treated as empty. Each task emits only its ``k`` smallest hashes per key, so a key may have any number of rows.
    """
    hashes = df.select(
        struct(*keys).alias("key"), explode_outer("sketch").alias("hash")
    ).distinct()
    rank = row_number().over(Window.partitionBy("key").orderBy(asc_nulls_last("hash")))
    bottom_k = hashes.withColumn("rank", rank).filter(col("rank") <= k)
    return (
        bottom_k.groupBy("key")
        .agg(sort_array(collect_list("hash")).alias("sketch"))
        .select("key.*", "sketch")
    )


def estimate_jaccard(
    left: ColumnOrName, right: ColumnOrName, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets. Returns 1 if both are empty."""
    return _overlap_fraction(array_union(left, right), left, right, k)


def estimate_containment(
    query: ColumnOrName, reference: ColumnOrName, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of ``query`` shingles that also occur in ``reference``. Returns 1 if ``query`` is empty.

    Returns null if ``reference`` is so much larger that no ``query`` hash falls within the range its sketch covers.
    """
    return _overlap_fraction(as_column(query), query, reference, k)


def estimate_distinct_count(sketch: ColumnOrName, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles with the unbiased k-minimum-values (KMV) estimator."""
    normalized_kth = (get(sketch, k - 1).cast("double") + 2.0**63 + 1) / 2.0**64
    return when(array_size(sketch) < k, array_size(sketch).cast("double")).otherwise(
        (k - 1) / normalized_kth
    )


def sketch_to_hex(sketch: ColumnOrName) -> Column:
    """Serialize a sketch as 16 lowercase hex digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def sketch_from_hex(text: ColumnOrName) -> Column:
    """Deserialize a sketch produced by ``sketch_to_hex``."""
    return transform(
        regexp_extract_all(text, lit(".{16}"), 0),
        lambda chunk: conv(chunk, 16, -10).cast("long"),
    )


def _overlap_fraction(
    hashes: Column, left: ColumnOrName, right: ColumnOrName, k: int
) -> Column:
    """Return the fraction of ``hashes`` present in both sketches, within the hash range that both fully cover."""
    threshold = least(get(left, k - 1), get(right, k - 1), lit(_LARGEST_HASH))
    n_in_range = let(
        threshold,
        lambda max_hash: array_size(F.filter(hashes, lambda value: value <= max_hash)),
    )
    n_shared = array_size(array_intersect(left, right))
    return when(array_size(hashes) + n_shared == 0, 1.0).otherwise(
        try_divide(n_shared, n_in_range)
    )
