"""Split a corpus into shards: contiguous id ranges with roughly equal amounts of text.

Unlike Spark's sample-based range partitioning, the boundaries depend only on the data, so sharding is deterministic.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    split,
)

from fieldmark.llm.columns import bisect_right
from fieldmark.operators.ordering import with_running_totals
from fieldmark.runtime import materialize, scratch_scope

SHARD_BYTES = 4 << 20

# Caps the length of the boundary list. Shards grow past their target size rather than exceed this count.
MAX_SHARDS = 1 << 16


def compute_shard_boundaries(
    docs: DataFrame, shard_bytes: int = SHARD_BYTES
) -> list[int]:
    """Return the first ``doc_id`` of each shard in ascending order, based on cumulative text size."""
    size = F.sum(coalesce(octet_length("text"), lit(0)) + 1).alias("size")
    with scratch_scope(docs.sparkSession):
        sizes = materialize(
            docs.filter(col("doc_id").isNotNull()).groupBy("doc_id").agg(size)
        )
        total_bytes = sizes.agg(F.sum("size")).first()[0] or 0
        step = max(shard_bytes, math.ceil(total_bytes / MAX_SHARDS))
        running_totals = with_running_totals(sizes, [], ["doc_id"], {"through": "size"})
        boundaries = running_totals.groupBy(expr(f"(through - size) DIV {step}")).agg(
            F.min("doc_id").alias("doc_id")
        )
        return sorted(row.doc_id for row in boundaries.collect())


def id_array(ids: list[int]) -> Column:
    """Build a constant array column from a large list of ids, passing them to the JVM in a single call."""
    return array_remove(split(lit(" ".join(map(str, ids))), " "), "").cast(
        "array<bigint>"
    )


def assign_shard(doc_id: Column, boundaries: list[int]) -> Column:
    """Return the shard index for ``doc_id``. Null ids map to the first shard."""
    return bisect_right(id_array(boundaries[1:]), doc_id)
