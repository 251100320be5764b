"""Connected components by iterative, partition-local graph contraction."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, min_by

from fieldmark.llm.shingles import mix64
from fieldmark.operators.joins import lookup_join
from fieldmark.runtime import materialize

MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_at_once: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the (``left``, ``right``) edge list with a representative node as its ``component``.

    Each task contracts up to about ``links_at_once`` edges at a time into one root per local component. Roots that
    share a node are connected in the next, smaller graph. Roots are chosen by a reseeded hash in each iteration, so
    even long chains converge in a logarithmic number of iterations, and no task has to collect all the edges of a
    high-degree node. Iteration stops once the remaining edges fit in a single contraction.
    """
    levels = []
    edges = materialize(edges.select("left", "right"))
    while n_edges := edges.count():
        contract = partial(
            _find_local_roots, seed=len(levels), links_at_once=links_at_once
        )
        coalesced_edges = edges.coalesce(math.ceil(n_edges / links_at_once))
        roots = materialize(
            coalesced_edges.mapInArrow(contract, "node bigint, root bigint, lot bigint")
        )
        if n_edges <= links_at_once:
            levels.append(roots.select("node", col("root").alias("component")))
            break
        levels.append(
            materialize(
                roots.groupBy("node").agg(min_by("root", "lot").alias("component"))
            )
        )
        conflicts = roots.join(levels[-1], "node").filter(
            col("root") != col("component")
        )
        edges = materialize(
            conflicts.select(
                col("component").alias("left"), col("root").alias("right")
            ).distinct()
        )

    components = levels.pop() if levels else edges.toDF("node", "component")
    for level in reversed(levels):
        merged = lookup_join(
            level, components.toDF("component", "merged_into"), ["component"]
        )
        components = materialize(
            merged.select(
                "node", coalesce("merged_into", "component").alias("component")
            )
        )
    return components


def _find_local_roots(
    batches: Iterator[pa.RecordBatch], seed: int, links_at_once: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(
            np.column_stack([batch["left"].to_numpy(), batch["right"].to_numpy()])
        )
        n_edges += batch.num_rows
        if n_edges >= links_at_once:
            yield _contract_edges(np.concatenate(buffer), seed)
            buffer, n_edges = [], 0
    if n_edges:
        yield _contract_edges(np.concatenate(buffer), seed)


def _contract_edges(edges: np.ndarray, seed: int) -> pa.RecordBatch:
    """Run vectorized union-find with path compression, rooting each component at its lowest hash (``lot``)."""
    endpoint_hashes = mix64(mix64(edges.view(np.uint64)) + np.uint64(seed)).view(
        np.int64
    )
    node_hashes, first_indices, endpoints = np.unique(
        endpoint_hashes.ravel(), return_index=True, return_inverse=True
    )
    endpoints = endpoints.reshape(-1, 2)
    parents = np.arange(len(node_hashes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(parents, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(parents[parents], parents):
            parents = parents[parents]
        endpoints = parents[endpoints]
    nodes = edges.ravel()[first_indices]
    return pa.record_batch(
        {"node": nodes, "root": nodes[parents], "lot": node_hashes[parents]}
    )
