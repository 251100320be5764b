"""Count the shingles unique to each set using probes: the sample of its shingles within a slice of the hash range.

Probes are stored and shuffled as packed binary blocks. With one row per probe, the aggregation would cost more than
the entire join.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, explode

from fieldmark.functions import ColumnOrName
from fieldmark.llm.batches import (
    list_array,
    lengths_to_offsets,
    to_python_list,
    text_batches,
)
from fieldmark.llm.shingles import hash_shingles, mix64

# Approximate number of probes per batch and per hash bucket.
PROBES_PER_BATCH = 2_000_000

# Target number of sets per salted shingle within a batch. The last salt may get one extra set.
_SETS_PER_SALT = 2

# Number of leading set hash bits that determine the shard. Each shard is counted by a single task.
_SHARD_BITS = 12


def summarize_shingle_set(
    text: ColumnOrName, shingle_size: int, probe_fraction: float
) -> Column:
    """Summarize a text's ``shingle_set`` as a struct of ``set`` (its hash), ``size``, ``n_probes`` and packed ``probes``."""
    max_probe_hash = min(int(probe_fraction * 2**64), 2**64 - 1) - 2**63

    @arrow_udf("set bigint, size bigint, n_probes bigint, probes binary")
    def summarize(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _summarize_sets(hash_shingles(texts, shingle_size), max_probe_hash)
            for texts in text_batches(arrays)
        )

    return summarize(text)


def count_shared_probes(
    sets: DataFrame, probes_at_once: int = PROBES_PER_BATCH
) -> DataFrame:
    """Return each ``set`` that shares probes with another set, with the number of shared probes as ``n_shared``.

    ``sets`` holds the output of ``summarize_shingle_set``. The count is an upper bound: a set that appears in multiple
    rows may be overcounted.
    """
    n_buckets = (sets.agg(F.sum("n_probes")).first()[0] or 0) // probes_at_once + 1
    bucketize = partial(
        _bucket_probes, n_buckets=n_buckets, probes_at_once=probes_at_once
    )
    blocks = sets.select("set", "n_probes", "probes").mapInArrow(
        bucketize, "bucket int, shingles binary, sets binary"
    )
    shared = blocks.groupBy("bucket").applyInArrow(
        _find_sets_sharing_probes, "shard bigint, sets array<bigint>"
    )
    # A set's probes span many buckets, so aggregating before this shuffle would produce one row per set and bucket.
    exploded = shared.repartition("shard").select("shard", explode("sets").alias("set"))
    return (
        exploded.groupBy("shard", "set").agg(count("*").alias("n_shared")).drop("shard")
    )


def _summarize_sets(sets: pa.ListArray, max_probe_hash: int) -> pa.StructArray:
    shingles = sets.values.to_numpy()
    offsets = sets.offsets.to_numpy().astype(np.int64)
    is_probe = shingles <= max_probe_hash
    probe_offsets = lengths_to_offsets(is_probe)[offsets]
    fields = {
        "set": np.diff(
            lengths_to_offsets(mix64(shingles.view(np.uint64)).view(np.int64))[offsets]
        ),
        "size": np.diff(offsets),
        "n_probes": np.diff(probe_offsets),
        "probes": _pack_int64(probe_offsets, shingles[is_probe]),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _bucket_probes(
    batches: Iterator[pa.RecordBatch], n_buckets: int, probes_at_once: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, unique_indices = np.unique(batch["set"].to_numpy(), return_index=True)
        probe_ends = np.cumsum(batch["n_probes"].to_numpy()[unique_indices])
        for chunk in map(
            batch.take,
            np.split(
                unique_indices,
                np.flatnonzero(np.diff(probe_ends // probes_at_once)) + 1,
            ),
        ):
            shingles = _salt_hot_shingles(_unpack_int64(chunk["probes"]))
            set_hashes = np.repeat(
                chunk["set"].to_numpy(), chunk["n_probes"].to_numpy()
            )
            buckets = (shingles % n_buckets).astype(np.min_scalar_type(n_buckets))
            order, sizes = np.argsort(buckets, kind="stable"), np.bincount(buckets)
            nonempty = np.flatnonzero(sizes).astype(np.int32)
            blocks = [
                _pack_int64(lengths_to_offsets(sizes[nonempty]), values[order])
                for values in (shingles, set_hashes)
            ]
            yield pa.record_batch([nonempty, *blocks], ["bucket", "shingles", "sets"])


def _salt_hot_shingles(shingles: np.ndarray) -> np.ndarray:
    """Salt frequent shingles to avoid bucket skew. Occurrences form small groups, and all but the first are rehashed."""
    order = np.argsort(shingles)
    starts, lengths = _find_runs(shingles[order])
    rank = np.arange(len(order)) - np.repeat(starts, lengths)
    max_salt = np.repeat(np.maximum(lengths // _SETS_PER_SALT - 1, 0), lengths)
    salt = np.minimum(rank // _SETS_PER_SALT, max_salt).astype(np.uint64)
    salted = shingles.view(np.uint64).copy()
    salted_indices = order[salt > 0]
    salted[salted_indices] = mix64(mix64(salted[salted_indices]) + salt[salt > 0])
    return salted.view(np.int64)


def _find_sets_sharing_probes(blocks: pa.Table) -> pa.Table:
    """Emit a set's hash once per probe it shares with another set, grouped into one row per shard."""
    shingles = _unpack_int64(blocks["shingles"])
    order = np.argsort(shingles)
    set_hashes, (starts, lengths) = _unpack_int64(blocks["sets"])[order], _find_runs(
        shingles[order]
    )
    is_shared = np.minimum.reduceat(set_hashes, starts) < np.maximum.reduceat(
        set_hashes, starts
    )
    overlapping_sets = np.sort(set_hashes[np.repeat(is_shared, lengths)])
    shards = overlapping_sets >> (64 - _SHARD_BITS)
    shard_starts, sizes = _find_runs(shards)
    return pa.table(
        [shards[shard_starts], list_array(lengths_to_offsets(sizes), overlapping_sets)],
        ["shard", "sets"],
    )


def _find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(sorted_values))


def _pack_int64(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.array(offsets * values.itemsize, pa.int32()).buffers()[1],
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_int64(blocks: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(to_python_list(blocks)), np.int64)
