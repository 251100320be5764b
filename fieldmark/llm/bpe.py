"""Byte-level BPE tokenization using the merge ranks from a ``.tiktoken`` file.

Texts are pre-tokenized into pieces with a regex, and merging is vectorized over each batch's distinct pieces: pieces
of similar length form the rows of a padded matrix, and each iteration merges every row's leftmost lowest-rank pair.
"""

import base64
import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from fieldmark import filesystem
from fieldmark.functions import ColumnOrName
from fieldmark.llm.batches import (
    gather_lists,
    list_array,
    lengths_to_offsets,
    to_python_list,
    slice_by_size,
    text_batches,
)
from fieldmark.validation import InputError

# Pre-tokenization pattern for GPT-2 style vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Padded matrix width of each length bucket. Merging a row is quadratic in its length, so longer pieces use a heap.
BUCKET_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512, 1024)

# Sentinel for padding and for the rank of a pair that is not in the vocabulary.
_NO_MERGE = np.iinfo(np.int32).max
_EMPTY_SLOT = -1
_FIBONACCI_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class BytePairCodec:
    """Column functions for BPE encoding and decoding. The vocabulary is broadcast once."""

    def __init__(
        self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
    ):
        table = build_merge_table(read_ranks(filesystem.read_bytes(spark, ranks_path)))
        self._merges = spark.sparkContext.broadcast(tuple(table))
        self._pattern = pattern

    def encode(self, text: ColumnOrName) -> Column:
        """Encode the full text as ``array<int>`` token ids, without special tokens. Null is treated as empty."""
        merges, pattern = self._merges, self._pattern

        @arrow_udf("array<int>")
        def encode_bpe(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                encode_texts(texts, pattern, MergeTable(*merges.value))
                for texts in text_batches(arrays)
            )

        return encode_bpe(text)

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids to bytes. Returns null if the array is null or contains a null or unknown id."""
        merges = self._merges

        @arrow_udf("binary")
        def decode_bpe(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokens = MergeTable(*merges.value).tokens
            return (
                decode_ids(batch, tokens)
                for array in arrays
                for batch in slice_by_size(array, array.value_lengths())
            )

        return decode_bpe(ids)

    def round_trip(self, text: ColumnOrName) -> Column:
        """Return a struct of token ``ids`` and their ``decoded`` bytes, using one Python worker instead of two."""
        merges, pattern = self._merges, self._pattern

        @arrow_udf("struct<ids: array<int>, decoded: binary>")
        def round_trip_bpe(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            table = MergeTable(*merges.value)
            for texts in text_batches(arrays):
                ids = encode_texts(texts, pattern, table)
                yield pa.StructArray.from_arrays(
                    [ids, decode_ids(ids, table.tokens)], ["ids", "decoded"]
                )

        return round_trip_bpe(text)


class MergeTable(NamedTuple):
    """BPE lookup tables: id to token, byte to id, and a hash table from an id pair to its merged id (its rank)."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    joined: np.ndarray

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each (left, right) pair using linear probing."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = _hash_to_slots(keys, len(self.pairs))
        slot_keys = self.pairs[slots]
        pending = np.flatnonzero((slot_keys != keys) & (slot_keys != _EMPTY_SLOT))
        while len(pending):
            slots[pending] = (slots[pending] + 1) % len(self.pairs)
            slot_keys = self.pairs[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys != _EMPTY_SLOT)]
        return self.joined[slots].reshape(left.shape)


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, content.splitlines()))
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise InputError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return ranks


def build_merge_table(ranks: dict[bytes, int]) -> MergeTable:
    """Build the merge table from every split of a token into two vocabulary tokens."""
    merges = {
        ranks[token[:split]] << 32 | ranks[token[split:]]: rank
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    }
    n_slots = 4 << len(merges).bit_length()
    pairs = np.full(n_slots, _EMPTY_SLOT, np.int64)
    merged_ids = np.full(n_slots, _NO_MERGE, np.int32)
    for (pair, rank), slot in zip(
        merges.items(),
        _hash_to_slots(np.array(list(merges), np.int64), n_slots).tolist(),
    ):
        while pairs[slot] != _EMPTY_SLOT:
            slot = (slot + 1) % n_slots
        pairs[slot], merged_ids[slot] = pair, rank
    id_to_token = {rank: token for token, rank in ranks.items()}
    tokens = pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary())
    return MergeTable(
        tokens,
        np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
        pairs,
        merged_ids,
    )


def encode_texts(texts: pa.Array, pattern: str, table: MergeTable) -> pa.ListArray:
    """Encode each text as a list of token ids. ``texts`` must not contain nulls."""
    pieces = pa.array(
        map(regex.compile(pattern).findall, to_python_list(texts)),
        pa.list_(pa.string()),
    )
    distinct = pieces.flatten().dictionary_encode()
    ids, offsets = gather_lists(
        merge_pieces(distinct.dictionary.cast(pa.binary()), table), distinct.indices
    )
    return list_array(offsets[pieces.offsets.to_numpy()], ids)


def merge_pieces(pieces: pa.Array, table: MergeTable) -> pa.ListArray:
    """Encode each byte string independently. Pieces that are already in the vocabulary skip merging."""
    lengths = pc.binary_length(pieces).to_numpy()
    offsets = lengths_to_offsets(lengths)
    # Each piece is merged in place, with its tokens right-padded to the original byte length.
    ids = table.byte_ids[np.frombuffer(b"".join(to_python_list(pieces)), np.uint8)]
    piece_ids = pc.index_in(pieces, table.tokens).fill_null(_NO_MERGE).to_numpy()
    is_token = (piece_ids != _NO_MERGE) & (lengths > 0)
    ids[np.repeat(is_token, lengths)] = _NO_MERGE
    ids[offsets[:-1][is_token]] = piece_ids[is_token]
    buckets = np.where(is_token, -1, np.searchsorted(BUCKET_WIDTHS, lengths))
    for bucket, width in enumerate(BUCKET_WIDTHS):
        rows = np.flatnonzero(buckets == bucket)
        mask = np.arange(width) < lengths[rows, None]
        positions = (offsets[rows, None] + np.arange(width))[mask]
        matrix = np.full(mask.shape, _NO_MERGE, np.int32)
        matrix[mask] = ids[positions]
        ids[positions] = _merge_rows(matrix, table)[mask]
    for row in np.flatnonzero(buckets == len(BUCKET_WIDTHS)):
        ids[offsets[row] : offsets[row + 1]] = _merge_long_piece(
            ids[offsets[row] : offsets[row + 1]], table
        )
    return list_array(
        lengths_to_offsets(ids != _NO_MERGE)[offsets], ids[ids != _NO_MERGE]
    )


def decode_ids(id_lists: pa.ListArray, vocabulary: pa.Array) -> pa.Array:
    """Decode each list of ids by concatenating the bytes of its tokens."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = vocabulary.take(pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary))))
    decoded = pc.binary_join(
        list_array(
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()), tokens
        ),
        b"",
    )
    return pc.if_else(id_lists.is_valid(), decoded, None)


def _hash_to_slots(pairs: np.ndarray, n_slots: int) -> np.ndarray:
    return (
        pairs.view(np.uint64) * _FIBONACCI_HASH_MULTIPLIER
        >> np.uint64(65 - n_slots.bit_length())
    ).view(np.int64)


def _merge_rows(matrix: np.ndarray, table: MergeTable) -> np.ndarray:
    """Apply BPE merges to every row until none remain. Each iteration drops one column and any finished rows."""
    result = np.full_like(matrix, _NO_MERGE)
    rows = np.arange(len(matrix))
    # Pad one column on each side so that every token has two neighbours.
    tokens = np.pad(matrix, ((0, 0), (1, 1)), constant_values=_NO_MERGE)
    ranks = table.rank(tokens[:, :-1], tokens[:, 1:])
    while len(rows):
        pos = ranks.argmin(axis=1)
        min_rank = ranks[np.arange(len(rows)), pos]
        active = min_rank != _NO_MERGE
        result[rows[~active], : tokens.shape[1] - 2] = tokens[~active, 1:-1]
        rows = rows[active]
        tokens = tokens[active]
        ranks = ranks[active]
        pos = pos[active]
        min_rank = min_rank[active]

        shift_mask = np.arange(ranks.shape[1]) > pos[:, None]
        tokens = np.where(shift_mask, tokens[:, 1:], tokens[:, :-1])
        ranks = np.where(shift_mask[:, :-1], ranks[:, 1:], ranks[:, :-1])
        row_idx = np.arange(len(rows))
        tokens[row_idx, pos] = min_rank
        ranks[row_idx, pos - 1] = table.rank(tokens[row_idx, pos - 1], min_rank)
        ranks[row_idx, pos] = table.rank(min_rank, tokens[row_idx, pos + 1])
    return result


def _merge_long_piece(ids: np.ndarray, table: MergeTable) -> list[int]:
    """Apply merges in the same order as ``_merge_rows``, in O(n log n), using a heap and a doubly linked list."""
    tokens = [_NO_MERGE, *ids.tolist(), _NO_MERGE]
    prev_pos = list(range(-1, len(tokens) - 1))
    next_pos = list(range(1, len(tokens) + 1))
    rank_cache: dict[tuple[int, int], int] = {}

    def rank_at(pos: int) -> int:
        pair = tokens[pos], tokens[next_pos[pos]]
        if pair not in rank_cache:
            rank_cache[pair] = table.rank(np.array(pair[:1]), np.array(pair[1:])).item()
        return rank_cache[pair]

    heap = [(rank_at(pos), pos) for pos in range(len(tokens) - 1)]
    heapq.heapify(heap)
    while heap[0][0] != _NO_MERGE:
        rank, pos = heapq.heappop(heap)
        if rank_at(pos) == rank:
            right_pos = next_pos[pos]
            tokens[pos], tokens[right_pos] = rank, _NO_MERGE
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for changed_pos in (prev_pos[pos], pos):
                if rank_at(changed_pos) != _NO_MERGE:
                    heapq.heappush(heap, (rank_at(changed_pos), changed_pos))
    return tokens[1:-1]
