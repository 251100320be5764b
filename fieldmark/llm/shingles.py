"""Compute a text's set of word shingles as sorted 64-bit hashes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from fieldmark.functions import ColumnOrName
from fieldmark.llm.batches import (
    list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    to_python_list,
    split_words,
    text_batches,
)

# The two multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def shingle_set(text: ColumnOrName, shingle_size: int) -> Column:
    """Return the distinct shingle hashes of the full text after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words yields one shingle; a null or blank text yields none.
    """

    @arrow_udf("array<bigint>")
    def shingles(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (hash_shingles(texts, shingle_size) for texts in text_batches(arrays))

    return shingles(text)


def hash_shingles(texts: pa.Array, shingle_size: int) -> pa.ListArray:
    """Compute ``shingle_set`` for an Arrow array of non-null texts."""
    vocabulary, codes, offsets = split_words(pc.ascii_lower(texts))
    vocab_bytes = to_python_list(vocabulary.cast(pa.binary()))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[codes]
    text_indices = offsets_to_parent_indices(offsets)
    positions = np.arange(len(word_hashes))
    words_left = offsets[text_indices + 1] - positions
    hashes = word_hashes
    for shift in range(1, shingle_size):
        hashes = np.where(
            words_left > shift, mix64(hashes) + np.roll(word_hashes, -shift), hashes
        )

    is_start = (words_left >= shingle_size) | (positions == offsets[text_indices])
    hashes = hashes[is_start].view(np.int64)
    text_indices = text_indices[is_start]
    offsets = lengths_to_offsets(is_start)[offsets]
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:stop].sort()
    is_first_occurrence = np.ones(len(hashes), bool)
    is_first_occurrence[1:] = (hashes[1:] != hashes[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return list_array(
        lengths_to_offsets(is_first_occurrence)[offsets], hashes[is_first_occurrence]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values. It is bijective, so it introduces no collisions."""
    values = (values ^ values >> np.uint64(30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> np.uint64(27)) * _MIX_MULTIPLIERS[1]
    return values ^ values >> np.uint64(31)
