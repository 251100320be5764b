"""Arrow helpers for the text operators that run on executors."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Target bytes of text per batch. A task's working memory is a small multiple of this, or of the longest text.
BATCH_BYTES = 2 << 20


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: ``codes`` index into ``vocabulary``, and ``offsets`` mark where each text starts."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def slice_by_size(array: pa.Array, sizes: pa.Array) -> Iterator[pa.Array]:
    """Split an array into contiguous slices whose ``sizes`` sum to about ``BATCH_BYTES``."""
    cumulative_sizes = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(cumulative_sizes // BATCH_BYTES)) + 1),
        len(array),
    ]
    return (array[start:stop] for start, stop in zip(boundaries, boundaries[1:]))


def text_batches(arrays: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split string arrays into batches of about ``BATCH_BYTES``, in order, replacing nulls with empty strings."""
    return (
        texts.fill_null("")
        for array in arrays
        for texts in slice_by_size(array, pc.binary_length(array))
    )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    # Leading or trailing whitespace produces an empty string.
    non_empty = pc.binary_length(words).to_numpy() > 0
    offsets = lengths_to_offsets(non_empty)[
        lengths_to_offsets(word_lists.value_lengths().to_numpy())
    ]
    encoded = words.filter(non_empty).dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def to_python_list(array: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than ``to_pylist``."""
    return array.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets: the start of each list, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array from ``offsets`` and flat ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def gather_lists(
    lists: pa.ListArray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Take the lists at ``indices`` and return their flattened values and offsets."""
    selected = lists.take(indices)
    return selected.flatten().to_numpy(), lengths_to_offsets(
        selected.value_lengths().to_numpy()
    )


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema. Requires an active SparkSession, so call it on the driver."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of each record batch as tuples."""
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into record batches of about ``BATCH_BYTES``."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += sum(
            len(value) if isinstance(value, str | bytes) else 32 for value in row
        )
        if buffer_bytes >= BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema)
