"""Pack documents into training sequences in id order, using minimum-cost split points.

Dynamic programming selects splits at document and sentence boundaries to minimize padding plus truncation
penalties. The corpus is partitioned into shards of consecutive documents that are packed independently, which
costs at most one partly filled sequence per shard. Texts are shuffled once and tokenized once.
"""

import itertools
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from fieldmark import filesystem
from fieldmark.llm.batches import ddl_to_arrow_schema, lengths_to_offsets, text_batches
from fieldmark.llm.shards import SHARD_BYTES, assign_shard, compute_shard_boundaries
from fieldmark.llm.tokenizing import SentenceTokenizer
from fieldmark.validation import InputError

PIECES_SCHEMA = """
    doc_id bigint, start bigint, length bigint, token_ids binary, doc_tokens bigint, sequence_id bigint, offset bigint
"""

# Shards with more tokens than this are packed in batches to bound task memory.
_TOKENS_PER_BATCH = 4 << 20
_SEQUENCES_PER_SHARD = 1 << 32


@dataclass(frozen=True)
class PackingRules:
    """Sequence length and split penalties, measured in padding tokens. Splits between documents have no penalty.

    A sentence longer than ``clause_tokens`` may also be split at multiples of that length, so any text can be packed.
    """

    window: int = 4096
    end_id: int = 2
    sentence_penalty: int = 16
    mid_sentence_penalty: int = 128
    clause_tokens: int = 128
    shard_bytes: int = SHARD_BYTES

    def __post_init__(self):
        if not 1 <= self.clause_tokens <= self.window:
            raise InputError("clause_tokens must lie between 1 and the window")


class _TokenizedDocument(NamedTuple):
    shard: int
    doc_id: int | None
    ids: np.ndarray
    sentence_ends: np.ndarray


def pack_documents(
    docs: DataFrame, tokenizer_path: str, rules: PackingRules = PackingRules()
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and return the packed document pieces as ``PIECES_SCHEMA`` rows.

    A piece holds ``length`` ids from ``start`` in its document, as little-endian 32-bit ``token_ids``, and begins at
    ``offset`` in its sequence. ``sequence_id`` increases with ``doc_id``, with gaps between shards. Null text is
    treated as empty. Every row is packed: null ids sort first, and rows with duplicate ids are ordered by text. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), "text")
    sharded = texts.withColumn(
        "shard",
        assign_shard(col("doc_id"), compute_shard_boundaries(texts, rules.shard_bytes)),
    )
    tokenizer_bc = spark.sparkContext.broadcast(
        {"definition": filesystem.read_text(spark, tokenizer_path)}
    )
    schema = ddl_to_arrow_schema(PIECES_SCHEMA)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A Python worker keeps its copy of a broadcast, so later tasks reuse the tokenizer's cache of encoded words.
        if "tokenizer" not in tokenizer_bc.value:
            tokenizer_bc.value["tokenizer"] = SentenceTokenizer(
                tokenizer_bc.value["definition"]
            )
        for shard, documents in itertools.groupby(
            _tokenize_documents(batches, tokenizer_bc.value["tokenizer"]),
            lambda doc: doc.shard,
        ):
            next_sequence_id = shard * _SEQUENCES_PER_SHARD
            for doc_batch in _batch_documents(documents):
                pieces = _split_into_pieces(doc_batch, next_sequence_id, rules)
                next_sequence_id = pieces["sequence_id"][-1] + 1
                yield pa.record_batch(pieces, schema)

    return (
        sharded.repartition("shard")
        .sortWithinPartitions("shard", "doc_id", "text")
        .mapInArrow(pack_partition, PIECES_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence, with its unpadded ``token_ids``, ``doc_ids`` and their ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    doc_ids = col("pieces.doc_id").alias("doc_ids")
    offsets = col("pieces.offset").alias("offsets")
    return sequences.select(
        "sequence_id", "n_tokens", token_ids.alias("token_ids"), doc_ids, offsets
    )


def find_optimal_splits(
    positions: list[int], penalties: list[int], window: int
) -> list[int]:
    """Select minimum-cost splits at most ``window`` apart from ascending ``positions``, including both endpoints.

    Padding is the total length of all windows minus the fixed token count, so each split costs a window plus its
    penalty. The best previous split is then a sliding-window minimum, which a monotonic queue gives in constant time.
    """
    backpointers = [0] * len(positions)
    queue = deque([(0, positions[0], 0)])
    for idx in range(1, len(positions)):
        position = positions[idx]
        while queue[0][1] < position - window:
            queue.popleft()
        cost, _, backpointers[idx] = queue[0]
        cost += window + penalties[idx]
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, idx))
    split_indices = [len(positions) - 1]
    while split_indices[-1]:
        split_indices.append(backpointers[split_indices[-1]])
    return [positions[idx] for idx in reversed(split_indices)]


def _tokenize_documents(
    batches: Iterator[pa.RecordBatch], tokenizer: SentenceTokenizer
) -> Iterator[_TokenizedDocument]:
    for batch in batches:
        encodings = itertools.chain.from_iterable(
            map(tokenizer.encode, text_batches([batch["text"]]))
        )
        for shard, doc_id, encoding in zip(
            batch["shard"].to_pylist(), batch["doc_id"].to_pylist(), encodings
        ):
            yield _TokenizedDocument(shard, doc_id, *encoding)


def _batch_documents(
    documents: Iterable[_TokenizedDocument],
) -> Iterator[list[_TokenizedDocument]]:
    batch, n_tokens = [], 0
    for document in documents:
        batch.append(document)
        # An empty document takes about as much memory as 64 tokens.
        n_tokens += len(document.ids) + 64
        if n_tokens >= _TOKENS_PER_BATCH:
            yield batch
            batch, n_tokens = [], 0
    if batch:
        yield batch


def _split_into_pieces(
    documents: list[_TokenizedDocument], first_sequence_id: int, rules: PackingRules
) -> dict:
    doc_starts = lengths_to_offsets(
        np.array([len(document.ids) + 1 for document in documents])
    )
    eos_token = np.array([rules.end_id], np.uint32)
    ids = np.concatenate(
        [part for document in documents for part in (document.ids, eos_token)]
    ).astype("<u4")
    sentence_ends = np.concatenate(
        [
            document.sentence_ends + start
            for document, start in zip(documents, doc_starts)
        ]
    )
    splits = np.array(
        find_optimal_splits(
            *_find_split_candidates(doc_starts, sentence_ends, rules), rules.window
        )
    )

    bounds = np.union1d(splits, doc_starts)
    starts = bounds[:-1]
    doc_indices, sequence_indices = (
        np.searchsorted(edges, starts, "right") - 1 for edges in (doc_starts, splits)
    )
    return {
        "doc_id": [documents[idx].doc_id for idx in doc_indices],
        "start": starts - doc_starts[doc_indices],
        "length": np.diff(bounds),
        "token_ids": [
            ids[start:stop].tobytes() for start, stop in zip(starts, bounds[1:])
        ],
        "doc_tokens": np.diff(doc_starts)[doc_indices],
        "sequence_id": first_sequence_id + sequence_indices,
        "offset": starts - splits[sequence_indices],
    }


def _find_split_candidates(
    doc_starts: np.ndarray, sentence_ends: np.ndarray, rules: PackingRules
) -> tuple[list, list]:
    """Return the allowed split positions and their penalties."""
    penalties = np.full(doc_starts[-1] + 1, -1, np.int32)
    penalties[sentence_ends] = rules.sentence_penalty
    # Never split between a document's last sentence and its EOS token.
    penalties[doc_starts[1:] - 1] = -1
    penalties[doc_starts] = 0
    positions = np.flatnonzero(penalties >= 0)
    for idx in np.flatnonzero(np.diff(positions) > rules.clause_tokens):
        penalties[
            positions[idx]
            + rules.clause_tokens : positions[idx + 1] : rules.clause_tokens
        ] = rules.mid_sentence_penalty
    positions = np.flatnonzero(penalties >= 0)
    return positions.tolist(), penalties[positions].tolist()
