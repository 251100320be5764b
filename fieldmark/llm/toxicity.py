"""Score toxicity with two Kneser-Ney language models, one trained on toxic text and one on non-toxic text.

The score is a text's calibrated per-word log-likelihood ratio. Rare terms are smoothed by pooling their counts. A word
gets its own vocabulary symbol only if the labels show that it discriminates between the classes. Otherwise it backs
off to its stem, and then to a single out-of-vocabulary symbol; a word's probability within that symbol is the same for
both classes and cancels out. Below the unigram level, both models back off to the same continuation counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    get,
    log,
    when,
    xxhash64,
)

from fieldmark.llm.batches import (
    EncodedWords,
    offsets_to_parent_indices,
    split_words,
    text_batches,
)
from fieldmark.llm.calibration import Calibration, calibrate
from fieldmark.llm.columns import null_to_empty, stash_columns, restore_columns
from fieldmark.llm.fingerprints import compute_sketch
from fieldmark.llm.kneser_ney import KneserNey, shared_base_distribution
from fieldmark.runtime import materialize, scratch_scope, short_lived_shuffles
from fieldmark.validation import InputError

TOXICITY_THRESHOLD = 0.3

# Reserved symbol ids that precede the vocabulary: start-of-text and out-of-vocabulary.
_START, _OTHER, _N_RESERVED = range(3)
_STEM_LENGTH = 5


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. The three ``max_*`` limits bound broadcast size; scoring always covers every text in full.

    At most ``max_examples`` labelled documents are sampled by id hash. A word or stem enters the vocabulary if its
    relative document frequency is at least ``min_lift`` times as high in toxic as in non-toxic documents, with a G
    statistic of at least ``min_evidence`` (10.83 corresponds to p = 0.001). The models keep the top ``max_symbols``
    terms and the ``max_ngrams`` most frequent n-grams.
    """

    order: int = 3
    min_lift: float = 5.0
    min_evidence: float = 10.83
    max_examples: int = 500_000
    max_symbols: int = 50_000
    max_ngrams: int = 2_000_000

    def __post_init__(self):
        if self.order < 2 or (self.max_symbols + _N_RESERVED) ** self.order >= 2**63:
            raise InputError(
                "order must be at least 2, and max_symbols to the power of order must fit 63 bits"
            )


@dataclass(frozen=True)
class NgramCounts:
    """Counts of each n-gram of ``vocabulary`` symbols in toxic and non-toxic (``ordinary``) text."""

    vocabulary: pa.Array
    order: int
    grams: np.ndarray
    toxic: np.ndarray
    ordinary: np.ndarray

    def log_ratio(self, text_col: str) -> Column:
        """Return the full text's toxic minus non-toxic log-likelihood per word, or 0 if it has no words."""

        @arrow_udf("double")
        def toxic_log_ratio(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            base_distribution = shared_base_distribution(
                self.grams, len(self.vocabulary) + _N_RESERVED
            )
            toxic_lm, nontoxic_lm = (
                KneserNey(self.grams, counts, self.order, base_distribution)
                for counts in (self.toxic, self.ordinary)
            )
            for words in map(split_words, text_batches(arrays)):
                ngrams = pa.array(
                    _encode_ngrams(words, self.vocabulary, self.order)
                ).dictionary_encode()
                unique_ngrams = ngrams.dictionary.to_numpy()
                log_ratios = np.log(
                    toxic_lm.probability(unique_ngrams)
                    / nontoxic_lm.probability(unique_ngrams)
                )
                lengths = np.diff(words.offsets)
                sums = np.bincount(
                    offsets_to_parent_indices(words.offsets),
                    log_ratios[ngrams.indices.to_numpy()],
                    len(lengths),
                )
                yield pa.array(sums / np.maximum(lengths, 1))

        return toxic_log_ratio(text_col)


@dataclass(frozen=True)
class ToxicityModel:
    """N-gram counts for both language models, and the calibration that maps their log ratio to a probability."""

    counts: NgramCounts
    calibration: Calibration

    def score(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Add ``score`` (0 to 1), ``predicted`` (1 if ``score >= threshold``) and ``log_ratio`` to every row.

        These depend only on ``text`` and overwrite any columns with the same names. A null or blank text scores 0.
        """
        df = stash_columns(docs, "text").withColumn(
            "log_ratio", self.counts.log_ratio("text")
        )
        has_words = null_to_empty("text").rlike(r"\S")
        df = df.withColumn(
            "score",
            when(has_words, self.calibration.probability("log_ratio")).otherwise(0.0),
        )
        df = df.withColumn("predicted", (col("score") >= threshold).cast("int"))
        return restore_columns(df, docs, "score", "predicted", "log_ratio")


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train a model on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Null ids and labels are ignored, and conflicting labels resolve to 1. Near-duplicates count once so that the model
    does not overfit to the wording of heavily duplicated text. If either class has no examples, every text scores 0.
    """
    spark = docs.sparkSession
    with scratch_scope(spark), short_lived_shuffles(spark):
        examples = materialize(
            _select_training_examples(docs, labels, settings.max_examples)
        )
        n_toxic, n_nontoxic = examples.agg(
            count_if("toxic"), count_if(~col("toxic"))
        ).first()
        if not n_toxic or not n_nontoxic:
            empty_counts = NgramCounts(
                pa.array([], pa.string()), settings.order, *np.zeros((3, 0), np.int64)
            )
            return ToxicityModel(empty_counts, Calibration(0.0, -np.inf))
        counts = _count_ngrams(
            examples,
            _select_toxic_vocabulary(examples, n_toxic, n_nontoxic, settings),
            settings,
        )
        scored = examples.withColumn("log_ratio", counts.log_ratio("text"))
        return ToxicityModel(counts, calibrate(scored, "log_ratio", "toxic"))


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled = docs.select("doc_id", null_to_empty("text").alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    fingerprinted = labelled.withColumn("family", get(compute_sketch("text", k=1), 0))
    return (
        fingerprinted.groupBy("family", "toxic")
        .agg(F.min("text").alias("text"))
        .select("toxic", "text")
    )


def _select_toxic_vocabulary(
    examples: DataFrame, n_toxic: int, n_nontoxic: int, settings: ToxicitySettings
) -> pa.Array:
    """Select the words and stems that are significantly overrepresented in toxic documents, by lift and G-test."""
    doc_freqs = _sum_by_class(
        examples.mapInArrow(
            _count_document_frequencies, "item string, is_toxic boolean, n bigint"
        )
    )
    toxic = col("toxic")
    nontoxic = col("ordinary")
    pooled_rate = (toxic + nontoxic) / (n_toxic + n_nontoxic)
    cells = [(toxic, n_toxic * pooled_rate), (nontoxic, n_nontoxic * pooled_rate)]
    cells += [
        (n_toxic - toxic, n_toxic * (1 - pooled_rate)),
        (n_nontoxic - nontoxic, n_nontoxic * (1 - pooled_rate)),
    ]
    g_stat = 2 * sum(
        when(observed > 0, observed * log(observed / expected)).otherwise(0)
        for observed, expected in cells
    )
    candidates = doc_freqs.filter(
        toxic / n_toxic >= settings.min_lift * nontoxic / n_nontoxic
    )
    top_terms = (
        candidates.filter(g_stat >= settings.min_evidence)
        .orderBy(g_stat.desc(), "item")
        .limit(settings.max_symbols)
    )
    return pa.array(sorted(row.item for row in top_terms.collect()), pa.string())


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for is_toxic, words in _words_by_class(batches):
        for terms in _words_and_stems(words.vocabulary):
            encoded = terms.dictionary_encode()
            n_terms = max(len(encoded.dictionary), 1)
            doc_term_keys = np.sort(
                offsets_to_parent_indices(words.offsets) * n_terms
                + encoded.indices.to_numpy()[words.codes]
            )
            unique_keys = doc_term_keys[np.diff(doc_term_keys, prepend=-1) > 0]
            yield _build_count_batch(
                encoded.dictionary, is_toxic, np.bincount(unique_keys % n_terms)
            )


def _count_ngrams(
    examples: DataFrame, vocabulary: pa.Array, settings: ToxicitySettings
) -> NgramCounts:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for is_toxic, words in _words_by_class(batches):
            ngrams, counts = np.unique(
                _encode_ngrams(words, vocabulary, settings.order), return_counts=True
            )
            yield _build_count_batch(ngrams, is_toxic, counts)

    counts = _sum_by_class(
        examples.mapInArrow(count_partition, "item bigint, is_toxic boolean, n bigint")
    )
    top_ngrams = counts.orderBy((col("toxic") + col("ordinary")).desc(), "item").limit(
        settings.max_ngrams
    )
    table = top_ngrams.toArrow().sort_by("item")
    return NgramCounts(
        vocabulary, settings.order, *[column.to_numpy() for column in table.columns]
    )


def _words_by_class(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[bool, EncodedWords]]:
    for batch in batches:
        for is_toxic in (False, True):
            for texts in text_batches(
                [batch["text"].filter(pc.equal(batch["toxic"], is_toxic))]
            ):
                yield is_toxic, split_words(texts)


def _build_count_batch(
    items: pa.Array | np.ndarray, is_toxic: bool, counts: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"item": items, "is_toxic": np.full(len(items), is_toxic), "n": counts}
    )


def _sum_by_class(counts: DataFrame) -> DataFrame:
    toxic_count = F.sum(col("n") * col("is_toxic").cast("int"))
    return counts.groupBy("item").agg(
        toxic_count.alias("toxic"), (F.sum("n") - toxic_count).alias("ordinary")
    )


def _words_and_stems(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return the words normalized to lowercase letters and digits, and their stems (a prefix followed by ``*``)."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.cast(pa.string())), r"[^\pL\pM\pN]+", ""
    )
    return normalized, pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(normalized, 0, _STEM_LENGTH), "*", ""
    )


def _encode_ngrams(words: EncodedWords, vocabulary: pa.Array, order: int) -> np.ndarray:
    """Encode the n-gram ending at each word as an integer, left-padding each text with start symbols."""
    vocab_indices = pc.coalesce(
        *[
            pc.index_in(terms, vocabulary)
            for terms in _words_and_stems(words.vocabulary)
        ]
    )
    symbols = (
        pc.add(vocab_indices, _N_RESERVED)
        .fill_null(_OTHER)
        .to_numpy()
        .astype(np.int64)[words.codes]
    )
    positions = (
        np.arange(len(symbols))
        - words.offsets[offsets_to_parent_indices(words.offsets)]
    )
    ngrams = symbols.copy()
    for lag in range(1, order):
        ngrams += (
            np.where(positions >= lag, np.roll(symbols, lag), _START)
            * (len(vocabulary) + _N_RESERVED) ** lag
        )
    return ngrams
