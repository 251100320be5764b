"""Compute token ids and sentence boundaries using the ``tokenizers`` library."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fieldmark.llm.batches import (
    gather_lists,
    list_array,
    lengths_to_offsets,
    to_python_list,
    split_words,
)

# Sentence-ending punctuation plus any closing quotes and brackets, matched before whitespace or the end of the text.
_SENTENCE_END_PATTERN = "[.!?…。！？][\"')\\]»”’]*"

# Number of words to cache token ids for (about 40 bytes each). Once full, uncached words are re-encoded every time.
_WORD_CACHE_SIZE = 1_500_000
_WORDS_PER_CALL = 100

# Synthetic text used to detect whether a tokenizer is whitespace-sensitive.
_PROBE_TEXT = " It's  a\ttest,\n\nof 12 34 wörds.\r\x0b\x0c(Twice: a test) "


class SentenceTokenizer:
    """Encodes full texts without adding special tokens. Special token strings in the input are treated as plain text.

    If the tokenizer discards whitespace, each distinct word is encoded once and the per-word ids are concatenated.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        text_encoding, *word_encodings = self._tokenizer.encode_batch(
            [_PROBE_TEXT, *_PROBE_TEXT.split()], add_special_tokens=False
        )
        self._by_words = text_encoding.ids == [
            token_id for encoding in word_encodings for token_id in encoding.ids
        ]
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's token ids and the exclusive token offsets of its sentence ends. Texts must be non-null."""
        return (
            self._encode_by_words(texts)
            if self._by_words
            else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for text in to_python_list(texts):
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            sentence_ends = [
                match.end()
                for match in re.finditer(
                    rf"{_SENTENCE_END_PATTERN}(?!\S)", text, re.ASCII
                )
            ]
            token_ends = [stop for _, stop in encoding.offsets]
            yield np.array(encoding.ids, np.uint32), np.searchsorted(
                token_ends, sentence_ends, "right"
            )

    def _encode_by_words(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        vocabulary, codes, offsets = split_words(texts)
        ids, word_starts = gather_lists(
            self._ids_of(vocabulary.cast(pa.string())), codes
        )
        is_sentence_end = pc.match_substring_regex(
            vocabulary, f"{_SENTENCE_END_PATTERN}$"
        ).to_numpy(zero_copy_only=False)[codes]
        sentence_ends = word_starts[1:][is_sentence_end]
        token_offsets = word_starts[offsets].tolist()
        sentence_offsets = lengths_to_offsets(is_sentence_end)[offsets].tolist()
        for start, stop, sentence_start, sentence_stop in zip(
            token_offsets, token_offsets[1:], sentence_offsets, sentence_offsets[1:]
        ):
            yield ids[start:stop], sentence_ends[sentence_start:sentence_stop] - start

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for an array of distinct words, using the cache where possible."""
        # Build the hash table on the few requested words and probe it with the large cache; the reverse costs more.
        match_indices = pc.index_in(self._known_words, words)
        hits = match_indices.drop_null().to_numpy()
        misses = np.flatnonzero(np.bincount(hits, minlength=len(words)) == 0)
        new_words = words.take(misses)
        new_ids = self._encode_words(to_python_list(new_words))
        ids = pa.concat_arrays(
            [self._known_ids.filter(match_indices.is_valid()), new_ids]
        )
        if len(self._known_words) < _WORD_CACHE_SIZE:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return ids.take(np.argsort(np.concatenate([hits, misses])))

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words in batches, mapping tokens back to words by their start offsets."""
        word_starts = lengths_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words)) + 1
        )
        ids, token_starts = [], []
        for i in range(0, len(words), _WORDS_PER_CALL):
            batch_text, batch_offset = " ".join(words[i : i + _WORDS_PER_CALL]), int(
                word_starts[i]
            )
            encoding = self._tokenizer.encode(batch_text, add_special_tokens=False)
            ids += encoding.ids
            token_starts += [batch_offset + start for start, _ in encoding.offsets]
        return list_array(
            np.searchsorted(token_starts, word_starts - 1), np.array(ids, np.uint32)
        )
