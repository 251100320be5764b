"""Tests that the vectorized BPE encoder matches tiktoken and that decoding restores the original text."""

import hashlib
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldmark.llm import bpe, jobs
from fieldmark.validation import InputError
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, get_tokenizer_path
from tests.support import as_tuples, get_physical_plan, read_stored_rows

ENGLISH = "byte_bpe_50k.tiktoken"
MULTILINGUAL = "byte_bpe_multi_50k.tiktoken"


def build_encoders(ranks):
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return reference_encoding.encode_ordinary, bpe.build_merge_table(ranks)


@cache
def stored_encoders(name):
    return build_encoders(bpe.read_ranks(Path(get_tokenizer_path(name)).read_bytes()))


def assert_encoding_matches_reference(texts, reference_encode, merge_table):
    assert bpe.encode_texts(
        pa.array(texts), bpe.SPLIT_PATTERN, merge_table
    ).to_pylist() == list(map(reference_encode, texts))


@pytest.mark.parametrize("name", [ENGLISH, MULTILINGUAL])
@settings(deadline=None)
@given(
    st.lists(
        st.text(
            st.characters(exclude_categories=["Cs", "Cn"])
            | st.sampled_from("ae'st \n\x1c0")
        ),
        min_size=1,
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_text(name, texts):
    assert_encoding_matches_reference(texts, *stored_encoders(name))


def test_encoding_matches_tiktoken_at_and_beyond_bucket_boundaries():
    rng = random.Random(0)
    lengths = [width + offset for width in bpe.BUCKET_WIDTHS for offset in (0, 1)] + [
        50_000
    ]
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for length in lengths
        for alphabet in ("a", "-=", "etaoinsh")
    ]
    assert_encoding_matches_reference(texts, *stored_encoders(ENGLISH))


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab", max_size=30), min_size=1),
)
def test_encoding_matches_tiktoken_for_arbitrary_merge_ranks(tokens, texts):
    vocabulary = [*[bytes([byte]) for byte in range(256)], *map(str.encode, tokens)]
    assert_encoding_matches_reference(
        texts + tokens,
        *build_encoders({token: rank for rank, token in enumerate(vocabulary)}),
    )


def test_edge_case_texts_round_trip_and_invalid_ids_decode_to_null(spark, frame):
    codec, (reference_encode, _) = bpe.BytePairCodec(
        spark, get_tokenizer_path(ENGLISH)
    ), stored_encoders(ENGLISH)
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 500_000), *EDGE_CASE_TEXTS]
    encoded_df = frame("n int, ids string", list(enumerate(texts))).withColumn(
        "ids", codec.encode("ids")
    )
    expected = [
        (n, reference_encode(text or ""), (text or "").encode())
        for n, text in enumerate(texts)
    ]
    assert as_tuples(encoded_df.withColumn("bytes", codec.decode("ids"))) == expected
    ids_df = frame(
        "ids array<int>",
        [([64, 65],), ([],), (None,), ([None],), ([-1],), ([64, 10**6],)],
    )
    assert [row[0] for row in ids_df.select(codec.decode("ids")).collect()] == [
        b"ab",
        b"",
        None,
        None,
        None,
        None,
    ]
    assert frame("text string", []).select(codec.encode("text")).collect() == []


def test_sample_document_digests_match_tiktoken(spark, sample_dir):
    reference_encode, _ = stored_encoders(ENGLISH)
    expected = []
    for row in read_stored_rows(sample_dir, "documents"):
        ids = reference_encode(row["text"])
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), row["text"])
        ]
        expected.append((row["doc_id"], len(ids), *digests))
    result_df = jobs.byte_pair_digests(spark, sample_dir)
    assert get_physical_plan(result_df).count(
        "encode_bpe"
    ) == 1 and "Exchange" not in get_physical_plan(result_df)
    assert as_tuples(result_df) == expected


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(InputError, match="256 bytes"):
        bpe.read_ranks(b"YQ== 0\n")
