"""Encoding and decoding match the sentencepiece library."""

import os
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from jobsieve.llm.arrays import lengths_to_offsets
from jobsieve.llm.pieces import (
    DEFAULT_MODEL,
    decode_documents,
    encode_documents,
    load_model,
    token_digests,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    create_empty_documents,
    generate_text,
)
from tests.support import create_df, collect_records

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "▁",
    "\n",
    "\t",
    "<s>",
    "<0x41>",
    "the",
    "ing",
    "a",
    "é",
    "🦜",
    "\x00",
    "=",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_encode_matches_sentencepiece(library, texts):
    ids, offsets = load_model().encode(pa.array(texts, pa.string()), mark_ends=False)
    assert [
        sequence.tolist() for sequence in np.split(ids, offsets[1:-1])
    ] == library.encode(texts)


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 280) | st.sampled_from([198, 172, 28705])), min_size=1
    )
)
def test_decode_matches_sentencepiece(library, sequences):
    ids = np.array(
        [token_id for sequence in sequences for token_id in sequence], np.int32
    )
    decoded = load_model().decode(
        ids, lengths_to_offsets(np.array([len(s) for s in sequences]))
    )
    assert decoded.to_pylist() == [
        library.decode(sequence) or "" for sequence in sequences
    ]


@pytest.mark.parametrize("as_bytes", [False, True])
def test_round_trips_edge_case_and_very_long_texts(library, as_bytes):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 5000,
        "a" * 50_001,
        generate_text(rng, 9000).replace(" ", ""),
    ]
    texts += [generate_text(rng, 200_000), "twice", "twice"]
    encoded = encode_documents(documents(texts), load_model(), as_bytes=as_bytes)
    actual = collect_by_id(decode_documents(encoded, load_model()))
    assert len(actual) == len(texts)
    for doc_id, text in enumerate(texts):
        ids = (
            np.frombuffer(actual[doc_id]["ids"], "<u4")
            if as_bytes
            else actual[doc_id]["ids"]
        )
        assert list(ids) == library.encode(text or "", add_bos=True, add_eos=True)
        assert actual[doc_id]["text"] == (text or "")


def test_handles_null_and_out_of_range_ids_duplicate_rows_and_empty_input():
    encoded = create_df(
        [(1, None), (1, None), (None, [None, 272])], "doc_id bigint, ids array<int>"
    )
    decoded = collect_records(decode_documents(encoded, load_model()))
    assert [row["text"] for row in decoded] == ["", "", "the"]
    assert not collect_records(encode_documents(create_empty_documents(), load_model()))
    with pytest.raises(ValueError, match="ids must lie"):
        load_model().decode(np.array([32_000]), np.array([0, 1]))


def test_token_digests_match_sentencepiece_on_sample_documents(spark, samples, library):
    actual = collect_by_id(token_digests(spark, samples / "sf0.001"))
    for row in pq.read_table(samples / "sf0.001" / "documents.parquet").to_pylist():
        ids = library.encode(row["text"] or "", add_bos=True, add_eos=True)
        assert actual.pop(row["doc_id"]) == {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": sha256(np.array(ids, "<u4")).hexdigest(),
            "decoded_sha256": sha256(library.decode(ids).encode()).hexdigest(),
        }
    assert not actual
