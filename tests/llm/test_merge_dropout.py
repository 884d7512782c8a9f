import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from starflow.llm import merge_dropout
from starflow.llm.merge_dropout import PieceCodec, decode_pieces, encode_pieces
from starflow.llm.queries import sampled_pieces
from starflow.llm.vocabulary import PIECE_MODEL, get_tokenizer_path
from tests.comparing import create_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    create_docs_df,
    generate_prose,
    read_column_by_id,
)


@pytest.fixture(scope="module")
def codec():
    return PieceCodec()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))


def encode_texts(codec, texts, dropout):
    return codec.encode(pa.array(texts, pa.string()), np.arange(len(texts)), dropout)


@given(
    st.lists(st.text() | st.text(" \nthea▁", max_size=150), min_size=1), st.floats(0, 1)
)
@settings(deadline=None)
def test_encoding_is_lossless_and_matches_sentencepiece_without_dropout(
    codec, library, texts, dropout
):
    assert codec.decode(encode_texts(codec, texts, dropout)).to_pylist() == [
        t.encode() for t in texts
    ]
    texts_without_marker = [text.replace("▁", "") for text in texts]
    assert encode_texts(codec, texts_without_marker, 0).to_pylist() == library.encode(
        texts_without_marker
    )


def test_dropout_token_counts_match_sentencepiece_sampling(codec, library, small_data):
    texts = list(read_column_by_id(small_data, "documents", "text").values())
    assert encode_texts(codec, texts, 0).to_pylist() == library.encode(texts)
    for dropout in (0.1, 0.5, 1):
        expected = sum(
            map(len, library.encode(texts, enable_sampling=True, alpha=dropout))
        )
        assert len(encode_texts(codec, texts, dropout).flatten()) == pytest.approx(
            expected, rel=0.01
        )


def test_heap_and_vectorized_encoders_drop_the_same_merges(codec, monkeypatch):
    texts = [*EDGE_CASE_TEXTS, generate_prose(0, 2000)]
    vectorized_ids = encode_texts(codec, texts, 0.3)
    monkeypatch.setattr(merge_dropout, "_SHORT_WORD", 0)
    assert encode_texts(codec, texts, 0.3) == vectorized_ids


def test_edge_case_and_long_texts_round_trip(spark, codec):
    texts = [*EDGE_CASE_TEXTS, generate_prose(0, 50_000), "th" * 20_000, " " * 5000]
    rows = collect_sorted_by_id(
        decode_pieces(encode_pieces(documents(spark, texts), codec), codec)
    )
    assert [row.decoded for row in rows] == texts
    assert rows[0].ids is None and rows[1].ids == []


def test_segmentation_depends_only_on_seed_and_doc_id(spark, codec):
    docs = create_docs_df(
        spark, [(doc_id, generate_prose(0, 200)) for doc_id in (1, 1, 2)]
    )

    def collect_token_ids(df, seed):
        return [
            row.ids for row in collect_sorted_by_id(encode_pieces(df, codec, seed=seed))
        ]

    first_ids, duplicate_ids, other_ids = collect_token_ids(docs, 0)
    assert first_ids == duplicate_ids != other_ids
    assert (
        collect_token_ids(docs.repartition(5), 0)
        == [first_ids, duplicate_ids, other_ids]
        and collect_token_ids(docs, 1)[0] != first_ids
    )


def test_decode_handles_control_and_invalid_token_ids(spark, codec):
    lead_byte_id = 3 + 0xC3
    ids_df = create_df(
        spark,
        "ids array<int>",
        [([1, 2],), ([lead_byte_id],), ([-1],), ([10**6],), ([None],)],
    )
    assert [row.decoded for row in decode_pieces(ids_df, codec).collect()] == [
        "",
        "�",
        None,
        None,
        None,
    ]


def test_sampled_pieces_decode_to_original_texts(spark, small_data, library):
    rows = sampled_pieces(spark, small_data).collect()
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)
    decoded = {row.doc_id: library.decode(row.ids) for row in rows}
    assert decoded == read_column_by_id(small_data, "documents", "text")
