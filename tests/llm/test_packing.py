import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate, chain, combinations, permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starflow.llm.bins import best_fit_decreasing, improve_packing
from starflow.llm.byte_tokens import WordwiseTokenizer
from starflow.llm.packing import assemble_sequences, pack_documents
from starflow.llm.queries import packed_pieces
from starflow.llm.vocabulary import BYTE_TOKENIZER, get_tokenizer_path
from tests.comparing import physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    create_docs_df,
    generate_prose,
    read_column_by_id,
)

EDGE_CASE_FRAGMENTS = [*" \n\t\xa0\x85 　\x1c'sa1.é漢", "<|endoftext|>", "'ll", " the"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def wordwise(tokenizer):
    return WordwiseTokenizer(tokenizer.to_str())


def reference_pieces(tokenizer, texts, capacity):
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece_index, end in enumerate(sorted(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def validate_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total_length = accumulate(
            (piece.length for piece in pieces), initial=0
        )
        assert [
            piece.offset for piece in pieces
        ] == offsets and total_length <= capacity
    return sequences


@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=400)
def test_wordwise_ids_match_reference_tokenizer(tokenizer, wordwise, texts):
    ids, offsets = wordwise.encode(pa.array(texts))
    actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_tokenizers_agree_on_all_one_and_two_byte_characters(tokenizer, wordwise):
    text = "".join(f" {c}a{c}1{c}.{c}{c} {c}" for c in map(chr, range(0x800)))
    assert wordwise.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids


def test_local_search_uses_fewer_bins_than_best_fit():
    lengths = [5, 4, 4, 3, 2, 2]
    assert (
        len(best_fit_decreasing(lengths, 10)) == 3
        and len(improve_packing(best_fit_decreasing(lengths, 10), 10)) == 2
    )
    lengths = random.Random(0).choices(range(250, 500), k=3000)
    initial_bins = best_fit_decreasing(lengths, 1024)
    assert len(improve_packing(initial_bins, 1024)) < 0.97 * len(initial_bins)


@given(st.lists(st.integers(1, 30), max_size=25))
@settings(deadline=None, max_examples=300)
def test_local_search_reaches_local_optimum(lengths):
    bins = improve_packing([[length] for length in lengths], 30)
    assert sorted(chain.from_iterable(bins)) == sorted(lengths)
    assert all(0 < sum(items) <= 30 for items in bins)
    for target_bin, source_bin in permutations(bins, 2):
        for num_removed, num_added in ((0, 1), (1, 1), (1, 2), (2, 1)):
            gains = {
                sum(b) - sum(a)
                for a in combinations(target_bin, num_removed)
                for b in combinations(source_bin, num_added)
            }
            assert not any(
                gain > 0 and sum(source_bin) < sum(target_bin) + gain <= 30
                for gain in gains
            )


def test_packs_edge_case_long_and_duplicate_texts_across_pools(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 5000),
        *["same text"] * 40,
        " a" * 63,
        " a" * 64,
        " a" * 127,
    ]
    docs = documents(spark, texts)
    pieces_df = pack_documents(docs, capacity=64, pool_bytes=20_000)
    rows = pieces_df.collect()
    assert sorted(row[:5] for row in rows) == list(
        reference_pieces(tokenizer, enumerate(texts), 64)
    )
    sequences = validate_sequences(rows, 64)
    assert len({sequence_id >> 32 for sequence_id in sequences}) > 1
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(pieces_df).collect()
    } == {
        sequence_id: b"".join(piece.ids for piece in pieces)
        for sequence_id, pieces in sequences.items()
    }
    repacked_df = pack_documents(docs.repartition(5), capacity=64, pool_bytes=20_000)
    assert sorted(repacked_df.collect()) == sorted(rows)


def test_many_pools_use_more_tasks_than_shuffle_partitions(spark):
    docs = documents(spark, [generate_prose(seed, 40) for seed in range(100)])
    pieces_df = pack_documents(docs, capacity=64, pool_bytes=500)
    assert physical_plan(pieces_df).count(") Exchange") == 1
    rows = pieces_df.selectExpr("*", "spark_partition_id() AS task").collect()
    validate_sequences(rows, 64)
    assert {row.doc_id for row in rows} == set(range(100))
    assert len({row.task for row in rows}) > 2 * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_packing_handles_duplicate_and_null_ids(spark):
    rows = [(1, "a"), (1, "a"), (1, "b c"), (None, "d"), (None, "d"), (None, "e f g")]
    pieces = pack_documents(create_docs_df(spark, rows)).orderBy("length").collect()
    assert [(row.doc_id, row.length) for row in pieces] == [
        (None, 2),
        (1, 3),
        (None, 4),
    ]


def test_packed_pieces_sequence_count_is_near_optimal(spark, medium_data, tokenizer):
    rows = packed_pieces(spark, medium_data).collect()
    expected = reference_pieces(
        tokenizer, read_column_by_id(medium_data, "documents", "text").items(), 1024
    )
    assert sorted(row[:5] for row in rows) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    lower_bound = math.ceil(sum(row.length for row in rows) / 1024)
    assert len(validate_sequences(rows, 1024)) <= 1.005 * lower_bound
