import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from starflow.llm.components import star_components
from starflow.llm.minhash import MinHash
from starflow.llm.near_duplicates import drop_near_duplicates, near_duplicate_components
from starflow.llm.queries import near_duplicate_groups
from tests.comparing import create_df, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    lower_ascii,
    random_words,
    read_column_by_id,
    split_words,
)


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_groups(texts, shingle_size):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(lower_ascii(text))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {tuple(words[i : i + shingle_size]) for i in starts}
    edges = (
        (src, dst)
        for (src, a), (dst, b) in combinations(shingles.items(), 2)
        if (overlap := len(a & b)) and 100 * overlap >= 80 * (len(a) + len(b) - overlap)
    )
    components = reference_components(shingles, edges)
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            doc_id == components[doc_id],
        )
        for doc_id in shingles
    )


def apply_random_edits(words, seed, num_edits):
    words = list(words)
    for i in random.Random(seed).sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return words


def test_star_components_on_chain_hub_and_random_edges(spark):
    rng = random.Random(0)
    chain_edges = list(pairwise(rng.sample(range(-50, 50), 100)))
    hub_edges = [(2**62, spoke) for spoke in range(100, 200)]
    edges = [
        *chain_edges,
        *hub_edges,
        *(tuple(rng.sample(range(300, 500), 2)) for _ in range(120)),
    ]
    components_df = star_components(
        create_df(spark, "a long, b long", [*edges, *hub_edges, (999, 999)])
    )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert sorted(collect_tuples(components_df)) == sorted(expected.items())


def test_minhash_collision_statistics_match_independent_hashes():
    minhash = MinHash(shingle_words=1)
    match_counts = []
    for seed in range(400):
        words = [f"{seed}.{i}" for i in range(50)]
        texts = pa.array([" ".join(words[:45]), " ".join(words[5:])])
        left, right = minhash.signatures(minhash.shingle_sets(texts))
        match_counts.append((left == right).sum())
        assert (left == right).reshape(minhash.bands, -1).all(
            axis=1
        ).sum() >= minhash.sure_bands
    assert np.mean(match_counts) == pytest.approx(0.8 * minhash.size, abs=1.5)
    assert np.var(match_counts) == pytest.approx(0.8 * 0.2 * minhash.size, rel=0.25)


def test_large_groups_in_small_blocks_match_brute_force(spark, either_size):
    base_doc = random_words(0, 150)
    shared_passage = random_words(1, 60)
    long_doc = random_words(2, 30_000)
    edit_chain = [random_words(3, 100)]
    for seed in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], seed, 2))
    texts = [
        *(apply_random_edits(base_doc, seed, seed % 7) for seed in range(150)),
        *(shared_passage + random_words(seed, seed % 30) for seed in range(100, 160)),
        *edit_chain,
        *(long_doc, apply_random_edits(long_doc, 0, 300)),
        *(random_words(4, 13)[:length] for length in (13, 11)),
        *(random_words(5, 103)[:length] for length in (103, 82)),
    ]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "one TWO three",
        "É",
        "é",
    ]
    texts = dict(
        zip(
            random.Random(0).sample(range(-(2**61), 2**61), len(texts)),
            texts,
            strict=True,
        )
    )
    docs = create_docs_df(spark, texts.items())
    components_df = near_duplicate_components(
        docs, MinHash(shingle_words=4), block_bytes=2**17
    )
    assert sorted(collect_tuples(components_df)) == reference_duplicate_groups(texts, 4)


def test_deduplication_handles_duplicate_and_null_ids(spark):
    rows = [
        (5, "a"),
        (5, "b"),
        (5, "b"),
        (7, "B"),
        (8, "a"),
        (None, "b"),
        (None, "b"),
        (9, None),
    ]
    deduplicated_df = drop_near_duplicates(create_docs_df(spark, rows)).orderBy(
        "doc_id"
    )
    assert collect_tuples(deduplicated_df) == [
        (None, "b"),
        (5, "b"),
        (8, "a"),
        (9, None),
    ]


def test_rejects_band_config_with_low_recall():
    with pytest.raises(ValueError, match="reliably"):
        MinHash(bands=8, band_rows=16)


def test_near_duplicate_groups_match_reference(spark, medium_data):
    expected = reference_duplicate_groups(
        read_column_by_id(medium_data, "documents", "text"), 4
    )
    assert sorted(collect_tuples(near_duplicate_groups(spark, medium_data))) == expected
