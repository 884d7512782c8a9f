from statistics import mean

import pytest

from starflow.llm.fingerprints import Fingerprinter
from tests.comparing import create_df, physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_words,
)


def jaccard(left, right):
    left_shingles, right_shingles = (
        {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
        for words in (left, right)
    )
    return len(left_shingles & right_shingles) / len(left_shingles | right_shingles)


def estimate_similarities(spark, fingerprinter, pairs):
    rows = [
        (doc_id, " ".join(left), " ".join(right))
        for doc_id, (left, right) in enumerate(pairs)
    ]
    pairs_df = create_df(spark, "doc_id long, one string, other string", rows)
    pairs_df = fingerprinter.add(fingerprinter.add(pairs_df, "one", "a"), "other", "b")
    return [
        row.near
        for row in collect_sorted_by_id(
            pairs_df.withColumn("near", fingerprinter.likeness("a", "b"))
        )
    ]


@pytest.mark.parametrize("bits", [1, 4, 16])
def test_estimates_are_unbiased_for_empty_and_full_bins(spark, bits):
    sizes, pairs = (12, 100, 3000), []
    for size in sizes:
        for seed in range(60):
            words = random_words(seed, size)
            pairs.append(
                (words, words[: size * 3 // 4] + random_words(seed + 100, size // 4))
            )
    estimates = estimate_similarities(spark, Fingerprinter(bits=bits), pairs)
    errors = [
        estimate - jaccard(*pair)
        for estimate, pair in zip(estimates, pairs, strict=True)
    ]
    assert max(map(abs, errors)) < 0.25
    assert all(
        abs(mean(errors[60 * i : 60 * i + 60])) < 0.025 for i in range(len(sizes))
    )


def test_similarity_is_one_for_identical_texts_and_low_for_unrelated_short_texts(spark):
    long_doc = random_words(0, 50_000)
    unrelated_pairs = [([f"a{i}"], [f"b{i}"]) for i in range(100)]
    identical_estimate, *unrelated_estimates = estimate_similarities(
        spark, Fingerprinter(), [(long_doc, long_doc), *unrelated_pairs]
    )
    assert identical_estimate == 1 and all(
        0 <= estimate < 0.1 for estimate in unrelated_estimates
    )


def test_fingerprints_edge_case_texts(spark):
    fingerprinted_df = Fingerprinter().add(
        documents(spark, [*EDGE_CASE_TEXTS, "ONE  two three"])
    )
    assert not any(
        node in physical_plan(fingerprinted_df)
        for node in ("Python", "Arrow", "Exchange")
    )
    fingerprints = [row.fingerprint for row in collect_sorted_by_id(fingerprinted_df)]
    assert all(len(bytes.fromhex(fingerprint)) == 128 for fingerprint in fingerprints)
    assert (
        fingerprints[0] == fingerprints[1] == fingerprints[2]
        and fingerprints[4] == fingerprints[-1]
    )
    assert len(set(fingerprints)) == len(fingerprints) - 3


def test_similarity_to_null_fingerprint_is_null(spark):
    fingerprinter = Fingerprinter(bins=32, bits=1)
    pairs_df = create_df(
        spark, "a string, b string", [("0000ffff", None), ("0000ffff", "0000ff00")]
    )
    assert [
        row[0] for row in pairs_df.select(fingerprinter.likeness("a", "b")).collect()
    ] == [None, 0.5]
