import random
import re
from itertools import groupby

import pytest

from starflow.llm import repeats
from starflow.llm.queries import texts_without_repeats
from starflow.llm.repeats import remove_repeats, strip_repeats
from starflow.llm.suffixes import SparseSuffixes
from tests.comparing import collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    create_docs_df,
    random_words,
    read_column_by_id,
    split_words,
)


def reference_remove_repeats(texts, window_size):
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        words = split_words(text)
        removed = [False] * len(words)
        for start in range(len(words) - window_size + 1):
            window = " ".join(words[start : start + window_size])
            if window in seen:
                removed[start : start + window_size] = [True] * window_size
            seen.add(window)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__getitem__)
            if is_removed
        ]
        leading_space, *padded_words = re.split(r"(?a)(?<!\S)(?=\S)", text or "")
        cleaned_text = leading_space + "".join(
            word
            for word, is_removed in zip(padded_words, removed, strict=True)
            if not is_removed
        )
        rows.append(
            (
                doc_id,
                text and cleaned_text,
                sum(removed),
                [(run[0], run[-1] + 1) for run in runs],
            )
        )
    return rows


@pytest.mark.parametrize("crowd", [1, 150, 10_000])
def test_overlapping_repeats_match_brute_force_on_both_code_paths(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(repeats, "_WINDOWS_AT_ONCE", 500)
    texts = [" ".join(random_words(seed, 4 * seed, vocabulary=3)) for seed in range(40)]
    texts = dict(zip(random.Random(0).sample(range(-99, 99), 40), texts, strict=True))
    result_df = remove_repeats(
        create_docs_df(spark, texts.items()), SparseSuffixes(8, 2), crowd
    )
    assert sorted(collect_tuples(result_df)) == reference_remove_repeats(texts, 8)


def test_removes_injected_duplicates_among_edge_case_and_long_texts(spark, either_size):
    passage = random_words(0, 70)
    long_text = " ".join(random_words(1, 40_000))
    docs_with_passage = [
        random_words(seed, seed)
        + passage[seed % 25 :]
        + random_words(seed + 100, seed % 9)
        for seed in range(2, 60)
    ]
    texts = [
        *map(" ".join, docs_with_passage),
        " \n".join(passage),
        *EDGE_CASE_TEXTS,
        long_text,
        long_text,
        "la " * 200,
    ]
    actual = sorted(collect_tuples(remove_repeats(documents(spark, texts), crowd=40)))
    assert actual == reference_remove_repeats(dict(enumerate(texts)), 50)
    assert [row[2] for row in actual[17:21]] == [51, 50, 0, 0] and actual[0][2] == 0


def test_handles_duplicate_and_null_ids_and_drops_emptied_documents(spark):
    text = " ".join(random_words(0, 60))
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (3, f"new {text}"),
        (None, text),
        (4, None),
        (5, ""),
    ]
    result_df = strip_repeats(create_docs_df(spark, rows)).orderBy("doc_id")
    assert collect_tuples(result_df) == [
        (None, text),
        (1, text),
        (3, "new "),
        (4, None),
        (5, ""),
    ]


def test_repeat_removal_job_matches_reference(spark, medium_data):
    expected = reference_remove_repeats(
        read_column_by_id(medium_data, "documents", "text"), 50
    )
    assert sorted(collect_tuples(texts_without_repeats(spark, medium_data))) == expected
