from collections import Counter

import pytest

from starflow.llm.quality import RULES, Rule, assess_quality, filter_by_quality
from starflow.llm.queries import quality_verdicts
from tests.comparing import physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
    random_words,
    read_column_by_id,
    split_words,
)

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counted_by_hand(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\n \n \na\na\r\nb",
        "a b c a b c",
        generate_prose(0, 60_000),
    ]
    texts += [
        " ".join(random_words(seed, 5 * seed, vocabulary=4)) for seed in range(20)
    ]
    rows = collect_sorted_by_id(assess_quality(documents(spark, texts)))
    assert [tuple(row[name] for name in BASE_COUNTS) for row in rows] == list(
        map(counted_by_hand, texts)
    )


def test_each_violation_fails_only_the_matching_rule(spark):
    # Synthetic text, deliberately corrupted to violate each rule.
    valid_text = generate_prose(1, 80)
    lines = [generate_prose(seed, 8) for seed in range(10)]
    invalid_texts = {
        "too_short": generate_prose(1, 49),
        "repeated_phrases": f"{valid_text} {valid_text}",
        "odd_word_length": f"{valid_text} {'z' * 900}",
        "symbols": f"{valid_text} {'#' * 9}",
        "few_letters": " ".join([valid_text, *map(str, range(100, 130))]),
        "capitals": f"the of and {valid_text.upper()}",
        "few_stop_words": " ".join(random_words(1, 80)),
        "repeated_lines": valid_text + "\nmenu" * 4,
        "bullet_lines": "\n".join(f"• {line}" for line in lines),
        "ellipsis_lines": "...\n".join(lines),
    }
    assert list(invalid_texts) == [rule.name for rule in RULES]
    rows = collect_sorted_by_id(
        assess_quality(documents(spark, [valid_text, *invalid_texts.values()]))
    )
    assert [(row.failed_rules, row.kept) for row in rows] == [
        ([], True),
        *(([name], False) for name in invalid_texts),
    ]


def test_rule_bounds_are_inclusive(spark):
    texts = [
        generate_prose(1, 50),
        generate_prose(1, 70) + "#" * 7,
        generate_prose(1, 70) + "#" * 8,
    ]
    assert [
        row.doc_id
        for row in collect_sorted_by_id(filter_by_quality(documents(spark, texts)))
    ] == [0, 1]


def test_null_and_empty_texts_fail_only_too_short_rule(spark):
    rows = assess_quality(documents(spark, [None, "", " "])).collect()
    assert [row.failed_rules for row in rows] == [["too_short"]] * 3


def test_custom_rules_are_applied_and_validated(spark):
    rules = [Rule("it's bare", "n_stop_words", at_least=2)]
    docs = documents(spark, ["L'un l'un", "l'un autre"])
    assert [
        row.failed_rules
        for row in collect_sorted_by_id(assess_quality(docs, rules, ["l'un"]))
    ] == [[], ["it's bare"]]
    with pytest.raises(ValueError, match="not counted"):
        assess_quality(docs, [Rule("typo", "n_wrds", at_least=1)])


def test_quality_job_matches_labels_without_udfs_or_shuffles(spark, medium_data):
    verdicts_df = quality_verdicts(spark, medium_data)
    assert not any(
        node in physical_plan(verdicts_df) for node in ("Python", "Arrow", "Exchange")
    )
    texts = read_column_by_id(medium_data, "documents", "text")
    labels = read_column_by_id(medium_data, "labels", "quality")
    rows = verdicts_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row[name] for name in BASE_COUNTS) == counted_by_hand(
            texts[row.doc_id]
        )
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and row.n_words >= 50
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)
