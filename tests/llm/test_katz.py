import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from starflow.llm import shards
from starflow.llm.katz import (
    KatzModel,
    fit_katz,
    good_turing_discounts,
    score_documents,
)
from starflow.llm.queries import language_model_scores
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    create_docs_df,
    lower_ascii,
    read_column_by_id,
    split_words,
)

START = "the start"
END = "the end"
UNKNOWN = "any other word"


def extract_ngrams(text, order):
    tokens = [*[START] * (order - 1), *split_words(lower_ascii(text)), END]
    return [
        (tuple(tokens[i : i + order - 1]), word)
        for i, word in enumerate(tokens[order - 1 :])
    ]


class ReferenceKatzModel:
    """In-memory reference implementation of the textbook Katz backoff model."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        self.discounts = []
        for n in range(1, order + 1):
            counts = Counter(
                ngram for text in texts for ngram in extract_ngrams(text, n)
            )
            counts_of_counts = Counter(counts.values())
            self.discounts.append(
                good_turing_discounts([counts_of_counts[c] for c in range(8)], 5)
            )
            for (history, word), count in counts.items():
                self.followers[history][word] = count
        self.distribution = cache(self.distribution)

    def distribution(self, history):
        counts = self.followers[history]
        discounts = self.discounts[len(history)]
        discounted_counts = {
            word: c * discounts[min(c, len(discounts) - 1)]
            for word, c in counts.items()
        }
        total = counts.total() + (sum(discounted_counts.values()) == counts.total())
        seen_probs = {word: count / total for word, count in discounted_counts.items()}
        lower_order_mass = (
            sum(self.probability(history[1:], word) for word in seen_probs)
            if history
            else 0
        )
        return seen_probs, (1 - sum(seen_probs.values())) / (1 - lower_order_mass)

    def probability(self, history, word):
        seen_probs, backoff_weight = self.distribution(history)
        return seen_probs.get(word) or backoff_weight * (
            self.probability(history[1:], word) if history else 1
        )

    def scores(self, text):
        ngrams = extract_ngrams(text, self.order)
        unigram_counts = self.followers[()]
        smoothed_total = unigram_counts.total() + len(unigram_counts) + 1
        return pytest.approx(
            (
                len(ngrams),
                sum(word in unigram_counts for _, word in ngrams),
                sum(
                    math.log10((unigram_counts[word] + 1) / smoothed_total)
                    for _, word in ngrams
                ),
                sum(math.log10(self.probability(*ngram)) for ngram in ngrams),
            ),
            rel=1e-9,
        )


def zipf_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(f"W{int(rng.paretovariate(0.5))}" for _ in range(num_words))


def test_discounts_reserve_good_turing_mass_for_unseen_events():
    counts_of_counts = [0, 1000, 300, 140, 80, 50, 34, 200]
    discounts = good_turing_discounts(counts_of_counts, 5)
    assert len(discounts) == 7 and all(0 < discount < 1 for discount in discounts[1:6])
    assert sum(
        counts_of_counts[c] * c * (1 - discounts[c]) for c in range(7)
    ) == pytest.approx(counts_of_counts[1])
    assert len(good_turing_discounts([0, 1000, 300, 140, 80, 500, 34, 200], 5)) == 5
    assert good_turing_discounts([0, 3, 0, 0, 0, 0, 0, 1], 5) == [1]


@pytest.mark.parametrize(("order", "cuts"), [(1, 2), (3, 4)])
def test_multi_hop_sharded_model_matches_reference(
    spark, monkeypatch, tmp_path, order, cuts
):
    monkeypatch.setattr(shards, "_MOST_CUTS", cuts)
    train_texts = [
        *(zipf_text(seed, 3 * seed) for seed in range(60)),
        *EDGE_CASE_TEXTS[:6],
        *["x y z"] * 9,
    ]
    texts = [*train_texts, *EDGE_CASE_TEXTS, zipf_text(99, 30_000), "x y w1"]
    fit_katz(
        documents(spark, train_texts),
        order,
        output=str(tmp_path),
        passes=2,
        block_tokens=900,
    )
    model = KatzModel.load(spark, str(tmp_path))
    rows = collect_sorted_by_id(
        score_documents(documents(spark, texts), model, passes=2, block_tokens=2000)
    )
    reference = ReferenceKatzModel(train_texts, order)
    assert model.constants.shards > 4 and all(
        len(discounts) > 1 for discounts in reference.discounts
    )
    assert [row[1:] for row in rows] == list(map(reference.scores, texts))

    vocabulary = [*reference.followers[()], UNKNOWN]
    for history, _ in extract_ngrams("w1 w1 w2 x y z unseen w3", order):
        assert sum(
            reference.probability(history, word) for word in vocabulary
        ) == pytest.approx(1)


def test_scores_every_row_with_duplicate_or_null_ids(spark):
    rows = [(None, "a b"), (1, "a"), (1, "a")]
    docs = create_docs_df(spark, rows)
    reference = ReferenceKatzModel([text for _, text in rows], 2)
    actual = (
        score_documents(docs, fit_katz(docs, passes=1), passes=1)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row[0], row[1:]) for row in actual] == [
        (doc_id, reference.scores(text)) for doc_id, text in rows
    ]


def test_model_fit_on_empty_corpus_has_empty_vocabulary(spark):
    model = fit_katz(documents(spark, []))
    assert score_documents(documents(spark, ["a b"]), model).first() == (0, 3, 0, 0, 0)


def test_language_model_scores_beat_baseline_on_held_out_texts(spark, small_data):
    texts = read_column_by_id(small_data, "documents", "text")
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceKatzModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], 2
    )
    rows = language_model_scores(spark, small_data).collect()
    assert (
        len(rows) == len(texts)
        and {row.doc_id for row in rows if row.held_out} == held_out_ids
    )
    assert {row.train_tokens for row in rows} == {reference.followers[()].total()}
    for row in rows:
        assert (
            row.n_tokens,
            row.n_known,
            row.base_score,
            row.score,
        ) == reference.scores(texts[row.doc_id])
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
