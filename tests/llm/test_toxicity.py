import random

import numpy as np
import pyarrow as pa
import pytest

from starflow.llm.label_model import LabelModel
from starflow.llm.queries import toxicity_scores
from starflow.llm.terms import extract_terms
from starflow.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from starflow.llm.voters import LEXICONS, PATTERNS, Voters, mine_cooccurrence_lexicons
from tests.comparing import create_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
    read_column_by_id,
    run_as_stream,
)

# All abusive text in this file is synthetic test data.


def test_extracts_alphabetic_words_and_stems():
    terms, rows, columns = extract_terms(pa.array([None, "Ärger-zu, zu 12", "zu"]))
    actual = sorted(zip(rows.tolist(), terms.take(columns).to_pylist(), strict=True))
    assert actual == [(1, "zu"), (1, "ärge*"), (1, "ärger"), (1, "ärger*"), (2, "zu")]


def test_voters_flag_lexicon_and_pattern_matches():
    voters = Voters(LEXICONS, PATTERNS)
    votes = voters.vote(
        pa.array(["You are such an IDIOT!!", "shut up, f**k", "a fine day", None])
    )
    names = [
        {name for i, name in enumerate(voters.names) if bitmask >> i & 1}
        for bitmask in votes.to_pylist()
    ]
    assert names == [
        {"stupidity", "name_calling", "exclaiming"},
        {"dismissal", "masked_word"},
        set(),
        set(),
    ]


def test_required_term_count_grows_with_text_length_up_to_three():
    voters = Voters({"rude": ["grobnik", "zarf", "plonk*"]}, {})
    padding = generate_prose(0, 50_000)
    texts = ["zarf", f"{padding} zarf zarf grobnik", f"{padding} zarf grobnik plonker"]
    assert voters.vote(pa.array(texts)).to_pylist() == [1, 0, 1]


def test_cooccurrence_lexicon_drops_redundant_longer_stems(spark):
    counts = [(term, 10.0, 10.0) for term in ("plonk*", "plonke*", "plonker")]
    candidates_df = create_df(
        spark, "term string, texts double, positive double", counts
    )
    lexicons = mine_cooccurrence_lexicons(candidates_df)
    assert lexicons == {"companion_words": ["plonker"], "companion_stems": ["plonk*"]}


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    toxic = rng.random(50_000) < 0.2
    rates = np.where(
        toxic[:, None], [0.8, 0.7, 0.6, 0.7, 0.5], [0.02, 0.05, 0.1, 0.03, 0.3]
    )
    votes = rng.random(rates.shape) < rates
    votes = np.column_stack([votes, votes[:, 4] ^ (rng.random(len(votes)) < 0.02)])
    patterns, pattern_indices, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    model = LabelModel.fit(
        patterns, counts, np.full(len(counts), np.nan), patterns.mean(axis=1)
    )
    assert model.accuracies == pytest.approx(
        [toxic[voted].mean() for voted in votes.T], abs=0.05
    )
    assert model.correlations[4, 5] > 0.9 and abs(model.correlations[0, 1]) < 0.1
    assert model.parents[5] == 4 or model.parents[4] == 5
    is_correct = (model.posterior(patterns)[pattern_indices] > 0.5) == toxic
    assert is_correct.mean() > max(0.95, ((votes.mean(axis=1) > 0.5) == toxic).mean())


def test_classifier_learns_out_of_lexicon_words_without_labels(spark):
    rng = random.Random(0)
    insults = ["idiot", "loser", "trash", "crap", "grobnik", "zarf"]
    texts = [
        f"{generate_prose(n, 60)} {' '.join(rng.sample(insults, 4 * (n % 5 == 0)))}"
        for n in range(600)
    ]
    model = fit_toxicity(documents(spark, texts))
    assert "zarf" in model.weights
    eval_texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 50_000),
        f"{generate_prose(0, 50_000)} idiot loser trash zarf",
    ]
    rows = collect_sorted_by_id(score_toxicity(documents(spark, eval_texts), model))
    assert [row.predicted for row in rows] == [0] * (len(eval_texts) - 1) + [1]
    assert 0 < rows[0].score == rows[1].score == min(row.score for row in rows)
    assert (
        score_toxicity(documents(spark, [""]), model, threshold=rows[0].score)
        .first()
        .predicted
    )


def test_mines_lexicons_from_noisy_labels(spark):
    texts = [generate_prose(n, 60) + " grobnik" * (n % 5 == 0) for n in range(300)]
    labels = [(n, int(n % 5 == 0)) for n in range(100)]
    labels += [(0, 1), (1, 1), (200, None), (None, 1), (9999, 1)]
    docs = documents(spark, texts)
    model = fit_toxicity(
        docs, create_df(spark, "doc_id long, toxic int", labels), sample_texts=250
    )
    assert model.voters.lexicons["mined_words_0"] == ["grobnik"]
    predicted = [
        row.predicted for row in collect_sorted_by_id(score_toxicity(docs, model))
    ]
    assert predicted == [n % 5 == 0 for n in range(300)]


def test_out_of_sample_terms_are_counted_and_weighted(spark, either_size):
    suffixes = (
        ["idiot trash crap"] * 60
        + ["loser scum zarf"] * 12
        + ["dimwit vermin bullshit"]
    )
    texts = [
        f"{generate_prose(n, 60)} {suffix}"
        for n, suffix in enumerate(suffixes + [""] * 500)
    ]
    duplicates = [f"{generate_prose(999, 60)} idiot trash crap grobnik"] * 30
    docs = documents(spark, texts + duplicates)
    sampled_model = fit_toxicity(docs, sample_texts=20)
    full_model = fit_toxicity(docs)
    cooccurring_words = sampled_model.voters.lexicons["companion_words"]
    assert "zarf" in cooccurring_words and "grobnik" not in cooccurring_words
    assert sampled_model.voters == full_model.voters
    assert {"zarf", "vermin"} <= set(sampled_model.weights)
    predicted = [
        row.predicted
        for row in collect_sorted_by_id(score_toxicity(docs, sampled_model))
    ]
    assert predicted == [1] * len(suffixes) + [0] * 500 + [1] * len(duplicates)


def test_saved_model_rejects_overwrite_and_streaming_scores_match_batch(
    spark, tmp_path
):
    voters = Voters({"rude": ["zärf", "plonk*"]}, {"loud": "!!"})
    votes = np.array([[0, 0], [1, 1]])
    label_model = LabelModel.fit(
        votes, np.array([9, 1]), np.full(2, np.nan), votes.mean(axis=1)
    )
    model = ToxicityModel(voters, label_model, {"zärf": 5.1, "plonk*": 1 / 3}, -3.0)
    model_dir = str(tmp_path / "model")
    model.save(spark, model_dir)
    with pytest.raises(FileExistsError):
        model.save(spark, model_dir)
    loaded = ToxicityModel.load(spark, model_dir)
    assert loaded.voters == voters
    assert np.array_equal(
        loaded.label_model.posterior(votes), label_model.posterior(votes)
    )
    docs = documents(spark, ["Zärf", "plonker", *EDGE_CASE_TEXTS])
    rows = run_as_stream(
        docs, lambda stream_df: score_toxicity(stream_df, loaded), tmp_path
    )
    assert rows == collect_sorted_by_id(score_toxicity(docs, model))
    assert [row.doc_id for row in rows if row.predicted] == [0]


def test_held_out_recall_and_precision(spark, medium_data):
    labels = read_column_by_id(medium_data, "labels", "toxic")
    rows = toxicity_scores(spark, medium_data).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    pairs = [
        (row.predicted, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives = pairs.count((1, 1))
    assert (
        true_positives >= 0.7 * (true_positives + pairs.count((0, 1)))
        and pairs.count((1, 0)) <= 0.2 * true_positives
    )
