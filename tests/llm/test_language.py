import math

import numpy as np
import pyarrow as pa
import pytest

from starflow.llm.language import (
    LanguageModel,
    fit_languages,
    identify_language,
    filter_by_language,
)
from starflow.llm.lattice import Lattice, PieceTrie
from starflow.llm.queries import language_predictions
from tests.comparing import create_df
from tests.llm.corpora import (
    collect_sorted_by_id,
    documents,
    read_column_by_id,
    run_as_stream,
)

ENGLISH = (
    "the weather is nice and the children are playing with their friends in the garden"
)
GERMAN = "das Wetter ist schön und die Kinder spielen mit ihren Freunden in dem Garten"
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def segmentations(data, pieces):
    if not data:
        return [[]]
    prefix_ids = [
        piece_id for piece_id, piece in enumerate(pieces) if data.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id in prefix_ids
        for rest in segmentations(data[len(pieces[piece_id]) :], pieces)
    ]


def test_lattice_sums_over_all_segmentations():
    trie = PieceTrie([" a", "ab", "aba", "ba", " ab", "é", "bé", "  "])
    probs = np.random.default_rng(0).dirichlet(np.ones(len(trie.pieces)), 2).T
    words = ["abab", "c", "babéaba", "aaaa"]
    counts = np.array([1, 2, 3, 4])
    likelihoods = []
    expected_counts = np.zeros(len(trie.pieces))
    for word, count in zip(words, counts, strict=True):
        paths = segmentations(f" {word}".encode(), trie.pieces)
        likelihoods.append(sum(probs[path].prod(axis=0) for path in paths))
        for path in paths:
            np.add.at(
                expected_counts,
                path,
                count * probs[path, 0].prod() / likelihoods[-1][0],
            )
    lattice = Lattice(trie, pa.array(words))
    assert lattice.log_likelihoods(np.log(probs)) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(np.log(probs[:, 0]), counts) == pytest.approx(
        expected_counts
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(1, f"{ENGLISH} " * 300, "en"), (None, f"{GERMAN} " * 300, "de")]
    unusable_rows = [(3, None, "fr"), (4, "1234", "es"), (5, "ohne Sprache", None)]
    return fit_languages(create_df(spark, LABELLED_SCHEMA, rows + unusable_rows))


def test_identifies_language_of_edge_case_and_long_texts(spark, model):
    assert model.languages == ["de", "en"]
    texts = [
        None,
        "",
        "12 ?! 😀",
        "THE GARDEN IS NICE",
        f"{GERMAN}\n" * 5000,
        "Kinder" * 2000,
    ]
    rows = collect_sorted_by_id(identify_language(documents(spark, texts), model))
    assert [row.lang_pred for row in rows] == ["und", "und", "und", "en", "de", "de"]
    assert [round(row.score, 2) for row in rows] == [0, 0, 0, 1, 1, 1]


def test_filter_rejects_unknown_and_unrequested_languages(spark, model):
    docs = documents(
        spark, [ENGLISH, GERMAN, "сегодня хорошая погода и дети играют", "123", None]
    )
    assert [
        row.doc_id for row in collect_sorted_by_id(filter_by_language(docs, model))
    ] == [0, 1]
    assert [
        row.doc_id
        for row in collect_sorted_by_id(filter_by_language(docs, model, wanted=["de"]))
    ] == [1]


def test_reloaded_model_streaming_predictions_match_batch(spark, model, tmp_path):
    model_dir = str(tmp_path / "model")
    model.save(spark, model_dir)
    loaded_model = LanguageModel.load(spark, model_dir)
    assert loaded_model.trie.pieces == model.trie.pieces
    assert np.array_equal(loaded_model.log_probs, model.log_probs)
    docs = documents(spark, [ENGLISH, GERMAN, "in", "сегодня", "", None])
    expected = collect_sorted_by_id(identify_language(docs, model))
    assert (
        run_as_stream(docs, lambda df: identify_language(df, loaded_model), tmp_path)
        == expected
    )


def test_ties_are_broken_alphabetically(spark):
    identical_docs = create_df(
        spark, LABELLED_SCHEMA, [(1, ENGLISH, "yy"), (2, ENGLISH, "xx")]
    )
    prediction = identify_language(
        identical_docs, fit_languages(identical_docs, iterations=1)
    ).first()
    assert prediction.lang_pred == "xx" and math.isclose(prediction.score, 0.5)


def test_model_without_labels_predicts_undetermined_and_keeps_alphabetic_text(spark):
    docs = create_df(spark, LABELLED_SCHEMA, [(1, ENGLISH, None), (2, "42", None)])
    empty_model = fit_languages(docs)
    assert {row[-2:] for row in identify_language(docs, empty_model).collect()} == {
        ("und", 0)
    }
    assert [row.doc_id for row in filter_by_language(docs, empty_model).collect()] == [
        1
    ]


def test_held_out_accuracy(spark, medium_data):
    labels = read_column_by_id(medium_data, "documents", "lang")
    rows = language_predictions(spark, medium_data).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and 0.2 < len(is_correct) / len(rows) < 0.3
    assert sum(is_correct) >= 0.98 * len(is_correct) and all(
        0 <= row.score <= 1 for row in rows
    )
