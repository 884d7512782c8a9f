"""Test every operator on empty tables, duplicate rows, nulls and column name collisions."""

import pytest
from pyspark.sql.functions import lit

from starflow.llm.fingerprints import Fingerprinter
from starflow.llm.katz import fit_katz, score_documents
from starflow.llm.language import fit_languages, identify_language
from starflow.llm.merge_dropout import decode_pieces, encode_pieces
from starflow.llm.near_duplicates import near_duplicate_components
from starflow.llm.packing import pack_documents
from starflow.llm.quality import assess_quality
from starflow.llm.repeats import remove_repeats
from starflow.llm.token_counts import count_tokens
from starflow.llm.toxicity import fit_toxicity, score_toxicity
from tests.comparing import assert_same_rows, create_df, collect_tuples
from tests.llm.corpora import CLASHING_NAMES, generate_prose

DOCS_SCHEMA = "doc_id long, text string, lang string"
ROWS = [
    *[(1, generate_prose(0, 60), "en")] * 2,
    (2, generate_prose(0, 60), None),
    (3, None, "en"),
    (None, "", None),
]

# Each operator, with its expected output row count for ROWS.
OPERATORS = {
    "quality": (assess_quality, 5),
    "fingerprints": (Fingerprinter().add, 5),
    "token_counts": (count_tokens, 5),
    "merge_dropout": (lambda docs: decode_pieces(encode_pieces(docs)), 5),
    "language": (
        lambda docs: identify_language(docs, fit_languages(docs, iterations=1)),
        5,
    ),
    "toxicity": (lambda docs: score_toxicity(docs, fit_toxicity(docs)), 5),
    "katz": (lambda docs: score_documents(docs, fit_katz(docs)), 5),
    "repeats": (remove_repeats, 4),
    "packing": (pack_documents, 4),
    "near_duplicates": (near_duplicate_components, 3),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows_column_collisions_and_empty_input(spark, name):
    operator, row_count = OPERATORS[name]
    docs = create_df(spark, DOCS_SCHEMA, ROWS).coalesce(1)
    baseline_df = operator(docs)
    expected = collect_tuples(baseline_df)
    assert len(expected) == row_count

    added_columns = [
        column for column in baseline_df.columns if column not in docs.columns
    ]
    colliding_columns = {
        column.upper(): lit("mine") for column in [*CLASHING_NAMES, *added_columns]
    }
    result_df = operator(docs.withColumns(colliding_columns))
    actual = result_df.collect()
    assert_same_rows(
        [tuple(row[column] for column in baseline_df.columns) for row in actual],
        expected,
    )
    passthrough_columns = [
        column for column in result_df.columns if column not in baseline_df.columns
    ]
    assert len(passthrough_columns) == (
        len(colliding_columns) - len(added_columns)
        if "lang" in baseline_df.columns
        else 0
    )
    assert all(
        row[column] == "mine" for row in actual for column in passthrough_columns
    )

    empty_df = operator(create_df(spark, DOCS_SCHEMA, []))
    assert empty_df.dtypes == baseline_df.dtypes and empty_df.collect() == []
