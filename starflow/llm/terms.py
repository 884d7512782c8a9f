"""Term extraction and selection of the terms associated with a label.

A term is a lowercase letter sequence, or a stem: its first four to seven letters plus ``*``.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, lit

from starflow.llm.arrays import (
    list_array,
    lengths_to_offsets,
    run_indices,
    concat_ranges,
    sorted_distinct,
)
from starflow.llm.documents import text_column
from starflow.llm.tasks import map_texts, apply_arrow_udf, store
from starflow.llm.words import Words
from starflow.operators.grouping import aggregate

STEM_MARK = "*"

_STEM_LETTERS = range(4, 8)


def extract_terms(
    texts: pa.Array, vocabulary: list[str] | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary (default: all terms found) and the text and term indices of matches."""
    words = Words(texts)
    unique_words, word_ids = words.distinct()
    token_lists = pc.split_pattern_regex(pc.utf8_lower(unique_words), r"[^\p{L}\p{M}]+")
    tokens = token_lists.flatten()
    parent_ids = token_lists.value_parent_indices().to_numpy()
    lengths = pc.utf8_length(tokens).to_numpy()
    forms = [tokens.filter(lengths > 0)]
    source_ids = [parent_ids[lengths > 0]]
    for stem_length in _STEM_LETTERS:
        stems = pc.utf8_slice_codeunits(
            tokens.filter(lengths >= stem_length), 0, stem_length
        )
        forms.append(pc.binary_join_element_wise(stems, STEM_MARK, ""))
        source_ids.append(parent_ids[lengths >= stem_length])

    forms = pa.concat_arrays(forms)
    terms = forms.unique() if vocabulary is None else pa.array(vocabulary, pa.string())
    term_ids = pc.index_in(forms, terms).fill_null(-1).to_numpy()
    source_ids = np.concatenate(source_ids)[term_ids >= 0]
    term_ids = term_ids[term_ids >= 0]
    term_counts = np.bincount(source_ids, minlength=len(unique_words))
    matches = term_ids[np.argsort(source_ids, kind="stable")]
    matches = matches[
        concat_ranges(lengths_to_offsets(term_counts)[word_ids], term_counts[word_ids])
    ]
    pairs = sorted_distinct(
        np.repeat(run_indices(words.counts), term_counts[word_ids]) << 32 | matches
    )
    return terms, pairs >> 32, pairs & (2**32 - 1)


@dataclass(frozen=True)
class TermMatrix:
    """Sparse document-term matrix: text ``rows[i]`` contains the term ``terms[columns[i]]``."""

    terms: list[str]
    rows: np.ndarray
    columns: np.ndarray
    targets: np.ndarray

    @property
    def is_stem(self) -> np.ndarray:
        return np.array([term.endswith(STEM_MARK) for term in self.terms], bool)


def build_term_matrix(
    sample: DataFrame, max_terms: int, scratch: str | None = None
) -> TermMatrix:
    """Build a document-term matrix of the terms most strongly associated with a high ``target``.

    The sample must be bounded, with a unique ``key``, a ``text`` and a ``target`` from 0 to 1.
    """
    candidates = find_candidate_terms(sample.withColumn("share", lit(1.0)), scratch)
    return locate_terms(sample, select_top_terms(candidates, max_terms))


def find_candidate_terms(docs: DataFrame, scratch: str | None = None) -> DataFrame:
    """Find each ``term`` that occurs in at least two texts, mostly positive, in a single pass.

    Input rows have a ``text`` and a ``target``, and are weighted by ``share``. The output has each
    term's document frequency (``texts``), its ``positive`` count and its log-likelihood ``ratio``.
    """
    input_df = docs.select("text", "target", "share")
    batch_counts = map_texts(
        input_df, _count_terms, "term string, texts double, positive double"
    )
    sum_exprs = ("round(sum(texts), 6) AS texts", "round(sum(positive), 6) AS positive")
    prefilter = "term IS NULL OR positive > 1.5 AND positive > texts / 2"
    counts = store(
        aggregate(batch_counts, ["term"], *sum_exprs).filter(prefilter), scratch
    )
    base_rate_expr = (
        "(coalesce(sum(positive), 0) + 0.5) / (coalesce(sum(texts), 0) + 1)"
    )
    base_rate = counts.filter("term IS NULL").selectExpr(base_rate_expr).first()[0]
    ratio_expr = (
        f"positive * ln(positive / texts / {base_rate}D)"
        f" + coalesce((texts - positive) * ln((1 - positive / texts) / {1 - base_rate}D), 0)"
    )
    candidates = counts.filter(
        f"term IS NOT NULL AND positive > texts * {(1 + base_rate) / 2}D"
    )
    return candidates.selectExpr("*", f"{ratio_expr} AS ratio")


def select_top_terms(candidates: DataFrame, max_terms: int) -> list[str]:
    return [
        row.term for row in candidates.orderBy(desc("ratio"), "term").take(max_terms)
    ]


def locate_terms(sample: DataFrame, terms: list[str]) -> TermMatrix:
    return collect_term_matrix(
        sample.withColumn("terms", term_indices_column(sample, terms)), terms
    )


def term_indices_column(docs: DataFrame, terms: list[str]) -> Column:
    """Return an array column with the indices of the terms found in each ``text``."""
    return apply_arrow_udf(
        docs.sparkSession,
        partial(_find_term_indices, terms),
        "array<int>",
        text_column(),
    )


def collect_term_matrix(sample: DataFrame, terms: list[str]) -> TermMatrix:
    """Collect a bounded sample's ``key``, ``target`` and ``terms`` into a document-term matrix.

    The ``terms`` column must come from :func:`term_indices_column`.
    """
    table = sample.select("key", "target", "terms").toArrow().sort_by("key")
    term_indices = table["terms"].combine_chunks()
    rows = run_indices(term_indices.value_lengths().to_numpy())
    return TermMatrix(
        terms, rows, term_indices.flatten().to_numpy(), table["target"].to_numpy()
    )


def _count_terms(batch: pa.RecordBatch):
    """Return weighted total and positive counts per term. A final null term holds batch totals."""
    terms, rows, columns = extract_terms(batch["text"])
    row_weights = batch["share"].to_numpy()
    counts = (
        np.append(np.bincount(columns, weights[rows]), weights.sum())
        for weights in (row_weights, row_weights * batch["target"].to_numpy())
    )
    return pa.concat_arrays([terms, pa.nulls(1, terms.type)]), *counts


def _find_term_indices(terms: list[str], texts: pa.Array) -> pa.Array:
    _, rows, columns = extract_terms(texts, terms)
    return list_array(
        columns.astype(np.int32), np.searchsorted(rows, np.arange(len(texts) + 1))
    )
