"""Toxicity scoring with weak supervision.

Lexicons and patterns act as labelling functions (voters) on every document. Additional lexicons are
mined from a small labelled set, if available, and from words that co-occur with known terms. A
label model estimates each voter's reliability from the votes over the whole corpus, and its
posteriors are used to train a linear classifier.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, xxhash64

from starflow.llm.arrays import struct_array
from starflow.llm.documents import text_column, select_texts, with_struct_fields
from starflow.llm.label_model import LabelModel, logistic
from starflow.llm.minhash import MinHash
from starflow.llm.tasks import apply_arrow_udf, store
from starflow.llm.terms import (
    TermMatrix,
    collect_term_matrix,
    build_term_matrix,
    locate_terms,
    select_top_terms,
    find_candidate_terms,
    term_indices_column,
    extract_terms,
)
from starflow.llm.voters import (
    LEXICONS,
    PATTERNS,
    Voters,
    mine_cooccurrence_lexicons,
    mine_lexicons,
)
from starflow.operators.grouping import aggregate, first_per_key
from starflow.operators.joins import lookup_join
from starflow.sources.files import read_text, write_text
from starflow.sources.scratch import temporary_folder

_STEPS = 1000
_LASSO, _RIDGE = 0.1, 0.02

# Minimum number of training texts per term. A rarer term is fitted on all texts that contain it.
_TEXTS_PER_TERM = 20


@dataclass(frozen=True)
class ToxicityModel:
    """Linear classifier with per-term ``weights``, and the voters and label model that trained it."""

    voters: Voters
    label_model: LabelModel
    weights: dict[str, float]
    bias: float

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the model to a new directory as JSON, with human-readable lexicons and weights."""
        payload = {
            "lexicons": {
                name: list(terms) for name, terms in self.voters.lexicons.items()
            },
            "patterns": dict(self.voters.patterns),
            "weights": self.weights,
            "bias": self.bias,
            "parents": self.label_model.parents.tolist(),
            "joint": self.label_model.joint.tolist(),
        }
        write_text(
            spark, f"{model_dir}/toxicity.json", json.dumps(payload, ensure_ascii=False)
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ToxicityModel":
        payload = json.loads(read_text(spark, f"{model_dir}/toxicity.json"))
        voters = Voters(payload["lexicons"], payload["patterns"])
        label_model = LabelModel(
            np.array(payload["joint"]), np.array(payload["parents"])
        )
        return cls(voters, label_model, payload["weights"], payload["bias"])

    def scores(self, text: pa.Array) -> np.ndarray:
        _, rows, columns = extract_terms(text, list(self.weights))
        weights = np.array(list(self.weights.values()))
        return logistic(self.bias + np.bincount(rows, weights[columns], len(text)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Voters = Voters(LEXICONS, PATTERNS),
    sample_texts: int = 20_000,
    max_terms: int = 2_000,
) -> ToxicityModel:
    """Fit a model on ``docs``, with optional ``labels`` (``doc_id``, ``toxic``) for a subset.

    Votes are counted over every row, and terms over one text per near-duplicate cluster (family).
    The classifier's features are all lexicon terms plus the top ``max_terms`` corpus terms. Their
    weights are fitted on ``sample_texts`` families, plus additional examples of each term.
    Lexicons are validated and mined on at most ``sample_texts`` labelled families. Sampling is
    hash-based. Null labels and ids are ignored, and conflicting labels are averaged. A model fitted
    on empty input gives every text a low score.
    """
    spark = docs.sparkSession
    keyed_docs = select_texts(docs).selectExpr("*", "xxhash64(text) AS key")
    if labels is None:
        labels = docs.selectExpr("doc_id", "0 AS toxic").limit(0)
    with temporary_folder(spark, "toxicity") as scratch:
        family_col = apply_arrow_udf(
            spark, _compute_family_hashes, "long", text_column()
        ).alias("family")
        doc_hashes = keyed_docs.select("doc_id", "key", family_col)
        doc_index = store(
            aggregate(doc_hashes, doc_hashes.columns, "count(*) AS copies"), scratch
        )
        text_index = store(_distinct_texts(doc_index, labels), scratch)
        labelled_keys = _sample_one_per_family(
            text_index.filter("label IS NOT NULL"), sample_texts
        )
        labelled = store(
            _lookup_texts(labelled_keys, keyed_docs).withColumnRenamed(
                "label", "target"
            ),
            scratch,
        )
        voters = voters.vetted(locate_terms(labelled, voters.terms))
        voters = voters.extended(
            mine_lexicons(build_term_matrix(labelled, max_terms, scratch))
        )

        corpus = _with_labels_and_weights(keyed_docs, text_index, scratch)
        initial_votes = _with_votes(corpus.filter("share > 0"), voters)
        candidates = find_candidate_terms(
            _with_target(initial_votes, voters, voters.first_guess), scratch
        )
        voters = voters.extended(mine_cooccurrence_lexicons(candidates))
        terms = sorted({*voters.terms, *select_top_terms(candidates, max_terms)})

        votes_df = _with_votes(corpus, voters).withColumn(
            "terms", term_indices_column(corpus, terms)
        )
        votes_df = store(votes_df.drop("doc_id", "text"), scratch)
        label_model = _fit_label_model(votes_df, voters)
        sample = _build_training_sample(
            votes_df.filter("share > 0"),
            _sample_one_per_family(text_index, sample_texts),
        )
        term_matrix = collect_term_matrix(
            _with_target(sample, voters, label_model.posterior), terms
        )
    return ToxicityModel(voters, label_model, *_fit_classifier(term_matrix))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score``, the probability that the full text is toxic, and ``predicted`` (1 or 0).

    Scores at or above ``threshold`` are toxic. Null and empty texts get the minimum score, the same
    as a text with no model terms. Each row, including duplicates, is scored on its text alone.
    Other columns may be null and pass through, unless their names collide with an output column.
    Empty input produces empty output.
    """

    def predict_batch(text: pa.Array) -> pa.Array:
        scores = model.scores(text)
        return struct_array(
            score=scores, predicted=(scores >= threshold).astype(np.int32)
        )

    prediction = apply_arrow_udf(
        docs.sparkSession, predict_batch, "score double, predicted int", text_column()
    )
    return with_struct_fields(docs, prediction, ["score", "predicted"])


def _compute_family_hashes(text: pa.Array) -> pa.Array:
    """Return each text's minimum shingle hash, which most of its near-duplicates share."""
    min_hashes = [shingles[:1].sum() for shingles in MinHash().shingle_sets(text)]
    return pa.array(np.array(min_hashes, np.uint64).view(np.int64))


def _distinct_texts(doc_index: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``family``, ``key``, ``copies`` and a nullable ``label`` for each distinct text."""
    doc_labels = aggregate(
        labels.filter("toxic IS NOT NULL"), ["doc_id"], "avg(double(toxic)) AS label"
    )
    text_labels = aggregate(
        doc_index.join(doc_labels, "doc_id"), ["key"], "avg(label) AS label"
    )
    return aggregate(doc_index, ["family", "key"], "sum(copies) AS copies").join(
        text_labels, "key", "left"
    )


def _with_labels_and_weights(
    keyed_docs: DataFrame, text_index: DataFrame, scratch: str
) -> DataFrame:
    """Add ``label`` and the row weight ``share``.

    Exact duplicates of a family's lowest-key text split a weight of 1; its other texts get 0.
    The lookup table holds only labelled or duplicated texts, which keeps it small.
    """
    representatives = aggregate(text_index, ["family"], "min(key) AS key").selectExpr(
        "key", "1D AS whole"
    )
    weights = text_index.join(representatives, "key", "left").selectExpr(
        "key", "label", "coalesce(whole / copies, 0) AS share"
    )
    overrides = store(weights.filter("share < 1 OR label IS NOT NULL"), scratch)
    return lookup_join(keyed_docs, overrides, "key", "doc_id").fillna({"share": 1.0})


def _build_training_sample(votes_df: DataFrame, base_sample: DataFrame) -> DataFrame:
    """Add examples of each term to the sample. Selecting on terms alone does not bias regression."""
    occurrences = votes_df.selectExpr("key", "explode(terms) AS term").distinct()
    rank_expr = "row_number() OVER (PARTITION BY term ORDER BY xxhash64(key)) AS place"
    examples = occurrences.selectExpr("key", rank_expr).filter(
        f"place <= {_TEXTS_PER_TERM}"
    )
    sample_keys = base_sample.select("key").union(examples.select("key"))
    return votes_df.join(broadcast(sample_keys), "key", "semi").dropDuplicates(["key"])


def _sample_one_per_family(text_index: DataFrame, limit: int) -> DataFrame:
    """Sample one text per family, so rare words in heavily duplicated texts don't look predictive."""
    representatives = first_per_key(text_index, ["family"], "key")
    return representatives.orderBy(xxhash64("family")).limit(limit).drop("family")


def _lookup_texts(sample_keys: DataFrame, keyed_docs: DataFrame) -> DataFrame:
    """Look up one text per key, broadcasting the bounded key set to avoid shuffling other texts."""
    return (
        keyed_docs.join(broadcast(sample_keys), "key")
        .drop("doc_id")
        .dropDuplicates(["key"])
    )


def _with_votes(docs: DataFrame, voters: Voters) -> DataFrame:
    return docs.withColumn(
        "votes", apply_arrow_udf(docs.sparkSession, voters.vote, "long", text_column())
    )


def _with_target(
    votes_df: DataFrame, voters: Voters, probability_fn: Callable
) -> DataFrame:
    """Add ``target``: the text's label if present, otherwise a soft label from its ``votes``."""

    def score_votes(votes: pa.Array) -> pa.Array:
        return pa.array(probability_fn(voters.matrix(votes)))

    return votes_df.withColumn(
        "target", coalesce("label", arrow_udf(score_votes, "double")("votes"))
    )


def _fit_label_model(votes_df: DataFrame, voters: Voters) -> LabelModel:
    """Fit the label model, collecting only distinct vote patterns (bounded by the voter count)."""
    patterns = votes_df.groupBy("votes", "label").count().toArrow()
    patterns = patterns.sort_by([("votes", "ascending"), ("label", "ascending")])
    vote_matrix = voters.matrix(patterns["votes"])
    counts = patterns["count"].to_numpy()
    labels = patterns["label"].to_numpy()
    return LabelModel.fit(vote_matrix, counts, labels, voters.first_guess(vote_matrix))


def _fit_classifier(term_matrix: TermMatrix) -> tuple[dict[str, float], float]:
    """Fit elastic-net logistic regression on soft labels using resilient propagation (Rprop).

    Weights are non-negative, so adding harmless text cannot mask abuse. One synthetic example with
    no terms and a target of 0.1 keeps the bias finite for any sample.
    """
    rows = term_matrix.rows
    columns = term_matrix.columns
    targets = np.append(term_matrix.targets, 0.1)
    n_terms = len(term_matrix.terms)
    weights = np.zeros(n_terms + 1)
    step_sizes = np.full(n_terms + 1, 0.1)
    prev_signs = np.zeros(n_terms + 1)
    for _ in range(_STEPS):
        errors = (
            logistic(weights[-1] + np.bincount(rows, weights[columns], len(targets)))
            - targets
        )
        gradients = (
            np.bincount(columns, errors[rows], n_terms) + _LASSO + _RIDGE * weights[:-1]
        )
        signs = np.sign(np.append(gradients, errors.sum()))
        step_sizes = np.minimum(
            step_sizes * np.where(signs * prev_signs < 0, 0.5, 1.2), 0.5
        )
        weights = weights - signs * step_sizes
        prev_signs = signs
        weights[:-1] = np.maximum(weights[:-1], 0)
    *term_weights, bias = weights.tolist()
    return {
        term: weight
        for term, weight in zip(term_matrix.terms, term_weights, strict=True)
        if weight
    }, bias
