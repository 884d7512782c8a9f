"""Language identification using unigram models marginalised over segmentations.

Each language has its own distribution over the pieces of one fixed public vocabulary, fitted by
expectation maximisation (Kudo, 2018). The likelihood of a text is the sum over all of its
segmentations, computed with the forward algorithm. Matching is case-insensitive and treats all
whitespace characters as equivalent.
"""

import json
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, expr, get, lit

from starflow.llm.arrays import run_sums, struct_array
from starflow.llm.documents import text_column, with_struct_fields, words_sql
from starflow.llm.lattice import Lattice, PieceTrie
from starflow.llm.tasks import map_texts, apply_arrow_udf, slice_by_size
from starflow.llm.vocabulary import Pieces
from starflow.llm.words import Words
from starflow.operators.grouping import aggregate
from starflow.sources.files import read_text, write_text
from starflow.sources.scratch import materialize, temporary_folder

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_MAX_LANGUAGES = 1000
_DOCS_PER_SALT = 20
_PSEUDO_COUNT = 0.1

# Bounds memory use: a lattice holds one value per input byte per model.
_LATTICE_CELLS = 2**19


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models: a ``log_probs`` column per language, then a uniform one for unknowns."""

    trie: PieceTrie
    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model and its vocabulary to a new folder. A partial write cannot be loaded."""
        table = pa.table({"piece": self.trie.pieces, "log_probs": list(self.log_probs)})
        spark.createDataFrame(table).write.parquet(f"{path}/pieces")
        metadata = {"languages": self.languages, "log_priors": self.log_priors.tolist()}
        write_text(spark, f"{path}/languages.json", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        metadata = json.loads(read_text(spark, f"{path}/languages.json"))
        table = spark.read.parquet(f"{path}/pieces").toArrow().sort_by("piece")
        trie = PieceTrie(
            piece.decode() for piece in table["piece"].to_pylist() if len(piece) > 1
        )
        log_probs = np.stack(table["log_probs"].to_numpy())
        return cls(
            trie, metadata["languages"], np.array(metadata["log_priors"]), log_probs
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods with shape (texts, models).

        Pieces never cross word boundaries, so each distinct word is scored only once.
        """
        words = Words(texts)
        distinct, indices = words.distinct()
        distinct = pc.utf8_lower(distinct)
        word_scores = np.empty((len(self.log_priors), len(distinct)))
        for chunk in slice_by_size(distinct, _LATTICE_CELLS // len(word_scores)):
            word_scores[:, chunk] = (
                Lattice(self.trie, distinct[chunk]).log_likelihoods(self.log_probs).T
            )
        return np.column_stack(
            [run_sums(scores[indices], words.offsets) for scores in word_scores]
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        if not self.languages:
            return struct_array(
                lang_pred=[UNDETERMINED] * len(texts), score=np.zeros(len(texts))
            )
        log_joint = self.log_likelihoods(texts) + self.log_priors
        posterior = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
        scores = posterior[:, :-1].max(axis=1) / posterior.sum(axis=1)
        predictions = pa.array(self.languages).take(log_joint[:, :-1].argmax(axis=1))
        has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
        return struct_array(
            lang_pred=pc.if_else(has_letter, predictions, UNDETERMINED),
            score=pc.if_else(has_letter, scores, 0.0),
        )


def fit_languages(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    docs_per_language: int = 1000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a model on rows with a non-null ``lang`` and a ``text`` containing a letter.

    Training uses a hash-based sample of at most ``docs_per_language`` full texts per language.
    ``vocabulary_path`` points to a SentencePiece model. If no rows qualify, the returned model has
    no languages.
    """
    trie = PieceTrie(Pieces.load(vocabulary_path).ids)
    labelled = docs.select("doc_id", col("lang").cast("string"), text_column())
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(_MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > _MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {_MAX_LANGUAGES} values; it should name languages"
        )

    log_probs = np.full(
        (len(trie.pieces), len(doc_counts) + 1), -np.log(len(trie.pieces))
    )
    if doc_counts:
        with temporary_folder(docs.sparkSession, "languages") as scratch:
            words = materialize(
                _sample_word_counts(labelled, doc_counts, docs_per_language), scratch
            )
            for _ in range(iterations):
                log_probs = _run_em_step(words, trie, log_probs)
    prior_counts = np.array([*doc_counts.values(), 1])
    return LanguageModel(
        trie, list(doc_counts), np.log(prior_counts / prior_counts.sum()), log_probs
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each full text, and its posterior ``score``.

    Texts that match no trained language score near 0, and ties are broken by language name. Null
    texts and texts without letters get ``und`` with score 0, as do all texts if the model has no
    languages. Rows are scored independently, including duplicates. Other columns may be null and
    pass through unless they share a name with an added column. Empty input gives empty output.
    """
    return with_struct_fields(
        docs, _prediction_column(docs, model), ["lang_pred", "score"]
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Return unmodified rows predicted as a ``wanted`` language with at least ``min_score``.

    ``wanted`` defaults to all of the model's languages. A model with no languages cannot classify
    texts, so only those without letters are dropped.
    """
    if not model.languages:
        return docs.filter(text_column().rlike(_LETTER))
    languages = list(model.languages if wanted is None else wanted)
    prediction = _prediction_column(docs, model)
    return docs.filter(
        prediction["lang_pred"].isin(languages) & (prediction["score"] >= min_score)
    )


def _prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    return apply_arrow_udf(
        docs.sparkSession,
        model.predict,
        "lang_pred string, score double",
        text_column(),
    )


def _sample_word_counts(
    labelled: DataFrame, doc_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample up to ``limit`` documents per language and count words by language index.

    Oversamples, then trims with a salted window to avoid ranking a whole language in one task.
    """
    languages = lit(list(doc_counts))
    sample_rates = lit([2 * limit / count for count in doc_counts.values()])
    oversampled = labelled.select(
        (array_position(languages, col("lang")) - 1).cast("int").alias("language"),
        expr(f"pmod(xxhash64(doc_id, text), {2**53}) / {2**53}").alias("draw"),
        "text",
    ).filter(col("draw") < get(sample_rates, "language"))
    num_salts = max(limit // _DOCS_PER_SALT, 1)
    window_spec = (
        f"PARTITION BY language, pmod(hash(draw), {num_salts}) ORDER BY draw, text"
    )
    ranked = oversampled.selectExpr("*", f"row_number() OVER ({window_spec}) AS turn")
    sample = ranked.filter(f"turn <= {limit // num_salts}")
    words = sample.selectExpr("language", f"explode({words_sql('text')}) AS text")
    return aggregate(words, ["language", "text"], "count(*) AS occurrences")


def _run_em_step(
    words: DataFrame, trie: PieceTrie, log_probs: np.ndarray
) -> np.ndarray:
    """Run one EM iteration, collecting at most one value per (language, piece) to the driver."""
    expected = map_texts(
        words, partial(_expected_counts, trie, log_probs), "cell long, uses double"
    )
    totals = aggregate(expected, ["cell"], "sum(uses) AS uses").toArrow()
    counts = np.full(log_probs.shape, _PSEUDO_COUNT)
    counts.flat[totals["cell"].to_numpy()] += totals["uses"].to_numpy()
    return np.log(counts / counts.sum(axis=0))


def _expected_counts(trie: PieceTrie, log_probs: np.ndarray, words: pa.RecordBatch):
    counts = np.zeros(log_probs.shape)
    for language in words["language"].unique().to_pylist():
        lang_words = words.filter(pc.equal(words["language"], language))
        lang_log_probs = log_probs[:, language].copy()
        for chunk in slice_by_size(lang_words["text"], _LATTICE_CELLS // 2):
            lattice = Lattice(trie, pc.utf8_lower(lang_words["text"][chunk]))
            occurrences = lang_words["occurrences"][chunk].to_numpy()
            counts[:, language] += lattice.expected_counts(lang_log_probs, occurrences)
    cells = np.flatnonzero(counts)
    return cells, counts.flat[cells]
