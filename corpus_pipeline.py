"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
but the last preserve the input schema, including any extra columns regardless of their names;
nulls in those columns pass through. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from starflow.llm.documents import read_documents
from starflow.llm.language import fit_languages, filter_by_language
from starflow.llm.near_duplicates import drop_near_duplicates
from starflow.llm.packing import pack_documents
from starflow.llm.quality import filter_by_quality
from starflow.llm.repeats import strip_repeats
from starflow.llm.tasks import store
from starflow.sources.scratch import temporary_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail a quality rule, including null and empty texts. Duplicates are kept."""
    return filter_by_quality(docs)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows not confidently classified as one of the languages in the ``lang`` column.

    Rows with a null ``lang`` are excluded from training but still classified. If every ``lang`` is
    null, only texts with no letters are dropped. Null and empty texts are always dropped.
    Duplicates are kept.
    """
    return filter_by_language(docs, fit_languages(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group (five-word shingle similarity >= 0.8).

    Null and empty texts never match another document. Rows that share an ID are deduplicated to
    the one whose text sorts last. Rows with a null ID only have exact duplicates removed.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of passages of 50 or more words and recompute ``n_chars``.

    Documents that have every word removed are dropped; null and empty texts are kept. Duplicate
    and null IDs are handled as in :func:`remove_near_duplicates`.
    """
    cleaned = strip_repeats(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a 1024-token sequence.

    A null or empty text yields only the end token. Duplicate and null IDs are handled as in
    :func:`remove_near_duplicates`.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("minhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with temporary_folder(spark, "corpus") as temp_dir:
        for _, stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir), temp_dir)
        return store(final_stage(spark, docs, sf_dir))
