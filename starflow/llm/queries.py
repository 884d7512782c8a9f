"""Jobs that run the LLM operators on the ``documents`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, lit

from starflow.llm.documents import in_fold, read_documents, read_labels, select_texts
from starflow.llm.katz import fit_katz, score_documents
from starflow.llm.language import fit_languages, identify_language
from starflow.llm.merge_dropout import PieceCodec, decode_pieces, encode_pieces
from starflow.llm.minhash import MinHash
from starflow.llm.near_duplicates import near_duplicate_components
from starflow.llm.packing import pack_documents
from starflow.llm.quality import assess_quality
from starflow.llm.repeats import remove_repeats
from starflow.llm.token_counts import count_tokens
from starflow.llm.toxicity import fit_toxicity, score_toxicity


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages of 50 or more words and report the removed spans."""
    return remove_repeats(select_texts(read_documents(spark, data_dir)))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences; return each piece's position and token checksum."""
    pieces = pack_documents(read_documents(spark, data_dir))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(4, 2)
    predictions = identify_language(
        select_texts(docs), fit_languages(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document with merge dropout and check that the ids decode to its text."""
    codec = PieceCodec()
    encoded = encode_pieces(select_texts(read_documents(spark, data_dir)), codec)
    return decode_pieces(encoded, codec).selectExpr(
        "doc_id",
        "ids",
        "bigint(array_size(ids)) AS n_tokens",
        "decoded <=> text AS round_trip",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log10 probability under a Katz model fit with one seventh held out."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(7, 2)
    model = fit_katz(docs.filter(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.constants.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, greedy WordPiece tokens and unknown words in each document."""
    return count_tokens(select_texts(read_documents(spark, data_dir))).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = select_texts(read_documents(spark, data_dir))
    is_held_out = in_fold(3, 1)
    model = fit_toxicity(docs, read_labels(spark, data_dir).filter(~is_held_out))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main metrics and verdicts; ``base_failed`` flags short or repetitive documents."""
    return assess_quality(select_texts(read_documents(spark, data_dir))).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(failed_rules, array('too_short', 'repeated_phrases')) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents on four-word shingles and flag the ones to keep."""
    return near_duplicate_components(
        read_documents(spark, data_dir), MinHash(shingle_words=4)
    )
