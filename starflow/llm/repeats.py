"""Exact substring deduplication with a sparse suffix array (based on Lee et al., 2022).

A word is removed if and only if it lies in a window of ``min_words`` words that also occurs
earlier: in a document with a lower id, or at a lower position in the same document. Words are
compared verbatim, ignoring the whitespace between them.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, when

from starflow.llm import arrays
from starflow.llm.documents import (
    deduplicate_documents,
    text_column,
    select_texts,
    join_doc_details,
    with_struct_fields,
)
from starflow.llm.suffixes import SparseSuffixes
from starflow.llm.tasks import (
    batch_by_size,
    map_groups,
    map_partitions,
    map_texts,
    apply_arrow_udf,
    store,
    iter_text_slices,
    rebatch_by_key,
)
from starflow.llm.words import Words
from starflow.operators.grouping import aggregate
from starflow.operators.joins import lookup_join
from starflow.sources.scratch import temporary_folder

_SUFFIX_SCHEMA = "seed long, doc_id long, position int"
_MATCH_SCHEMA = "doc_id long, start int, end int"

_WINDOW_DTYPE = np.dtype([("key", "<i8"), ("doc_id", "<i8"), ("start", "<i4")])
_WINDOWS_AT_ONCE = 2**20


def find_repeats(
    docs: DataFrame, suffixes: SparseSuffixes = SparseSuffixes(), crowd: int = 1000
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of previously seen passages for documents that have any.

    Suffixes with a unique seed cannot match and are dropped before sorting. Suffixes that share a
    seed are compared in one task, unless there are more than ``crowd``. Such hot seeds are first
    expanded to full windows to reduce skew. Both paths give the same result.
    """
    deduped_docs = deduplicate_documents(
        select_texts(docs).filter("doc_id IS NOT NULL")
    )
    with temporary_folder(docs.sparkSession, "suffixes") as scratch:
        minimisers = store(
            map_texts(deduped_docs, suffixes.retained, _SUFFIX_SCHEMA), scratch
        )
        repeated_seeds = store(
            aggregate(minimisers, ["seed"], "count(*) AS uses").filter("uses > 1"),
            scratch,
        )
        candidate_positions = aggregate(
            lookup_join(
                minimisers,
                repeated_seeds,
                "seed",
                "doc_id, position",
                "inner",
                key_rows="uses",
            ),
            ["doc_id"],
            f"collect_list(position) FILTER (WHERE uses <= {crowd}) AS ordinary",
            f"collect_list(position) FILTER (WHERE uses > {crowd}) AS crowded",
        )
        candidate_docs = store(
            deduped_docs.join(candidate_positions, "doc_id"), scratch
        )
        regular_docs, hot_seed_docs = (
            candidate_docs.filter(f"size({column}) > 0").selectExpr(
                "doc_id", "text", f"{column} AS positions"
            )
            for column in ("ordinary", "crowded")
        )
        matches = _find_matches_by_sorting(regular_docs, suffixes)
        if (
            num_hot_suffixes := repeated_seeds.filter(f"uses > {crowd}")
            .selectExpr("sum(uses)")
            .first()[0]
        ):
            buckets = num_hot_suffixes * (suffixes.reach + 1) // _WINDOWS_AT_ONCE + 1
            matches = matches.union(
                _find_hot_seed_matches(hot_seed_docs, suffixes, buckets, scratch)
            )
        matches_by_doc = matches.repartition("doc_id").sortWithinPartitions("doc_id")
        schema = "doc_id long, spans array<struct<start: int, end: int>>"
        return store(map_partitions(matches_by_doc, _build_span_lists, schema))


def remove_repeats(
    docs: DataFrame, suffixes: SparseSuffixes = SparseSuffixes(), crowd: int = 1000
) -> DataFrame:
    """Remove repeated passages from each full ``text``, and add ``removed_words`` and ``spans``.

    Spans are zero-based, end-exclusive word ranges in the original text. Words are removed with
    their trailing whitespace; the rest is unchanged, and null text stays null. Rows are
    deduplicated by ``doc_id``, keeping the maximum text. Rows with a null id are deduplicated by
    text and excluded from matching. Other columns pass through unless an added column replaces
    them. Empty input produces empty output.
    """
    df, result_col = _with_repeat_removals(docs, suffixes, crowd)
    return with_struct_fields(
        df, col(result_col), ["text", "removed_words", "spans"]
    ).drop(result_col)


def strip_repeats(
    docs: DataFrame, suffixes: SparseSuffixes = SparseSuffixes()
) -> DataFrame:
    """Like :func:`remove_repeats`, but adds no columns and drops documents that lose every word."""
    df, result_col = _with_repeat_removals(docs, suffixes)
    remaining_docs = df.filter(
        rf"{result_col}.removed_words = 0 OR {result_col}.text RLIKE r'\S'"
    )
    return remaining_docs.withColumn("text", col(result_col)["text"]).drop(result_col)


def _with_repeat_removals(docs: DataFrame, *args) -> tuple[DataFrame, str]:
    """Add a result struct; return the DataFrame and its name. Texts without repeats skip Python."""
    df, col_name = join_doc_details(
        deduplicate_documents(docs), find_repeats(docs, *args)
    )
    has_repeats = col(col_name).isNotNull()
    text = text_column()
    cleaned_text = apply_arrow_udf(
        docs.sparkSession,
        _remove_spans,
        "string",
        when(has_repeats, text),
        col(col_name),
    )
    spans_sql = f"coalesce({col_name}, array())"
    result_struct = struct(
        when(has_repeats, cleaned_text).otherwise(text).alias("text"),
        expr(
            f"aggregate({spans_sql}, 0L, (n, span) -> n + span.end - span.start) AS removed_words"
        ),
        expr(f"{spans_sql} AS spans"),
    )
    return (
        with_struct_fields(df, struct(result_struct.alias(col_name)), [col_name]),
        col_name,
    )


def _find_matches_by_sorting(docs: DataFrame, suffixes: SparseSuffixes) -> DataFrame:
    contexts = map_partitions(
        docs,
        lambda batches: chain.from_iterable(
            map(suffixes.contexts, iter_text_slices(batches))
        ),
        f"{_SUFFIX_SCHEMA}, ahead binary, behind binary",
    )
    return map_partitions(
        contexts.repartition("seed").sortWithinPartitions("seed", "ahead"),
        lambda batches: map(suffixes.matches, rebatch_by_key(batches, "seed")),
        _MATCH_SCHEMA,
    )


def _find_hot_seed_matches(
    docs: DataFrame, suffixes: SparseSuffixes, buckets: int, scratch: str
) -> DataFrame:
    """Match windows map-side, then shuffle only the first occurrences to match across tasks."""

    def find_bucket_matches(bucket: pa.Table):
        windows = arrays.to_byte_buffers(bucket["windows"].combine_chunks())[0].view(
            _WINDOW_DTYPE
        )
        return _split_earliest_and_repeats(windows, suffixes.min_words)[1]

    schema = f"bucket long, windows binary, matches array<struct<{_MATCH_SCHEMA}>>"
    local_results = store(
        map_partitions(
            docs, partial(_deduplicate_local_windows, suffixes, buckets), schema
        ),
        scratch,
    )
    global_matches = map_groups(
        local_results.drop("matches").dropna(),
        ["bucket"],
        find_bucket_matches,
        _MATCH_SCHEMA,
    )
    return local_results.selectExpr("inline(matches)").union(global_matches)


def _deduplicate_local_windows(
    suffixes: SparseSuffixes, buckets: int, batches: Iterator[pa.RecordBatch]
):
    window_columns = (
        suffixes.whole_windows(docs) for docs in iter_text_slices(batches)
    )
    records = (np.rec.fromarrays(columns, _WINDOW_DTYPE) for columns in window_columns)
    for windows in map(np.concatenate, batch_by_size(records, _WINDOWS_AT_ONCE)):
        earliest, (ids, starts, ends) = _split_earliest_and_repeats(
            windows, suffixes.min_words
        )
        matches = arrays.struct_array(doc_id=ids, start=starts, end=ends)
        yield [None], [None], arrays.list_array(matches, np.array([0, len(ids)]))

        earliest = earliest[np.argsort(earliest["key"] % buckets)]
        bucket_ids = earliest["key"] % buckets
        offsets = arrays.run_offsets(bucket_ids)
        packed_windows = arrays.binary_array(earliest, offsets)
        yield bucket_ids[offsets[:-1]], packed_windows, pa.nulls(len(packed_windows))


def _split_earliest_and_repeats(
    windows: np.ndarray, width: int
) -> tuple[np.ndarray, tuple]:
    """Return the first occurrence of each window and the merged spans of its duplicates."""
    windows = windows[np.lexsort((windows["start"], windows["doc_id"], windows["key"]))]
    is_earliest = arrays.run_start_mask(windows["key"])
    duplicates = windows[~is_earliest]
    return windows[is_earliest], _merge_spans(
        duplicates["doc_id"], duplicates["start"], duplicates["start"] + width
    )


def _merge_spans(
    ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort spans and merge overlapping or adjacent ones within each document."""
    order = np.lexsort((starts, ids))
    ids = ids[order]
    starts = starts[order]
    ends = ends[order]
    doc_offsets = np.cumsum(arrays.run_start_mask(ids)) << 32
    prev_max_ends = np.append(0, np.maximum.accumulate(doc_offsets + ends))[:-1]
    group_starts = np.flatnonzero(doc_offsets + starts > prev_max_ends)
    return (
        ids[group_starts],
        starts[group_starts],
        np.maximum.reduceat(ends, group_starts),
    )


def _build_span_lists(batches: Iterator[pa.RecordBatch]):
    for matches in rebatch_by_key(batches, "doc_id"):
        ids, starts, ends = _merge_spans(
            *(column.to_numpy() for column in matches.columns)
        )
        offsets = arrays.run_offsets(ids)
        spans = arrays.struct_array(start=starts, end=ends)
        yield ids[offsets[:-1]], arrays.list_array(spans, offsets)


def _remove_spans(text: pa.Array, spans: pa.Array) -> pa.Array:
    words, flat_spans = Words(text), spans.flatten()
    doc_idx = arrays.run_indices(spans.value_lengths().fill_null(0).to_numpy())
    starts, ends = (
        flat_spans.field(name).to_numpy() + words.offsets[doc_idx]
        for name in ("start", "end")
    )
    text_bounds = np.append(words.text_starts - 1, len(words.data))
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], text_bounds[doc_idx + 1]
    )

    keep_mask = np.ones(len(words.data), bool)
    keep_mask[text_bounds[:-1]] = False
    keep_mask[
        arrays.concat_ranges(words.starts[starts], byte_ends - words.starts[starts])
    ] = False
    offsets = arrays.lengths_to_offsets(arrays.run_sums(keep_mask, text_bounds))
    return arrays.binary_array(words.data[keep_mask], offsets).view(pa.string())
