"""Near-duplicate document detection using MinHash LSH.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Assign representatives to buckets by signature band.
3. Compare full signatures within each bucket to form candidate clusters.
4. Compare full shingle sets within each cluster, so each set is shuffled to only one cluster.
5. Compute the connected components of the confirmed links.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col
from xxhash import xxh3_128_digest

from starflow.llm.arrays import binary_array, lengths_to_offsets
from starflow.llm.components import star_components
from starflow.llm.documents import deduplicate_documents, select_texts, join_doc_details
from starflow.llm.linking import BLOCK_BYTES, spanning_links
from starflow.llm.minhash import SIGNATURE_TYPE, MinHash
from starflow.llm.tasks import map_texts, store
from starflow.operators.grouping import aggregate
from starflow.operators.joins import broadcast_if_small, lookup_join
from starflow.sources.scratch import temporary_folder


def near_duplicate_components(
    docs: DataFrame, minhash: MinHash = MinHash(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in a connected component of similar texts, and that document
    is kept. A task compares at most about ``2 * block_bytes`` of signatures or sets, or two
    oversized sets.

    Null texts and texts without words are never linked. Rows are deduplicated by ``doc_id``, keeping
    the maximum text, and rows with a null ``doc_id`` are dropped. Other columns are ignored. Empty
    input gives empty output.
    """
    unique_docs = deduplicate_documents(select_texts(docs).filter("doc_id IS NOT NULL"))
    with temporary_folder(docs.sparkSession, "minhash") as scratch:
        schema = "doc_id long, n_shingles long, digest binary, signature binary"
        sketches = store(
            map_texts(unique_docs, partial(_compute_sketches, minhash), schema), scratch
        )
        agg_exprs = (
            "min(doc_id) AS doc_id",
            "min(signature) AS content",
            "count(*) AS copies",
        )
        representatives = store(
            aggregate(sketches.filter("n_shingles > 0"), ["digest"], *agg_exprs),
            scratch,
        )

        bucketed = store(_with_buckets(representatives, minhash, scratch), scratch)
        candidate_links = spanning_links(
            bucketed, minhash.compare_signatures, scratch, block_bytes
        )
        candidates = unique_docs.join(
            broadcast_if_small(star_components(candidate_links, scratch)), "doc_id"
        )
        schema = "doc_id long, content binary, component_id long"
        shingle_sets = store(
            map_texts(candidates, partial(_compute_shingle_sets, minhash), schema),
            scratch,
        )
        shingle_sets = shingle_sets.withColumn("groups", array("component_id"))
        confirmed_links = spanning_links(
            shingle_sets, minhash.compare_sets, scratch, block_bytes
        )

        clusters = representatives.join(
            star_components(confirmed_links, scratch), "doc_id", "left"
        )
        clusters = clusters.filter("copies > 1 OR component_id <> doc_id").selectExpr(
            "digest", "copies", "coalesce(component_id, doc_id) AS component_id"
        )
        joined = lookup_join(
            sketches, store(clusters, scratch), "digest", "doc_id", key_rows="copies"
        )
        component_expr = "coalesce(component_id, doc_id) AS component_id"
        components = store(joined.selectExpr("doc_id", "n_shingles", component_expr))
    return components.selectExpr("*", "doc_id = component_id AS kept")


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one unmodified row per component found by :func:`near_duplicate_components`.

    Rows with a null ``doc_id`` skip similarity matching and are deduplicated by exact text.
    """
    duplicates = (
        near_duplicate_components(docs, minhash)
        .filter("NOT kept")
        .select("doc_id", "kept")
    )
    joined, marker_col = join_doc_details(deduplicate_documents(docs), duplicates)
    return joined.filter(col(marker_col).isNull()).drop(marker_col)


def _with_buckets(
    representatives: DataFrame, minhash: MinHash, scratch: str
) -> DataFrame:
    """Return signatures that share LSH buckets with others, with those buckets in ``groups``.

    Similar texts share at least ``sure_bands`` buckets, so they still collide if each skips its
    ``sure_bands - 1`` largest. This prunes buckets caused only by boilerplate. A bucket's group id
    is a hash of its members, so buckets containing the same documents are deduplicated.
    """
    band_bytes = minhash.band_rows * SIGNATURE_TYPE.itemsize
    band_exprs = (
        f"xxhash64({n}, substr(content, {n * band_bytes + 1}, {band_bytes}))"
        for n in range(minhash.bands)
    )
    entries = representatives.selectExpr(
        "doc_id", f"explode(array({', '.join(band_exprs)})) AS bucket"
    )
    buckets = aggregate(
        entries,
        ["bucket"],
        "count(*) AS members",
        "bit_xor(xxhash64(doc_id)) AS group_id",
    )
    shared_buckets = store(buckets.filter("members > 1"), scratch)
    buckets_by_doc = aggregate(
        lookup_join(
            entries, shared_buckets, "bucket", "doc_id", "inner", key_rows="members"
        ),
        ["doc_id"],
        "sort_array(collect_list(struct(members, group_id))).group_id AS groups",
        f"count(*) - {minhash.sure_bands - 1} AS needed",
    )
    selected_buckets = buckets_by_doc.filter("needed > 0").selectExpr(
        "doc_id", "array_distinct(slice(groups, 1, int(needed))) AS groups"
    )
    return representatives.select("doc_id", "content").join(selected_buckets, "doc_id")


def _compute_sketches(minhash: MinHash, docs: pa.RecordBatch):
    sets = minhash.shingle_sets(docs["text"])
    signatures = binary_array(minhash.signatures(sets), np.arange(len(sets) + 1))
    return (
        docs["doc_id"],
        list(map(len, sets)),
        list(map(xxh3_128_digest, sets)),
        signatures,
    )


def _compute_shingle_sets(minhash: MinHash, docs: pa.RecordBatch):
    sets = minhash.shingle_sets(docs["text"])
    offsets = lengths_to_offsets(np.fromiter(map(len, sets), np.int64))
    return (
        docs["doc_id"],
        binary_array(np.concatenate(sets), offsets),
        docs["component_id"],
    )
