"""A Katz backoff language model (Katz, 1987), trained on a full corpus without n-gram pruning.

The probability of an observed n-gram is its Good-Turing discounted count divided by its history's
count. For an unseen n-gram, it is the history's backoff weight times the next lower-order
probability. The weight redistributes exactly the discounted mass, so each history's probabilities
sum to one. The mass discounted from unigrams is assigned to out-of-vocabulary words. If a history
has no discounted mass, its count is incremented by one.

Counts and weights are stored in hash-partitioned Parquet tables and are never collected. Each block
of documents looks up its distinct n-grams in the partitions, then processes its tokens locally.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starflow.llm import shards
from starflow.llm.arrays import run_sums
from starflow.llm.ngrams import Block, TokenBlocks, iter_blocks
from starflow.llm.tasks import Columns, map_cogroups, map_partitions, store, write
from starflow.operators.grouping import aggregate, union_all
from starflow.sources.files import read_text, write_text
from starflow.sources.scratch import create_scratch_folder, temporary_folder

BLOCK_TOKENS = 2**21

type Found = dict[str, np.ndarray]


@dataclass(frozen=True)
class KatzParams:
    """Model parameters, excluding the count and backoff tables.

    ``discounts[n - 1][c]`` is the fraction of an n-gram count ``c`` retained after discounting.
    """

    shards: int
    train_tokens: int
    vocabulary: int
    discounts: list[list[float]]
    freed_by_words: float

    @property
    def order(self) -> int:
        return len(self.discounts)

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        return counts * np.take(
            self.discounts[order - 1], counts.astype(np.int64), mode="clip"
        )

    def probabilities(self, order: int, block: Block, found: Found) -> np.ndarray:
        """Return each token's probability given the preceding ``order - 1`` tokens."""
        discounted = self.discounted(order, found[_counts_table_name(order)][:, 0])[
            block.grams(order).indices
        ]
        if order == 1:
            total = self.train_tokens + (self.freed_by_words == 0)
            return (
                np.where(discounted > 0, discounted, self.freed_by_words or 1) / total
            )
        totals, weights = found[_backoffs_table_name(order)].T
        weights = np.where(totals > 0, weights, 1)
        histories = block.histories(order).indices
        backoff_probs = weights[histories] * self.probabilities(order - 1, block, found)
        return np.divide(
            discounted, totals[histories], out=backoff_probs, where=discounted > 0
        )


@dataclass(frozen=True)
class KatzModel:
    folder: str
    constants: KatzParams

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "KatzModel":
        return cls(
            model_dir,
            KatzParams(**json.loads(read_text(spark, f"{model_dir}/constants.json"))),
        )


def fit_katz(
    docs: DataFrame,
    order: int = 2,
    discount_threshold: int = 5,
    output: str | None = None,
    passes: int = 4,
    block_tokens: int = BLOCK_TOKENS,
) -> KatzModel:
    """Train a model on the full text of every row and save it to the new directory ``output``.

    Counts above ``discount_threshold`` are not discounted. Null text is treated as empty, and
    duplicate rows are each counted. With empty input, every word is out of vocabulary. Table
    lookups are split into ``passes`` passes, which reduces scratch space without changing the result.
    """
    spark = docs.sparkSession
    model_dir = output or create_scratch_folder(spark, "katz")
    with temporary_folder(spark, "ngrams") as scratch:
        corpus = TokenBlocks(docs, block_tokens, scratch)
        hop = shards.Hop.first(corpus.tokens // block_tokens + 1)
        partial_counts = map_partitions(
            corpus.rows, partial(_local_counts, order, hop), shards.ENTRY_SCHEMA
        )
        counts = write(hop.summed(partial_counts, columns=1), f"{model_dir}/counts")

        histograms = _counts_of_counts(counts, order, discount_threshold + 2)
        discounts = [
            good_turing_discounts(histogram, discount_threshold)
            for histogram in histograms
        ]
        leftover_mass = sum(
            histograms[0][c] * c * (1 - ratio) for c, ratio in enumerate(discounts[0])
        )
        params = KatzParams(
            hop.shards, corpus.tokens, sum(histograms[0]), discounts, leftover_mass
        )
        model = KatzModel(model_dir, params)

        for n in range(2, order + 1):
            parts, mass_fn = _table_widths(n - 1) | {_counts_table_name(n): 1}, partial(
                _compute_history_masses, params, hop, n
            )
            pass_dfs = _map_blocks_with_lookups(
                model, corpus, parts, mass_fn, shards.ENTRY_SCHEMA, passes
            )
            sums = union_all(
                [store(hop.summed(df, columns=3), scratch) for df in pass_dfs]
            )
            write(
                hop.combined(sums, 3, _total_and_backoff_weight),
                f"{model_dir}/{_backoffs_table_name(n)}",
            )
    write_text(spark, f"{model_dir}/constants.json", json.dumps(asdict(params)))
    return model


def score_documents(
    docs: DataFrame, model: KatzModel, passes: int = 4, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the log10 probability of the full text, including the end-of-text token. All
    out-of-vocabulary words map to one token, so interpret it together with ``n_known``.
    ``base_score`` is the same measure under a unigram model with add-one smoothing. Null text is
    treated as empty, so only the end token is scored. Rows are scored independently, even with null
    or duplicate ids. Other columns are ignored, and empty input produces empty output.
    """
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    with temporary_folder(docs.sparkSession, "ngrams") as scratch:
        corpus = TokenBlocks(docs, block_tokens, scratch)
        parts = _table_widths(model.constants.order)
        score_fn = partial(_scores, model.constants)
        return union_all(
            list(
                map(
                    store,
                    _map_blocks_with_lookups(
                        model, corpus, parts, score_fn, schema, passes
                    ),
                )
            )
        )


def good_turing_discounts(histogram: list[int], threshold: int) -> list[float]:
    """Return Katz discount ratios indexed by count. The last ratio is always 1.

    ``histogram[c]`` is the number of n-grams seen ``c`` times. The threshold is lowered if the data
    is too sparse or irregular to give ratios in (0, 1].
    """
    for cutoff in range(threshold, 1, -1):
        if (
            all(histogram[1 : cutoff + 2])
            and (correction := (cutoff + 1) * histogram[cutoff + 1] / histogram[1]) < 1
        ):
            turing_ratios = [
                (c + 1) * histogram[c + 1] / (c * histogram[c])
                for c in range(1, cutoff + 1)
            ]
            ratios = [
                (ratio - correction) / (1 - correction) for ratio in turing_ratios
            ]
            if all(0 < ratio <= 1 for ratio in ratios):
                return [1.0, *ratios, 1.0]
    return [1.0]


def _counts_table_name(order: int) -> str:
    return f"counts-{order}"


def _backoffs_table_name(order: int) -> str:
    return f"backoffs-{order}"


def _table_widths(order: int) -> dict[str, int]:
    """Return the number of values per key for each model table up to ``order``."""
    count_tables = {_counts_table_name(n): 1 for n in range(1, order + 1)}
    return count_tables | {_backoffs_table_name(n): 2 for n in range(2, order + 1)}


def _map_blocks_with_lookups(
    model: KatzModel,
    corpus: TokenBlocks,
    parts: dict[str, int],
    block_fn: Callable[[Block, Found], Columns],
    schema: str,
    passes: int,
) -> Iterator[DataFrame]:
    """Apply ``block_fn`` to each block and its lookup results from the tables in ``parts``.

    Yields one DataFrame per pass.
    """
    table_dirs = {"counts" if part.startswith("counts") else part for part in parts}
    paths = [f"{model.folder}/{name}" for name in sorted(table_dirs)]
    table = corpus.rows.sparkSession.read.schema(shards.ENTRY_SCHEMA).parquet(*paths)
    table = table.filter(table["part"].isin(list(parts)))

    def process_block(block_rows: pa.Table, responses: pa.Table) -> Columns:
        return block_fn(
            Block(block_rows.to_pylist()[0]),
            shards.merge_responses_by_part(responses, parts),
        )

    hop = shards.Hop.first(model.constants.shards)
    build_requests = partial(_build_lookup_requests, hop, model.constants.order, parts)
    blocks_by_pass = corpus.in_turns(passes)
    for blocks in blocks_by_pass:
        requests = map_partitions(blocks, build_requests, shards.REQUEST_SCHEMA)
        responses = hop.answered(
            requests, corpus.full_blocks / len(blocks_by_pass), table, parts
        )
        yield map_cogroups(blocks, responses, ["block"], process_block, schema)


def _build_lookup_requests(
    hop: shards.Hop, order: int, parts: dict, batches: Iterator[pa.RecordBatch]
):
    for block in iter_blocks(batches):
        for n in range(order, 0, -1):
            if _backoffs_table_name(n) in parts:
                yield hop.requests(
                    block.number, _backoffs_table_name(n), block.histories(n).keys
                )
            if _counts_table_name(n) in parts:
                yield hop.requests(
                    block.number, _counts_table_name(n), block.gram_keys(n)
                )


def _local_counts(order: int, hop: shards.Hop, batches: Iterator[pa.RecordBatch]):
    for block in iter_blocks(batches):
        for n in range(1, order + 1):
            keys, indices = block.grams(n)
            yield hop.entries(
                block.number, _counts_table_name(n), keys, np.bincount(indices)
            )


def _counts_of_counts(counts: DataFrame, order: int, max_count: int) -> list[list[int]]:
    """Return a histogram of n-gram counts for each order, with counts capped at ``max_count``."""

    def compute_histograms(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for part, compressed in zip(batch["part"], batch["numbers"], strict=True):
                capped_counts = np.minimum(
                    shards.decompress_array(compressed.as_py(), np.float64), max_count
                ).astype(np.int64)
                yield [part] * (max_count + 1), np.arange(max_count + 1), np.bincount(
                    capped_counts, minlength=max_count + 1
                )

    shard_histograms = map_partitions(
        counts.drop("keys"), compute_histograms, "part string, seen int, grams long"
    )
    totals = aggregate(shard_histograms, ["part", "seen"], "sum(grams)").collect()
    frequencies = {(part, count): num_ngrams for part, count, num_ngrams in totals}
    return [
        [frequencies.get((_counts_table_name(n), c), 0) for c in range(max_count + 1)]
        for n in range(1, order + 1)
    ]


def _compute_history_masses(
    params: KatzParams, hop: shards.Hop, order: int, block: Block, found: Found
):
    """Compute each history's count, leftover mass, and the lower-order mass of its continuations.

    Both masses are sums over distinct n-grams, so each occurrence of an n-gram with count ``c`` is
    weighted by ``1 / c``.
    """
    ngrams = block.grams(order)
    histories = block.histories(order)
    counts = found[_counts_table_name(order)][:, 0]
    leftover_mass = (1 - params.discounted(order, counts) / counts)[ngrams.indices]
    lower_order_mass = (
        params.probabilities(order - 1, block, found) / counts[ngrams.indices]
    )
    sums = np.column_stack(
        [
            np.bincount(histories.indices, weights)
            for weights in (None, leftover_mass, lower_order_mass)
        ]
    )
    observed = np.flatnonzero(sums[:, 0])
    return hop.entries(
        block.number,
        _backoffs_table_name(order),
        histories.keys[observed],
        sums[observed],
    )


def _total_and_backoff_weight(masses: np.ndarray) -> np.ndarray:
    counts, leftover_mass, lower_order_mass = masses.T
    totals = counts + (leftover_mass == 0)
    return np.column_stack(
        [
            totals,
            np.where(leftover_mass == 0, 1, leftover_mass)
            / totals
            / (1 - lower_order_mass),
        ]
    )


def _scores(params: KatzParams, block: Block, found: Found):
    counts = found[_counts_table_name(1)][:, 0]
    token_indices = block.grams(1).indices
    base_log_probs = np.log10(
        (counts + 1) / (params.train_tokens + params.vocabulary + 1)
    )
    katz_log_probs = np.log10(params.probabilities(params.order, block, found))
    sums = (
        run_sums(values, block.offsets)
        for values in (
            (counts > 0)[token_indices],
            base_log_probs[token_indices],
            katz_log_probs,
        )
    )
    return block.doc_ids, block.lengths, *sums
