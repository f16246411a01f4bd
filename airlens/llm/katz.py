"""An n-gram language model with Katz backoff (Katz, 1987), trained on the full corpus without pruning.

The probability of a seen n-gram is its Good-Turing discounted count divided by its context total. For an unseen one it
is the context's backoff weight times the next lower-order probability, where the weight normalises each context's
probabilities to sum to 1. The discounted unigram mass is spread uniformly over unseen words, so gibberish scores low.

The vocabulary, counts and weights are stored in sharded tables. Documents are grouped into blocks; each block looks up
its distinct n-grams in the shards and then evaluates the backoff recursion for every token.
"""

import functools
import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from airlens.llm.arrays import sizes_to_bounds, list_sums
from airlens.llm.frames import (
    BATCH_BYTES,
    with_arrow_columns,
    estimate_batch_count,
    bounded_batches,
    text_column,
    create_workspace,
)
from airlens.llm.packs import PACKS_SCHEMA, ShuffleRouter, pack, unpack
from airlens.llm.sharded import (
    ShardedTable,
    unpack_lookup_results,
    lookup_keys,
    distinct_by_shard,
    map_blocks,
    keys_by_shard,
    partial_counts,
    partial_sums,
    merge_partial_sums,
)
from airlens.llm.texts import TextBatch, to_utf8_bytes
from airlens.sources.folders import Folder
from airlens.sources.scratch import Workspace

DEFAULT_ORDER = 2

# ID 0 is reserved for unknown words. The end token also pads the context at the start of a text.
_END_TOKEN_ID = 1


@dataclass(frozen=True)
class KatzEstimates:
    """In-memory model parameters. ``discounts[n - 1][r]`` is the fraction of count retained by n-grams seen r times."""

    train_tokens: int
    distinct_tokens: int
    unigram_total: float
    unseen_words: int
    unknown_probability: float
    discounts: list[list[float]]

    def log_probabilities(
        self, counts: list[np.ndarray], contexts: list[np.ndarray]
    ) -> np.ndarray:
        """Compute token log10 probabilities from n-gram counts, context totals and log weights, lowest order first."""
        if contexts:
            totals, log_weights = contexts[-1]
            result = log_weights + self.log_probabilities(counts[:-1], contexts[:-1])
        else:
            totals = np.full_like(counts[0], self.unigram_total)
            result = np.full_like(counts[0], np.log10(self.unknown_probability))
        seen = np.flatnonzero(counts[-1])
        result[seen] = np.log10(
            _apply_discounts(counts[-1][seen], self.discounts[len(contexts)])
            / totals[seen]
        )
        return result


@dataclass(frozen=True)
class KatzModel:
    """A fitted model: word IDs, n-gram counts (order 1 and up), and context totals and log weights (order 2 and up)."""

    estimates: KatzEstimates
    vocabulary: ShardedTable
    counts: list[ShardedTable]
    contexts: list[ShardedTable]


def good_turing_discounts(frequencies: list[int]) -> list[float]:
    """Compute Katz discount ratios from ``frequencies[r]``, the number of n-grams seen r times.

    The last ratio applies to all higher r. Counts too irregular to give a ratio between 0 and 1 are not discounted.
    """
    max_count = len(frequencies) - 1
    discounts = [1.0] * len(frequencies)
    if max_count * frequencies[max_count] < frequencies[1]:
        correction = max_count * frequencies[max_count] / frequencies[1]
        for count in (count for count in range(1, max_count) if frequencies[count]):
            turing_ratio = (
                (count + 1) * frequencies[count + 1] / (count * frequencies[count])
            )
            discount = (turing_ratio - correction) / (1 - correction)
            discounts[count] = discount if 0 < discount < 1 else 1.0
    return discounts


def _apply_discounts(counts: np.ndarray, discounts: list[float]) -> np.ndarray:
    return counts * np.take(discounts, counts.astype(np.int64), mode="clip")


def _reserve_backoff_mass(totals, backoff_mass):
    """Add a pseudocount to contexts with no backoff mass, so that no token has zero probability."""
    return totals + (backoff_mass == 0), backoff_mass + (backoff_mass == 0)


def _extract_ngrams(ids: np.ndarray, order: int) -> np.ndarray:
    """Return the n-gram ending at each token. Every text in ``ids`` must end with ``_END_TOKEN_ID``."""
    parts = [ids]
    while len(parts) < order:
        previous_ids = np.roll(parts[0], 1)
        parts.insert(
            0,
            (
                previous_ids
                if len(parts) == 1
                else np.where(parts[0] == _END_TOKEN_ID, _END_TOKEN_ID, previous_ids)
            ),
        )
    return np.array(parts)


def _build_word_blocks(
    docs: DataFrame, router: ShuffleRouter, batch_bytes: int
) -> DataFrame:
    """Tokenise documents into blocks of distinct word hashes (``pack``), word slots, document IDs and word counts."""

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, batch_bytes):
            texts = TextBatch([text.lower() for text in to_utf8_bytes(batch["text"])])
            word_hashes, slots = distinct_by_shard(
                texts.word_hashes().view(np.int64)[None], router
            )
            block = {
                "pack": [pack(word_hashes)],
                "slots": [pack(slots[None])],
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "sizes": [texts.word_counts],
            }
            yield pa.record_batch(block)

    schema = "pack binary, slots binary, doc_ids array<bigint>, sizes array<bigint>"
    blocks = docs.select(text_column(), col("doc_id").cast("bigint")).mapInArrow(
        tokenise, schema
    )
    return blocks.withColumn("node", monotonically_increasing_id())


def _assign_word_ids(blocks: DataFrame, router: ShuffleRouter) -> DataFrame:
    """Assign an ID to every word. Words that occur in many blocks get smaller IDs, which pack more compactly."""

    def count_block_words(_: int, word_hashes: np.ndarray) -> pa.Table:
        return partial_counts(word_hashes, router)

    def assign_ids(shard: int, block_counts: np.ndarray) -> np.ndarray:
        return (
            _END_TOKEN_ID
            + 1
            + shard
            + router.targets * np.argsort(np.argsort(-block_counts, kind="stable"))
        )

    return merge_partial_sums(
        map_blocks(blocks, count_block_words), router, 1, assign_ids
    )


def _build_id_blocks(
    blocks: DataFrame,
    block_router: ShuffleRouter,
    vocabulary: ShardedTable,
    workspace: Workspace,
) -> DataFrame:
    """Convert word blocks to blocks whose ``pack`` holds all token IDs, and release the input blocks."""

    def encode(block: pa.Table, lookup_results: pa.Table) -> pa.Table:
        ids = unpack_lookup_results(
            unpack(block["slots"])[0], lookup_results["pack"], 1
        )[0]
        terminated_ids = np.insert(
            ids, np.cumsum(block["sizes"][0].values.to_numpy()), _END_TOKEN_ID
        )
        return block.select(["node", "doc_ids"]).append_column(
            "pack", [[pack(terminated_ids[None])]]
        )

    lookup_df = lookup_keys(
        blocks, block_router, vocabulary, lambda word_hashes: word_hashes, workspace
    )
    cogrouped = blocks.drop("pack").groupBy("node").cogroup(lookup_df.groupBy("node"))
    encoded_df = workspace.table(
        cogrouped.applyInArrow(
            encode, "node bigint, doc_ids array<bigint>, pack binary"
        )
    )
    workspace.release(blocks, lookup_df)
    return encoded_df


def _count_ngrams(blocks: DataFrame, router: ShuffleRouter, order: int) -> DataFrame:
    def count_block_ngrams(_: int, ids: np.ndarray) -> pa.Table:
        return partial_counts(_extract_ngrams(ids[0], order), router)

    return merge_partial_sums(map_blocks(blocks, count_block_ngrams), router, order)


def _summarise_counts(
    counts_df: DataFrame, max_count: int
) -> tuple[int, int, list[int]]:
    """Return the total count, the number of entries, and a histogram of the counts from 0 to ``max_count``."""

    def compute_shard_stats(batch: pa.RecordBatch) -> dict:
        shard_counts = (
            unpack([packed])[-1].view(float).astype(np.int64)
            for packed in batch["pack"]
        )
        rows = [
            [
                counts.sum(),
                len(counts),
                *np.bincount(counts[counts <= max_count], minlength=max_count + 1),
            ]
            for counts in shard_counts
        ]
        return {"figures": rows}

    stats_df = with_arrow_columns(
        counts_df, ["pack"], compute_shard_stats, "figures array<bigint>"
    )
    sums = stats_df.agg(
        *(F.sum(col("figures")[index]) for index in range(max_count + 3))
    ).first()
    total, num_entries, *frequencies = (value or 0 for value in sums)
    return total, num_entries, frequencies


def _evaluate_blocks(
    model: KatzModel,
    blocks: DataFrame,
    block_router: ShuffleRouter,
    get_ngrams: Callable[[np.ndarray], np.ndarray],
    aggregate: Callable[[pa.Table, np.ndarray, np.ndarray, np.ndarray], pa.Table],
    schema: str,
    workspace: Workspace,
) -> DataFrame:
    """Score the n-grams in each block and return the output of ``aggregate``.

    ``aggregate`` receives the block, its records, the unigram count of each n-gram's last word, and the n-grams' log
    probabilities.
    """
    order = len(model.counts)
    router = model.vocabulary.router
    estimates = model.estimates
    # Slices of an n-gram that form each table's lookup key: its suffixes, then their contexts.
    key_slices = [slice(-n, None) for n in range(1, order + 1)] + [
        slice(-n, -1) for n in range(2, order + 1)
    ]

    def make_key_extractor(key_slice: slice):
        return lambda records: keys_by_shard(get_ngrams(records)[key_slice], router)

    def evaluate(block: pa.Table, lookup_results: pa.Table) -> pa.Table:
        records, table_values = unpack(block["pack"]), []
        ngrams = get_ngrams(records)
        for table_index, key_slice in enumerate(key_slices):
            slots = distinct_by_shard(ngrams[key_slice], router)[1]
            packs = lookup_results["pack"].filter(
                pc.equal(lookup_results["table"], table_index)
            )
            table_values.append(
                unpack_lookup_results(slots, packs, 1 if table_index < order else 2)
            )
        counts = [values[0] for values in table_values[:order]]
        return aggregate(
            block,
            records,
            counts[0],
            estimates.log_probabilities(counts, table_values[order:]),
        )

    tables = [*model.counts, *model.contexts]
    lookup_dfs = [
        lookup_keys(
            blocks, block_router, table, make_key_extractor(key_slice), workspace
        )
        for table, key_slice in zip(tables, key_slices)
    ]
    tagged_dfs = (
        df.withColumn("table", lit(table_index))
        for table_index, df in enumerate(lookup_dfs)
    )
    cogrouped = blocks.groupBy("node").cogroup(
        functools.reduce(DataFrame.union, tagged_dfs).groupBy("node")
    )
    result_df = workspace.table(cogrouped.applyInArrow(evaluate, schema))
    workspace.release(*lookup_dfs)
    return result_df


def _compute_backoff_weights(
    lower_model: KatzModel,
    counts: ShardedTable,
    discounts: list[float],
    workspace: Workspace,
) -> ShardedTable:
    """Compute the total count and log10 backoff weight of each context.

    The weight is the probability mass removed by discounting, divided by the mass that ``lower_model`` assigns to
    words never seen after the context.
    """
    router = counts.router

    def sum_by_context(
        _block: pa.Table,
        records: np.ndarray,
        _counts: np.ndarray,
        lower_log_probs: np.ndarray,
    ) -> pa.Table:
        raw_counts = records[-1].view(float)
        return partial_sums(
            records[:-2],
            [
                raw_counts,
                raw_counts - _apply_discounts(raw_counts, discounts),
                10**lower_log_probs,
            ],
            router,
        )

    def compute_weights(_: int, sums: np.ndarray) -> list[np.ndarray]:
        totals, backoff_mass = _reserve_backoff_mass(sums[0], sums[1])
        return [totals, np.log10(backoff_mass / totals / (1 - sums[2]))]

    partial_df = _evaluate_blocks(
        lower_model,
        counts.rows,
        router,
        lambda records: records[1:-1],
        sum_by_context,
        PACKS_SCHEMA,
        workspace,
    )
    contexts = ShardedTable(
        workspace.keep(
            merge_partial_sums(
                partial_df, router, len(lower_model.counts), compute_weights
            )
        ),
        router,
    )
    workspace.release(partial_df)
    return contexts


def fit_katz(
    docs: DataFrame,
    order: int = DEFAULT_ORDER,
    max_discounted: int = 5,
    unseen_words: int | None = None,
    batch_bytes: int = BATCH_BYTES,
    fanout: int = ShuffleRouter.fanout,
) -> KatzModel:
    """Fit a Katz backoff model on all n-grams up to ``order``, discounting counts up to ``max_discounted``.

    All rows are counted, including duplicates. Each text is tokenised into words, with ASCII letters lowercased,
    followed by an end token. Words are identified by a 64-bit hash. ``unseen_words`` is the assumed number of
    out-of-vocabulary words and defaults to the observed vocabulary size. With empty input, every token is unknown and
    has probability 1.

    The tables remain in the shared folder until the application ends; use ``save_model`` to persist them.
    ``batch_bytes`` and ``fanout`` affect execution only, never the result.
    """
    router = ShuffleRouter(estimate_batch_count(docs, batch_bytes), fanout)
    with create_workspace(docs, "language-model") as workspace:
        word_blocks = workspace.table(_build_word_blocks(docs, router, batch_bytes))
        vocabulary = ShardedTable(
            workspace.keep(_assign_word_ids(word_blocks, router)), router
        )
        id_blocks = _build_id_blocks(word_blocks, router, vocabulary, workspace)
        tables = [
            ShardedTable(workspace.keep(_count_ngrams(id_blocks, router, n)), router)
            for n in range(1, order + 1)
        ]
        workspace.release(id_blocks)

        num_tokens, vocab_size, frequencies = _summarise_counts(
            tables[0].rows, max_discounted + 1
        )
        discounts = good_turing_discounts(frequencies)
        backoff_mass = sum(
            count * frequency * (1 - discounts[count])
            for count, frequency in enumerate(frequencies)
        )
        total, backoff_mass = _reserve_backoff_mass(num_tokens, backoff_mass)
        unseen_words = unseen_words or max(vocab_size, 1)
        estimates = KatzEstimates(
            num_tokens,
            vocab_size,
            total,
            unseen_words,
            backoff_mass / total / unseen_words,
            [discounts],
        )
        model = KatzModel(estimates, vocabulary, tables[:1], [])
        for counts in tables[1:]:
            discounts = good_turing_discounts(
                _summarise_counts(counts.rows, max_discounted + 1)[2]
            )
            contexts = _compute_backoff_weights(model, counts, discounts, workspace)
            estimates = replace(
                model.estimates, discounts=[*model.estimates.discounts, discounts]
            )
            model = KatzModel(
                estimates,
                vocabulary,
                [*model.counts, counts],
                [*model.contexts, contexts],
            )
        return model


def score_documents(
    docs: DataFrame, model: KatzModel, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` (log10 probability) for each row.

    ``n_known`` counts the tokens seen in training, and ``base_score`` is a unigram baseline with add-one smoothing. A
    null or empty text is scored as a single end token, and long texts are not truncated. Rows are scored independently,
    so duplicate rows and rows with a null ID are preserved. Other columns are ignored.
    """
    router = model.vocabulary.router
    estimates = model.estimates

    def sum_by_document(
        block: pa.Table, ids: np.ndarray, counts: np.ndarray, log_probs: np.ndarray
    ) -> pa.Table:
        sizes = np.diff(np.flatnonzero(ids[0] == _END_TOKEN_ID), prepend=-1)
        bounds = sizes_to_bounds(sizes)
        baseline_log_probs = np.log10(
            (counts + 1) / (estimates.train_tokens + estimates.distinct_tokens + 1)
        )
        scores = {
            "doc_id": block["doc_ids"][0].values,
            "n_tokens": sizes,
            "n_known": list_sums(counts > 0, bounds, np.int64),
            "base_score": list_sums(baseline_log_probs, bounds),
            "score": list_sums(log_probs, bounds),
        }
        return pa.table(scores)

    block_router = ShuffleRouter(estimate_batch_count(docs, batch_bytes), router.fanout)
    order = len(model.counts)
    schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
    with create_workspace(docs, "text-scores") as workspace:
        id_blocks = _build_id_blocks(
            workspace.table(_build_word_blocks(docs, router, batch_bytes)),
            block_router,
            model.vocabulary,
            workspace,
        )
        return workspace.keep(
            _evaluate_blocks(
                model,
                id_blocks,
                block_router,
                lambda ids: _extract_ngrams(ids[0], order),
                sum_by_document,
                schema,
                workspace,
            )
        )


def save_model(model: KatzModel, folder: Folder) -> None:
    """Publish the model as a new version in ``folder``."""
    with folder.new_version() as staging_dir:
        for table_index, table in enumerate(
            [model.vocabulary, *model.counts, *model.contexts]
        ):
            table.rows.write.parquet((staging_dir / f"table-{table_index}").path)
        metadata = {
            "estimates": asdict(model.estimates),
            "router": asdict(model.vocabulary.router),
        }
        staging_dir.write_text("model.json", json.dumps(metadata))


def load_model(folder: Folder) -> KatzModel:
    """Load the latest model version that ``save_model`` published in ``folder``."""
    version = folder.latest_version()
    if version is None:
        raise FileNotFoundError(f"there is no model in {folder.path}")
    metadata = json.loads(version.read_text("model.json"))
    estimates = KatzEstimates(**metadata["estimates"])
    router = ShuffleRouter(**metadata["router"])
    order = len(estimates.discounts)
    paths = [
        (version / f"table-{table_index}").path for table_index in range(2 * order)
    ]
    vocabulary, *tables = (
        ShardedTable(folder.spark.read.schema(PACKS_SCHEMA).parquet(path), router)
        for path in paths
    )
    return KatzModel(estimates, vocabulary, tables[:order], tables[order:])
