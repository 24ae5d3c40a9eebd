"""Train the Pitman-Yor language model by counting bigrams and running distributed Gibbs sampling.

Bigrams are sharded by their own hash, so a very frequent word, as context or as dish, is spread over all shards and
does not cause skew. A bigram that occurs once always has one table. The others form each shard's tile and are
resampled in every sweep. A word's restaurant totals and its counts in the parent are stored in the word shards.

All cells of a level are resampled in parallel, each conditioned on the state before the sweep, which is the standard
approach to distributed Gibbs sampling (Newman et al., 2009). For a given seed, a cell's random number depends only
on its key and the sweep, so it is deterministic across task retries and repartitioning.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.llm.batches import splitmix64
from grantloom.llm.pitman_yor import exchange
from grantloom.llm.pitman_yor.blocks import map_blocks, pair_keys, block_pair_keys
from grantloom.llm.pitman_yor.exchange import (
    packed_array_fields,
    make_bundle,
    distinct,
    flatten_column,
    totals,
)
from grantloom.llm.pitman_yor.model import PitmanYorModel, ModelTotals
from grantloom.llm.pitman_yor.seating import (
    PitmanYorParams,
    resample_context_tables,
    resample_parent_tables,
)
from grantloom.scratch import IterationCheckpoint
from grantloom.session import configured

_TEXT_BYTES_PER_SHARD = 6 << 20

# A tile lists its words in `key`, with each word's latest table count delta as a context and as a dish. Each cell's
# `context` and `dish` are indices into that list. `sampled` is the running sum of a cell's table counts over samples.
_GAIN_COLUMNS = ("context_gain", "dish_gain")
_TILE_SCHEMA = (
    f"shard long, {packed_array_fields('int64', 'key', *_GAIN_COLUMNS)}, "
    f"{packed_array_fields('int32', 'context', 'dish')}, {packed_array_fields('int64', 'customers', 'tables', 'sampled')}"
)
_WORD_COUNT_COLUMNS = ("count", "context_tables", "dish_customers")
_WORD_SUM_COLUMNS = {
    "tokens": "count",
    "customers": "dish_customers",
    "tables": "dish_tables",
}
_WORD_SHARD_SCHEMA = (
    f"shard long, {packed_array_fields('int64', 'key', *_WORD_COUNT_COLUMNS, 'dish_tables')}, "
    "size long, tokens long, customers long, tables long"
)


@dataclass(frozen=True)
class SamplingConfig:
    """Gibbs sampler settings: hyperparameters for both levels, burn-in sweeps to discard, and samples to average."""

    context: PitmanYorParams = PitmanYorParams()
    parent: PitmanYorParams = PitmanYorParams()
    burn_in: int = 3
    samples: int = 3
    seed: int = 0

    def uniform(self, keys: np.ndarray, sweep: int) -> np.ndarray:
        salt = np.random.default_rng([self.seed, sweep]).integers(
            1 << 64, dtype=np.uint64
        )
        return (splitmix64(keys.view(np.uint64) + salt) >> 11) / 2.0**53


def learn(
    docs_df: DataFrame, sampling: SamplingConfig = SamplingConfig()
) -> PitmanYorModel:
    """Train a model on the full text of all documents, keying words and bigrams by 64-bit hash with no frequency cutoff.

    A null or blank text contributes only its end token, and duplicate rows are each counted. With empty input the
    model contains only the unknown word, so it assigns probability 1 to every token.
    """
    spark = docs_df.sparkSession
    text_bytes = docs_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = max(
        ceil(text_bytes / _TEXT_BYTES_PER_SHARD), spark.sparkContext.defaultParallelism
    )
    pair_checkpoint = IterationCheckpoint()
    tile_checkpoint = IterationCheckpoint()
    word_checkpoint = IterationCheckpoint()
    samples = []
    with configured(spark, exchange.EXCHANGE_CONF):
        pair_counts_df = pair_checkpoint.advance(
            _count_pairs(docs_df, num_shards, sampling)
        )
        tiles_df = pair_counts_df.select("tile.*")
        initial_counts_df = exchange.route_to_shards(
            pair_counts_df, "shard", num_shards, *_WORD_COUNT_COLUMNS
        )
        words_df = word_checkpoint.advance(
            initial_counts_df.groupBy("shard").applyInArrow(
                _count_words, _WORD_SHARD_SCHEMA
            )
        )
        vocab_size, num_tokens, customers, tables = _compute_parent_totals(words_df)

        for sweep in range(sampling.burn_in + sampling.samples):
            word_counts_df = words_df.select(
                "shard", "key", "context_tables", "dish_customers", "dish_tables"
            )
            lookup_results_df = exchange.lookup_keys(
                exchange.route_to_shards(tiles_df, "shard", num_shards), word_counts_df
            )
            tile_groups = (
                tiles_df.drop(*_GAIN_COLUMNS)
                .groupBy("shard")
                .cogroup(lookup_results_df.groupBy("sender"))
            )
            tiles_df = tile_checkpoint.advance(
                tile_groups.applyInArrow(
                    partial(_resample_tile, sampling, sweep, customers), _TILE_SCHEMA
                )
            )

            deltas_df = exchange.route_to_shards(
                tiles_df, "shard", num_shards, *_GAIN_COLUMNS
            )
            schema = words_df.schema.toDDL()
            if sweep >= sampling.burn_in:
                schema += f", {packed_array_fields('float32', *_sample_column_names(sweep - sampling.burn_in))}"
            resample_fn = partial(_resample_words, sampling, sweep, vocab_size, tables)
            word_groups = words_df.groupBy("shard").cogroup(deltas_df.groupBy("shard"))
            words_df = word_checkpoint.advance(
                word_groups.applyInArrow(resample_fn, schema)
            )
            *_, customers, tables = _compute_parent_totals(words_df)
            samples.append((customers, tables))

        sample_columns = [
            name
            for sample_idx in range(sampling.samples)
            for name in _sample_column_names(sample_idx)
        ]
        words_df = word_checkpoint.advance(
            words_df.select("shard", "key", "count", *sample_columns)
        )
        pairs_df = pair_checkpoint.advance(
            _compute_pair_weights(pair_counts_df, tiles_df, sampling)
        )
    tile_checkpoint.discard()
    model_totals = ModelTotals(
        sampling.context,
        sampling.parent,
        num_shards,
        num_tokens,
        vocab_size,
        samples[sampling.burn_in :],
    )
    return PitmanYorModel(words_df, pairs_df, model_totals)


def _count_pairs(
    docs_df: DataFrame, num_shards: int, sampling: SamplingConfig
) -> DataFrame:
    """Count bigrams per shard, returning singletons in `once`, repeated bigrams in `tile`, and partial word counts."""

    def count_block(block: pa.Table) -> pa.Table:
        key, inverse = distinct(block_pair_keys(block))
        context = np.empty_like(key)
        context[inverse] = flatten_column(block, "key")[
            np.roll(flatten_column(block, "tokens"), 1)
        ]
        return exchange.split_by_shard(
            0,
            num_shards,
            key,
            context=context,
            count=np.bincount(inverse).astype(np.int32),
        )

    def merge_counts(counts: pa.Table) -> pa.Table:
        shard, (key, inverse) = counts["shard"][0].as_py(), distinct(
            flatten_column(counts, "key")
        )
        customers = totals(inverse, flatten_column(counts, "count"), len(key))
        context = np.empty_like(key)
        context[inverse] = flatten_column(counts, "context")
        words, word_indices = distinct(np.stack([context, key - pair_keys(context, 0)]))
        # Initialise the Markov chain near the expected table count under the prior.
        tables = np.rint(customers**sampling.context.discount).astype(np.int64)

        is_repeated = customers > 1
        tile_word_indices, (contexts, dishes) = np.unique(
            word_indices[:, is_repeated], return_inverse=True
        )
        tile = make_bundle(
            shard=shard,
            key=words[tile_word_indices],
            **dict.fromkeys(_GAIN_COLUMNS, np.zeros_like(tile_word_indices)),
            context=contexts.astype(np.int32),
            dish=dishes.astype(np.int32),
            customers=customers[is_repeated],
            tables=tables[is_repeated],
            sampled=np.zeros_like(dishes),
        )
        return make_bundle(
            shard=shard,
            once=key[~is_repeated],
            key=words,
            count=totals(word_indices[1], customers, len(words)),
            context_tables=totals(word_indices[0], tables, len(words)),
            dish_customers=totals(word_indices[1], tables, len(words)),
        ).append_column("tile", tile.to_struct_array())

    block_counts_df = map_blocks(
        docs_df,
        count_block,
        f"{exchange.sharded_schema('context')}, {packed_array_fields('int32', 'count')}",
    )
    schema = f"shard long, {packed_array_fields('int64', 'once', 'key', *_WORD_COUNT_COLUMNS)}, tile struct<{_TILE_SCHEMA}>"
    return block_counts_df.groupBy("shard").applyInArrow(merge_counts, schema)


def _count_words(counts: pa.Table) -> pa.Table:
    key, inverse = distinct(flatten_column(counts, "key"))
    sums = {
        name: totals(inverse, flatten_column(counts, name), len(key))
        for name in _WORD_COUNT_COLUMNS
    }
    return _build_word_shard(
        shard=counts["shard"][0].as_py(), key=key, **sums, dish_tables=np.ones_like(key)
    )


def _resample_tile(
    sampling: SamplingConfig,
    sweep: int,
    parent_customers: int,
    tile: pa.Table,
    words: pa.Table,
) -> pa.Table:
    static_columns = {
        name: flatten_column(tile, name)
        for name in ("key", "context", "dish", "customers")
    }
    (key, context, dish, customers), prev_tables, words = (
        static_columns.values(),
        flatten_column(tile, "tables"),
        words.sort_by("shard"),
    )
    tables = resample_context_tables(
        sampling.context,
        sampling.parent,
        customers,
        other_tables=flatten_column(words, "context_tables")[context] - prev_tables,
        dish_customers=flatten_column(words, "dish_customers")[dish] - prev_tables,
        dish_tables=flatten_column(words, "dish_tables")[dish],
        parent_customers=parent_customers - prev_tables,
        uniform=sampling.uniform(pair_keys(key[context], key[dish]), sweep),
    )
    return make_bundle(
        shard=tile["shard"][0].as_py(),
        **static_columns,
        context_gain=totals(context, tables - prev_tables, len(key)),
        dish_gain=totals(dish, tables - prev_tables, len(key)),
        tables=tables,
        sampled=flatten_column(tile, "sampled") + tables * (sweep >= sampling.burn_in),
    )


def _resample_words(
    sampling: SamplingConfig,
    sweep: int,
    vocabulary: int,
    parent_tables: int,
    words: pa.Table,
    gains: pa.Table,
) -> pa.Table:
    """Apply the tiles' table count deltas, then resample the parent's table counts for this shard's words."""
    columns = {
        field.name: flatten_column(words, field.name)
        for field in words.schema
        if pa.types.is_struct(field.type)
    }
    key = columns["key"]
    indices = np.searchsorted(key, flatten_column(gains, "key"))
    for name, gain_col in zip(("context_tables", "dish_customers"), _GAIN_COLUMNS):
        columns[name] = columns[name] + totals(
            indices, flatten_column(gains, gain_col), len(key)
        )
    customers = columns["dish_customers"]
    other_tables = parent_tables - columns["dish_tables"]
    tables = resample_parent_tables(
        sampling.parent,
        1 / (vocabulary + 1),
        customers,
        other_tables,
        sampling.uniform(key, sweep),
    )
    if sweep >= sampling.burn_in:
        sample = columns["context_tables"], sampling.parent.joining(customers, tables)
        columns |= dict(
            zip(
                _sample_column_names(sweep - sampling.burn_in),
                np.array(sample, np.float32),
            )
        )
    return _build_word_shard(
        shard=words["shard"][0].as_py(), **columns | {"dish_tables": tables}
    )


def _build_word_shard(**columns: np.ndarray | int) -> pa.Table:
    sums = {
        name: int(columns[source_col].sum())
        for name, source_col in _WORD_SUM_COLUMNS.items()
    }
    return make_bundle(**columns, size=len(columns["key"]), **sums)


def _compute_parent_totals(words: DataFrame) -> list[int]:
    """Return the vocabulary size, the token count, and the parent restaurant's customer and table counts."""
    return [
        total or 0
        for total in words.agg(*map(F.sum, ("size", *_WORD_SUM_COLUMNS))).first()
    ]


def _sample_column_names(sample_idx: int) -> tuple[str, str]:
    return f"tables_{sample_idx}", f"weight_{sample_idx}"


def _compute_pair_weights(
    pair_counts_df: DataFrame, tiles_df: DataFrame, sampling: SamplingConfig
) -> DataFrame:
    """Compute each bigram's weight from its mean table count, which suffices as predictions are linear in that count."""

    def build_weights(
        row: pa.RecordBatch,
        key: np.ndarray,
        customers: np.ndarray,
        tables: np.ndarray | int,
    ) -> pa.Table:
        weight = sampling.context.joining(customers, tables).astype(np.float32)
        return make_bundle(shard=row["shard"][0].as_py(), key=key, weight=weight)

    def compute_singleton_weights(row: pa.RecordBatch) -> pa.Table:
        return build_weights(
            row,
            flatten_column(row, "once"),
            np.ones_like(flatten_column(row, "once")),
            1,
        )

    def compute_tile_weights(tile: pa.RecordBatch) -> pa.Table:
        key = pair_keys(
            *(
                flatten_column(tile, "key")[flatten_column(tile, name)]
                for name in ("context", "dish")
            )
        )
        return build_weights(
            tile,
            key,
            flatten_column(tile, "customers"),
            flatten_column(tile, "sampled") / sampling.samples,
        )

    schema = f"shard long, {packed_array_fields('int64', 'key')}, {packed_array_fields('float32', 'weight')}"
    singletons_df = exchange.map_bundles(
        pair_counts_df.select("shard", "once"), compute_singleton_weights, schema
    )
    return singletons_df.union(
        exchange.map_bundles(tiles_df, compute_tile_weights, schema)
    )
