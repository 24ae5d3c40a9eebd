"""The trained Pitman-Yor model: persistence and text scoring."""

from dataclasses import asdict, dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantloom.llm.batches import counts_to_offsets
from grantloom.llm.pitman_yor import exchange
from grantloom.llm.pitman_yor.blocks import block_pair_keys, build_token_blocks
from grantloom.llm.pitman_yor.exchange import flatten_column
from grantloom.llm.pitman_yor.seating import PitmanYorParams
from grantloom.operators.relational import union_all
from grantloom.scratch import materialise, staged
from grantloom.session import configured
from grantloom.sinks.folder import OutputFolder

_REQUESTS_PER_BATCH = 1 << 20
# Additive smoothing constant for the unigram baseline.
_SMOOTHING = 0.5


@dataclass(frozen=True)
class ModelTotals:
    """Driver-side model metadata: hyperparameters, sizes, and the parent's customer and table counts per sample."""

    context: PitmanYorParams
    parent: PitmanYorParams
    shards: int
    tokens: int
    vocabulary: int
    samples: list[tuple[int, int]]


@dataclass(frozen=True)
class PitmanYorModel:
    """Word and bigram statistics, stored in two DataFrames of bundles that are never collected or broadcast.

    Each bigram has the mean `weight` of its restaurant tables. Each word has a `count` and, for each Gibbs sample,
    the table count of its own restaurant (`tables_<n>`) and its weight in the parent restaurant (`weight_<n>`).
    """

    words: DataFrame
    pairs: DataFrame
    totals: ModelTotals

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PitmanYorModel":
        """Load the latest model saved under `path`. Raises FileNotFoundError if there is none."""
        folder = OutputFolder(spark, path)
        words = folder.read("words")
        pairs = folder.read("pairs")
        metadata = folder.note["totals"]
        params = {
            level: PitmanYorParams(**metadata[level]) for level in ("context", "parent")
        }
        return cls(
            words,
            pairs,
            ModelTotals(
                **metadata | params | {"samples": list(map(tuple, metadata["samples"]))}
            ),
        )

    def save(self, path: str) -> None:
        """Save the model under `path`. An interrupted write leaves any previously saved model intact."""
        spark = self.words.sparkSession
        tables = {"words": self.words, "pairs": self.pairs}
        with configured(spark, exchange.EXCHANGE_CONF):
            OutputFolder(spark, path).commit(
                tables, note={"totals": asdict(self.totals)}
            )

    def score(self, docs: DataFrame, num_passes: int = 4) -> DataFrame:
        """Return each row's `doc_id` with the log10 probability (`score`) and `perplexity` of its full `text`.

        Token probabilities are averaged over the Gibbs samples. Out-of-vocabulary words share a single slot reserved
        in the base distribution. `n_known` is how many of the `n_tokens` were seen in training, and `base_score` is
        the log10 probability under a smoothed unigram baseline.

        A null or blank text is scored as just the end token. Duplicate rows and null ids are preserved, and extra
        columns are ignored. Lookups are split across `num_passes` passes to reduce peak shuffle storage.
        """

        def build_pair_requests(block: pa.RecordBatch) -> pa.Table:
            keys = np.sort(block_pair_keys(block))
            return exchange.split_by_shard(
                block["block"][0].as_py(),
                totals.shards,
                keys[np.append(True, keys[1:] != keys[:-1])],
            )

        totals, scored_dfs = self.totals, []
        with configured(docs.sparkSession, exchange.EXCHANGE_CONF), staged(
            build_token_blocks(docs)
        ) as all_blocks:
            num_tokens = all_blocks.agg(F.sum("size")).first()[0] or 1
            num_replicas = ceil(
                num_tokens / (num_passes * totals.shards * _REQUESTS_PER_BATCH)
            )
            for pass_index in range(num_passes):
                # Block ids hold the partition id in the upper bits and a per-partition counter in the lower bits.
                blocks = all_blocks.filter(
                    (F.shiftright("block", 33) + F.col("block")) % num_passes
                    == pass_index
                )
                word_stats = exchange.lookup_keys(
                    exchange.route_to_shards(blocks, "block", totals.shards),
                    self.words,
                    num_replicas,
                )
                pair_requests = exchange.map_bundles(
                    blocks.select("block", "key", "tokens"),
                    build_pair_requests,
                    exchange.sharded_schema(),
                )
                answers = union_all(
                    [
                        word_stats,
                        exchange.lookup_keys(pair_requests, self.pairs, num_replicas),
                    ]
                )
                cogrouped = blocks.groupBy("block").cogroup(answers.groupBy("sender"))
                schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
                scored_dfs.append(
                    materialise(
                        cogrouped.applyInArrow(partial(_score_block, totals), schema)
                    )
                )
        return union_all(scored_dfs).withColumn(
            "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
        )


def _score_block(totals: ModelTotals, block: pa.Table, answers: pa.Table) -> pa.Table:
    answers = answers.sort_by("shard")
    tokens = flatten_column(block, "tokens")
    lengths = flatten_column(block, "length")
    contexts = np.roll(tokens, 1)
    counts = flatten_column(answers, "count")
    context_params = totals.context
    parent_params = totals.parent

    weights = flatten_column(answers, "weight")[
        exchange.distinct(block_pair_keys(block))[1]
    ].astype(float)
    for sample_index, (num_customers, num_tables) in enumerate(totals.samples):
        base_weight = parent_params.opening(num_tables) / (totals.vocabulary + 1)
        parent_probs = (
            flatten_column(answers, f"weight_{sample_index}").astype(float)
            + base_weight
        ) / (parent_params.strength + num_customers)
        backoff_weights = context_params.opening(
            flatten_column(answers, f"tables_{sample_index}").astype(float)
        ) / len(totals.samples)
        weights += backoff_weights[contexts] * parent_probs[tokens]
    unigram_log_probs = np.log10(
        (counts + _SMOOTHING) / (totals.tokens + _SMOOTHING * (totals.vocabulary + 1))
    )

    sum_per_doc = partial(np.add.reduceat, indices=counts_to_offsets(lengths)[:-1])
    return pa.table(
        {
            "doc_id": pc.list_flatten(block["doc_id"]),
            "n_tokens": lengths,
            "n_known": sum_per_doc((counts > 0)[tokens], dtype=np.int64),
            "base_score": sum_per_doc(unigram_log_probs[tokens]),
            "score": sum_per_doc(
                np.log10(weights / (context_params.strength + counts)[contexts])
            ),
        }
    )
