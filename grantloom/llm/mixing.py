"""Resample sources to target weights by entropy balancing, using only built-in Spark functions.

Each source must contribute a target number of words. Among the per-document sampling rates that meet the targets,
the mix uses those with the lowest relative entropy to uniform rates (Hainmueller, "Entropy Balancing for Causal
Effects", 2012). Rates have the form `base * exp(tilt * size)`, capped at the maximum number of copies, where a
source's tilt is the Lagrange multiplier of its constraint. Long documents therefore deviate most from the base rate.
The tilts are solved with Newton's method, and the rates are then rounded to integer copy counts. Per-source data
stays in DataFrames throughout.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantloom.llm.text import row_key, deterministic_uniform, word_count
from grantloom.llm.verdicts import repeat_rows
from grantloom.operators.relational import (
    join_skewed,
    with_position,
    with_running_total,
)
from grantloom.scratch import IterationCheckpoint, materialise

WeightFn = Callable[[DataFrame], DataFrame]

_TOLERANCE = 1e-4
_MAX_NEWTON_STEPS = 100


def cycling_weights(weights: Sequence[float]) -> WeightFn:
    """Return a function that assigns `weights` round-robin to sources sorted by name, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight = F.lit([float(weight) for weight in weights])[
            (F.col("position") % len(weights)).cast("int")
        ]
        return with_position(sources, [], [F.asc_nulls_last("source.name")]).withColumn(
            "weight", weight
        )

    return assign_weights


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFn:
    """Return a function that looks up weights by source name. Unlisted and null sources get `default`."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight_map = F.map_from_arrays(
            F.lit(list(weights)), F.lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn(
            "weight",
            F.coalesce(F.try_element_at(weight_map, "source.name"), F.lit(default)),
        )

    return assign_weights


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for splitting `budget` times the corpus word count across sources by weight.

    Each document appears at most `max_copies` times. A source's shortfall is redistributed to the other sources by
    weight, and any budget that no source can fill is left unused.
    """

    weigh: WeightFn
    budget: float = 1.0
    max_copies: int = 2
    seed: int = 0

    def __post_init__(self):
        if self.budget < 0 or self.max_copies < 1:
            raise ValueError(
                "A mixture needs a budget of 0 or more and must allow at least one copy"
            )


def plan_mix(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return a sampling plan with the `size`, `source_size`, `target`, `rate`, `copies` and `taken` of each input row.

    Each source's sampled word count differs from its target by at most half the size of one of its documents. A null
    source is treated as its own group. Null texts and texts with no words get zero copies. Duplicate rows are counted
    separately, and texts are never truncated. Extra columns are ignored, and an empty input returns no rows.
    """
    source = F.struct(F.col("source").alias("name")).alias("source")
    key = row_key("source", "text").alias("row_key")
    doc_sizes = materialise(docs.select(key, source, word_count("text").alias("size")))
    histogram = materialise(
        doc_sizes.groupBy("source", "size").agg(F.sum("size").alias("words"))
    )
    tilts = _solve_tilts(
        histogram, _compute_source_targets(histogram, config), config.max_copies
    )
    doc_rates = join_skewed(doc_sizes, tilts, "source").withColumn(
        "rate", _sampling_rate(config.max_copies)
    )
    return _round_to_copies(doc_rates, config).select(
        "row_key.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        F.col("source.name").alias("source"),
        "rate",
        "copies",
        "row_key",
    )


def mix_corpus(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Replicate each row of `docs` as planned. Rows with the same id, source and text share their planned copies."""
    return repeat_rows(docs, row_key("source", "text"), plan_mix(docs, config))


def _compute_source_targets(histogram: DataFrame, config: MixtureConfig) -> DataFrame:
    """Allocate the budget by water-filling: raise the words per unit weight until unsaturated sources absorb it."""
    sources = materialise(
        config.weigh(
            histogram.groupBy("source").agg(F.sum("words").alias("source_size"))
        )
    )
    capacity = (F.col("source_size") * config.max_copies).cast("double")
    weight = F.col("weight")
    level = 0.0
    while True:
        is_saturated = capacity <= level * weight
        remaining_budget = config.budget * F.sum("source_size") - F.sum(
            F.when(is_saturated, capacity).otherwise(0)
        )
        (next_level,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_saturated, weight)))
        ).first()
        if next_level is None or next_level <= level:
            return sources.select(
                "source",
                "source_size",
                F.least(capacity, level * weight).alias("target"),
            )
        level = next_level


def _sampling_rate(max_copies: int) -> Column:
    """Return a document's expected number of copies.

    The base rate is half of `max_copies`. Sources with a zero or full-capacity target do not use the tilt.
    """
    tilted_rate = (
        max_copies / 2 * F.exp(F.least(F.col("tilt") * F.col("size"), F.lit(1.0)))
    )
    return (
        F.when((F.col("target") <= 0) | (F.col("size") == 0), 0.0)
        .when(F.col("target") >= max_copies * F.col("source_size"), float(max_copies))
        .otherwise(F.least(tilted_rate, F.lit(float(max_copies))))
    )


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Minimise the dual with Newton's method. The gradient is each source's word surplus, and the Hessian is diagonal.

    The rate cap makes the gradient non-smooth, so a step outside the current bracket falls back to bisection.
    """
    tilt = F.col("tilt")
    surplus = F.col("surplus")
    rate = _sampling_rate(max_copies)
    low = F.when(surplus < 0, tilt).otherwise(F.col("low"))
    high = F.when(surplus > 0, tilt).otherwise(F.col("high"))
    newton_tilt = tilt - F.try_divide(surplus, "curvature")
    converged = F.abs(surplus) <= F.greatest(_TOLERANCE * F.col("target"), F.lit(0.5))
    next_tilt = (
        F.when(converged, tilt)
        .when((newton_tilt > low) & (newton_tilt < high), newton_tilt)
        .otherwise((low + high) / 2)
    )

    checkpoint = IterationCheckpoint()
    duals = targets.withColumns(
        {"tilt": F.lit(0.0), "low": F.lit(float("-inf")), "high": F.lit(float("inf"))}
    )
    for _ in range(_MAX_NEWTON_STEPS):
        derivatives = (
            join_skewed(histogram, duals, "source")
            .groupBy(*targets.columns, "tilt", "low", "high")
            .agg(
                (F.sum(rate * F.col("words")) - F.col("target")).alias("surplus"),
                F.sum(
                    F.when(rate < max_copies, rate * F.col("words") * F.col("size"))
                ).alias("curvature"),
            )
        )
        duals = checkpoint.advance(
            derivatives.withColumns(
                {"tilt": next_tilt, "low": low, "high": high, "solved": converged}
            )
        )
        if duals.filter("NOT solved").isEmpty():
            # Round to single precision to mask differences in summation order and keep reruns reproducible.
            return duals.select(
                *targets.columns, tilt.cast("float").cast("double").alias("tilt")
            )
    raise ArithmeticError(
        f"Entropy balancing did not converge in {_MAX_NEWTON_STEPS} steps"
    )


def _round_to_copies(doc_rates: DataFrame, config: MixtureConfig) -> DataFrame:
    """Round rates down, then sample documents for one extra copy until each source reaches its target.

    Uses Pareto order sampling (Rosén, 1997), so a document's inclusion probability is roughly the fractional part
    of its rate. Ties are broken by rate, then by id and content. Documents with an integer rate are ranked last.
    """
    size, base_copies = F.col("size"), F.floor("rate")
    fraction = F.col("rate") - base_copies
    draw = deterministic_uniform("row_key", F.lit(config.seed))
    ranked = doc_rates.withColumn(
        "rank", F.try_divide(draw * (1 - fraction), (1 - draw) * fraction)
    )
    cumulative = with_running_total(
        ranked, ["source"], [F.asc_nulls_last("rank"), "rate", "row_key"], "size"
    )
    shortfalls = doc_rates.groupBy("source").agg(
        (F.max("target") - F.sum(base_copies * size)).alias("shortfall")
    )
    round_up = (
        (F.col("running_total") - size / 2 < F.col("shortfall"))
        & (base_copies < config.max_copies)
        & (size > 0)
    )
    return join_skewed(cumulative, shortfalls, "source").withColumn(
        "copies", base_copies + round_up.cast("long")
    )
