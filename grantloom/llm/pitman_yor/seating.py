"""Gibbs step for a hierarchical Pitman-Yor model in its Chinese restaurant representation.

Each step resamples the seating of one cell (all customers of one dish in one restaurant), conditioned on the rest.
Predictions depend on a seating only through its table count, so that count is sampled directly, with the seating
arrangements marginalised out using generalised Stirling numbers (Gasthaus and Teh, 2010).
A single draw therefore resamples a cell, whether it has two customers or a billion.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from grantloom.llm.batches import counts_to_offsets, concat_ranges, chunk_by_size

_MAX_EXACT_CUSTOMERS = 256
# Sampling only considers table counts within _REACH plus _DEVIATIONS standard deviations of the mode.
_REACH, _DEVIATIONS = 128, 12
_CANDIDATES_PER_BATCH = 1 << 16

# Maps cell indices and their table counts k to the probability ratios P(k + 1) / P(k).
OddsFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class PitmanYorParams:
    """Hyperparameters shared by all restaurants of one level: `discount` between 0 and 1, and a positive `strength`."""

    discount: float = 0.75
    strength: float = 1.0

    def opening(self, tables: np.ndarray | int) -> np.ndarray | float:
        """Return the unnormalised probability of opening a new table, given the restaurant's table count."""
        return self.strength + self.discount * tables

    def joining(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return the unnormalised probability of joining any existing table that serves a dish."""
        return customers - self.discount * tables


class StirlingRatios:
    """Ratios of generalised Stirling numbers S(n, k), the total weight of all seatings of n customers at k tables.

    Small n uses an exact lookup table. Large n uses a saddle-point approximation of the generating function, whose
    saddle point depends only on k / n. The error is within 1%, except for very few tables with a low discount.
    """

    def __init__(self, discount: float):
        log_stirling = np.where(
            np.eye(_MAX_EXACT_CUSTOMERS + 1, _MAX_EXACT_CUSTOMERS + 2), 0, -np.inf
        )
        for n in range(1, _MAX_EXACT_CUSTOMERS):
            tables = np.arange(1, n + 1)
            log_join_weight = log_stirling[n, tables] + np.log(n - discount * tables)
            log_stirling[n + 1, tables] = np.logaddexp(
                log_join_weight, log_stirling[n, tables - 1]
            )
        with np.errstate(invalid="ignore"):
            self._exact = np.exp(np.diff(log_stirling))
        saddle = np.geomspace(50 / (1 - discount), 1e-9, 2048)
        self._discount = discount
        self._values = -np.expm1(-discount * saddle) / discount
        self._shares = (
            self._values * np.exp((discount - 1) * saddle) / -np.expm1(-saddle)
        )

    def one_table_more(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return S(n, k + 1) / S(n, k)."""
        ratios = self._exact[
            np.minimum(customers, _MAX_EXACT_CUSTOMERS),
            np.minimum(tables, _MAX_EXACT_CUSTOMERS),
        ]
        large = np.flatnonzero(customers > _MAX_EXACT_CUSTOMERS)
        with np.errstate(divide="ignore"):
            ratios[large] = (
                np.interp(tables[large] / customers[large], self._shares, self._values)
                / tables[large]
            )
        return ratios

    def one_customer_more(
        self, customers: np.ndarray, tables: np.ndarray
    ) -> np.ndarray:
        """Return S(n + 1, k) / S(n, k)."""
        return (
            customers
            - self._discount * tables
            + 1 / self.one_table_more(customers, tables - 1)
        )


def resample_context_tables(
    context: PitmanYorParams,
    parent: PitmanYorParams,
    customers: np.ndarray,
    *,
    other_tables: np.ndarray,
    dish_customers: np.ndarray,
    dish_tables: np.ndarray,
    parent_customers: np.ndarray,
    uniform: np.ndarray,
) -> np.ndarray:
    """Sample new table counts for cells of the context restaurants.

    `other_tables` (in the same restaurant), `dish_customers` and `parent_customers` (both in the parent) exclude
    the cell's own tables. The parent's `dish_tables` are held fixed, and each must retain at least one customer.
    """
    context_ratios = StirlingRatios(context.discount)
    parent_ratios = StirlingRatios(parent.discount)

    def odds(cells: np.ndarray, tables: np.ndarray) -> np.ndarray:
        context_term = context_ratios.one_table_more(
            customers[cells], tables
        ) * context.opening(other_tables[cells] + tables)
        parent_term = parent_ratios.one_customer_more(
            dish_customers[cells] + tables, dish_tables[cells]
        )
        return (
            context_term
            * parent_term
            / (parent.strength + parent_customers[cells] + tables)
        )

    return _sample_table_counts(
        np.maximum(dish_tables - dish_customers, 1), customers, odds, uniform
    )


def resample_parent_tables(
    parent: PitmanYorParams,
    base_prob: float,
    customers: np.ndarray,
    other_tables: np.ndarray,
    uniform: np.ndarray,
) -> np.ndarray:
    """Sample new table counts for dishes of the parent restaurant, each with base probability `base_prob`."""
    ratios = StirlingRatios(parent.discount)

    def odds(cells: np.ndarray, tables: np.ndarray) -> np.ndarray:
        return (
            ratios.one_table_more(customers[cells], tables)
            * parent.opening(other_tables[cells] + tables)
            * base_prob
        )

    return _sample_table_counts(np.ones_like(customers), customers, odds, uniform)


def _sample_table_counts(
    min_tables: np.ndarray, max_tables: np.ndarray, odds: OddsFn, uniform: np.ndarray
) -> np.ndarray:
    """Sample each cell's table count by evaluating the inverse CDF of the distribution defined by `odds` at `uniform`."""
    mode = min_tables.copy()
    upper = np.where(max_tables - min_tables > _REACH, max_tables, min_tables)
    while len(cells := np.flatnonzero(mode < upper)):
        mid = (mode[cells] + upper[cells]) // 2
        increasing = odds(cells, mid) > 1
        mode[cells[increasing]], upper[cells[~increasing]] = (
            mid[increasing] + 1,
            mid[~increasing],
        )
    radius = _REACH + (_DEVIATIONS * np.sqrt(mode)).astype(np.int64)
    tables = np.maximum(min_tables, mode - radius)
    steps = np.minimum(max_tables, mode + radius) - tables

    for start, end in chunk_by_size(steps + 1, _CANDIDATES_PER_BATCH):
        counts = steps[start:end]
        offsets = counts_to_offsets(counts + 1)
        log_weights = np.zeros(offsets[-1])
        cells = np.repeat(np.arange(start, end), counts)
        log_weights[concat_ranges(offsets[:-1] + 1, counts)] = np.log(
            odds(cells, concat_ranges(tables[start:end], counts))
        )
        log_weights = np.cumsum(log_weights)
        weights = np.exp(
            log_weights
            - np.repeat(np.maximum.reduceat(log_weights, offsets[:-1]), counts + 1)
        )
        cdf = np.concatenate([[0], np.cumsum(weights)])
        sampled_idx = (
            np.searchsorted(
                cdf,
                cdf[offsets[:-1]] + uniform[start:end] * np.diff(cdf[offsets]),
                "right",
            )
            - 1
        )
        tables[start:end] += np.minimum(sampled_idx - offsets[:-1], counts)
    return tables
