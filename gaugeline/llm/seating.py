"""Gibbs sampling of table counts for the Pitman-Yor Chinese restaurant process.

Predictions depend on a dish's seating arrangement only through its table count, so the sampler
draws that count with the arrangement marginalised out (Buntine and Hutter, 2010). For c customers,
the probability of t tables is proportional to the generalised Stirling number S(c, t) times the
product of the new-table weights of those tables.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise

import numpy as np

# Customer-count boundaries for batched exact sampling. Larger counts use a normal approximation.
_EXACT_SIZES = (1, 2, 3, 5, 8, 16, 32, 64)

# Maps dish indices and their table counts to the weight of adding one more table.
TableWeight = Callable[[np.ndarray, np.ndarray], np.ndarray]


def sample_table_counts(
    customers: np.ndarray,
    tables: np.ndarray,
    discount: float,
    weight_fn: TableWeight,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample a new table count for each dish, conditional on the rest of the model state."""
    sampled = np.minimum(customers, 1)
    for low, high in pairwise(_EXACT_SIZES):
        dish_idx = np.flatnonzero((customers > low) & (customers <= high))
        n_tables = np.arange(1, high)
        log_weights = _log_stirling(discount)[1 : high + 1, customers[dish_idx]]
        log_weights[1:] += np.log(weight_fn(dish_idx, n_tables[:, None])).cumsum(axis=0)
        cumulative = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
        sampled[dish_idx] += (
            cumulative < cumulative[-1] * rng.random(len(dish_idx))
        ).sum(axis=0)

    dish_idx = np.flatnonzero(customers > _EXACT_SIZES[-1])
    other_customers = customers[dish_idx] - 1
    mean, variance = _table_moments(
        other_customers, weight_fn(dish_idx, tables[dish_idx]), discount
    )
    sampled[dish_idx] += (
        rng.normal(mean, np.sqrt(variance))
        .round()
        .clip(0, other_customers)
        .astype(np.int64)
    )
    return sampled


@lru_cache(maxsize=4)
def _log_stirling(discount: float) -> np.ndarray:
    """Return a lookup table of log S(c, t), indexed by ``[t, c]``.

    Uses the recurrence S(c + 1, t) = S(c, t - 1) + (c - t * discount) S(c, t).
    """
    max_customers = _EXACT_SIZES[-1]
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[1, 1] = 0
    for c in range(1, max_customers):
        log_coefficients = np.log(c - discount * np.arange(1, c + 1))
        log_s[1 : c + 1, c + 1] = log_s[1 : c + 1, c] + log_coefficients
        log_s[1:, c + 1] = np.logaddexp(log_s[1:, c + 1], log_s[:-1, c])
    return log_s


def _table_moments(
    customers: np.ndarray, weight: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and variance of the table count, which is nearly normal for many customers.

    Both are derived from the saddle point y of the Stirling numbers' generating function, where
    ``customers = weight * (1 - y) * y ** (discount - 1)``, solved by bisection on log y.
    """
    low = np.full(len(customers), -600.0)
    high = np.zeros(len(customers))
    for _ in range(60):
        mid = (low + high) / 2
        exceeds_target = (
            weight * -np.expm1(mid) * np.exp((discount - 1) * mid) > customers
        )
        low = np.where(exceeds_target, mid, low)
        high = np.where(exceeds_target, high, mid)
    mean = weight * -np.expm1(discount * low) / discount
    return mean, np.maximum(mean - customers / (1 + (1 - discount) * np.expm1(-low)), 0)
