"""Gibbs sampling of per-dish table counts in a Chinese restaurant process.

Predictions depend on a seating arrangement only through its table count. Marginalising over arrangements, the
probability that c customers occupy t tables is proportional to S(c, t) * new_table_weight ** t, where S are the
generalised Stirling numbers for the discount and `new_table_weight` is the weight of opening a table for the dish
(Teh, 2006; Buntine and Hutter, 2010). All of a dish's customers can therefore be resampled in a single draw.
"""

from itertools import pairwise

import numpy as np

from logweir.llm.arrays import find_run_bounds

MAX_EXACT_CUSTOMERS = 128

_NEWTON_STEPS = 20


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Return a lookup table of log S(c, t) for c and t up to `max_customers`."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[0, 0] = 0
    for num_customers in range(max_customers):
        table_counts = np.arange(1, num_customers + 1)
        log_s[num_customers + 1, 1:] = log_s[num_customers, :-1]
        existing_table_term = log_s[num_customers, table_counts] + np.log(
            num_customers - discount * table_counts
        )
        log_s[num_customers + 1, table_counts] = np.logaddexp(
            log_s[num_customers + 1, table_counts], existing_table_term
        )
    return log_s


def sample_table_counts(
    customer_counts: np.ndarray,
    new_table_weight: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample a table count for each dish, using a moment-matched approximation above `MAX_EXACT_CUSTOMERS`."""
    table_counts = np.minimum(customer_counts, 1).astype(np.int64)
    multi_customer_dishes = np.flatnonzero(customer_counts > 1)
    capped_counts = np.minimum(
        customer_counts[multi_customer_dishes], MAX_EXACT_CUSTOMERS + 1
    ).astype(np.uint16)
    order = np.argsort(capped_counts, kind="stable")
    log_s = log_stirling(int(capped_counts.max(initial=0)), discount)
    for start, end in pairwise(find_run_bounds(capped_counts[order])):
        dishes = multi_customer_dishes[order[start:end]]
        num_customers = int(capped_counts[order[start]])
        log_new_table_weight = np.log(
            np.maximum(new_table_weight[dishes], 1e-300, dtype=np.float64)
        )
        if num_customers > MAX_EXACT_CUSTOMERS:
            table_counts[dishes] = _sample_approx_table_counts(
                customer_counts[dishes], log_new_table_weight, discount, rng
            )
        else:
            log_weights = log_s[num_customers, 1 : num_customers + 1, None] + np.outer(
                np.arange(1, num_customers + 1), log_new_table_weight
            )
            cumulative = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
            table_counts[dishes] = 1 + (
                cumulative < rng.random(len(dishes)) * cumulative[-1]
            ).sum(axis=0)
    return table_counts


def _sample_approx_table_counts(
    customer_counts: np.ndarray,
    log_new_table_weight: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts from a shifted binomial matched to the saddle-point mean and variance.

    The saddle point z of the generating function of S solves new_table_weight * z * (1 - z) ** (discount - 1) = c.
    """
    log_target = np.log(customer_counts) - log_new_table_weight
    logit = log_target.copy()
    for _ in range(_NEWTON_STEPS):
        log_one_minus_z = -np.logaddexp(0, logit)
        logit -= (logit + discount * log_one_minus_z - log_target) / (
            1 + discount * np.expm1(log_one_minus_z)
        )
    one_minus_z = np.exp(log_one_minus_z)
    mean = (
        -np.exp(log_new_table_weight) * np.expm1(discount * log_one_minus_z) / discount
    )
    mean_minus_variance = (
        customer_counts
        * one_minus_z
        / (one_minus_z + (1 - one_minus_z) * (1 - discount))
    )
    trials = np.ceil(mean**2 / np.maximum(mean_minus_variance, 1e-100)).clip(
        1, 1000 * customer_counts
    )
    extra_tables = rng.binomial(trials.astype(np.int64), np.minimum(mean / trials, 1))
    return np.minimum(1 + extra_tables, customer_counts)
