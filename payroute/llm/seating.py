"""Gibbs sampling of table counts in a Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through the table count of each dish. Given the new-table
weight ``x``, the ``c`` customers of a dish occupy ``t`` tables with probability proportional to
``S(c, t) * x ** t``, where the generalised Stirling number ``S`` sums over all such arrangements (Teh, 2006).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, islice

import numpy as np

# Stirling numbers are precomputed up to this many customers per dish. Above that, rows are generated one at a time.
MAX_TABULATED = 256


def sample_tables(
    customers: np.ndarray,
    log_weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
    max_exact_customers: int | None = MAX_TABULATED,
) -> np.ndarray:
    """Resample the table count of each dish given its customer count.

    Sampling is exact up to the larger of ``max_exact_customers`` and ``MAX_TABULATED``, or for all counts if the
    former is None. Run time is quadratic in the largest count sampled exactly. Larger counts use an approximation.
    """
    table_counts = np.minimum(customers, 1)
    log_stirling = log_stirling_numbers(
        min(customers.max(initial=1), MAX_TABULATED), discount
    )
    for power in range(MAX_TABULATED.bit_length() - 1):
        bucket = np.flatnonzero((customers > 1 << power) & (customers <= 2 << power))
        for batch in np.array_split(bucket, 1 + (len(bucket) << power >> 19)):
            table_counts[batch] += _drawn(
                log_stirling[customers[batch], 1 : (2 << power) + 1],
                log_weights[batch],
                rng,
            )

    is_exact = customers <= (max_exact_customers or customers.max(initial=0))
    rows, n_consumed = _stirling_rows(discount), 0
    for n_customers in np.unique(
        customers[is_exact & (customers > MAX_TABULATED)]
    ).tolist():
        row = next(islice(rows, n_customers - n_consumed - 1, None))
        n_consumed = n_customers
        bucket = np.flatnonzero(customers == n_customers)
        for batch in np.array_split(bucket, 1 + (len(bucket) * n_customers >> 20)):
            table_counts[batch] += _drawn(row[None], log_weights[batch], rng)

    approx_idx = np.flatnonzero(~is_exact & (customers > MAX_TABULATED))
    table_counts[approx_idx] += _approximate_extra_tables(
        customers[approx_idx] - 1, np.exp(log_weights[approx_idx]), discount, rng
    )
    return table_counts


def log_stirling_numbers(max_customers: int, discount: float) -> np.ndarray:
    """Return ``log S(c, t)`` for all ``c`` and ``t`` up to ``max_customers``."""
    log_stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
    for row in islice(_stirling_rows(discount), max_customers):
        log_stirling[len(row), 1 : len(row) + 1] = row
    return log_stirling


def _stirling_rows(discount: float) -> Iterator[np.ndarray]:
    """Yield ``log S(c, 1)`` to ``log S(c, c)`` for ``c`` from 1. Each new customer joins a table or opens a new one."""
    row = np.zeros(1)
    for n_customers in count(1):
        yield row
        next_row = np.append(
            row + np.log(n_customers - discount * np.arange(1, n_customers + 1)),
            -np.inf,
        )
        next_row[1:] = np.logaddexp(next_row[1:], row)
        row = next_row


def _drawn(
    log_stirling: np.ndarray, log_weights: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample the number of tables beyond the first for each weight, using its row of Stirling numbers."""
    logits = log_stirling + log_weights[:, None] * np.arange(log_stirling.shape[1])
    cum_weights = np.exp(logits - logits.max(axis=1, keepdims=True)).cumsum(axis=1)
    return (cum_weights < rng.random((len(log_weights), 1)) * cum_weights[:, -1:]).sum(
        axis=1
    )


def _approximate_extra_tables(
    extra_customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Approximately sample the number of tables beyond the first, for customer counts too large to tabulate.

    Estimates the mean and variance from the saddle point of the Stirling numbers' generating function,
    then samples from a moment-matched binomial distribution.
    """
    low = np.full(len(extra_customers), -50.0)
    high = np.full(len(extra_customers), 50.0)
    for _ in range(40):
        mid = (low + high) / 2
        odds = np.exp(mid)
        complement = 1 / (1 + odds)
        at_first_table = (1 - discount) * odds
        at_other_tables = weights * odds * complement**discount
        exceeds_target = at_first_table + at_other_tables > extra_customers
        low = np.where(exceeds_target, low, mid)
        high = np.where(exceeds_target, mid, high)
    mean = -weights / discount * np.expm1(-discount * np.log1p(odds))
    explained_variance = at_other_tables**2 / (
        at_first_table / complement + at_other_tables * (1 + at_first_table)
    )
    n_trials = np.clip(np.rint(mean**2 / explained_variance), np.ceil(mean), 1e15)
    return np.minimum(
        rng.binomial(n_trials.astype(np.int64), mean / n_trials), extra_customers
    )
