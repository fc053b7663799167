"""Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

A customer joins a table serving its dish with weight equal to the table size minus the discount,
or opens a new table. Prediction only needs the table count per dish, so a Gibbs step resamples all
customers of a dish at once: c customers occupy t tables with probability proportional to
``S(c, t) * new_table_weight ** t``, where the generalised Stirling number S sums over all seating
arrangements.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from arpent.llm.batches import find_run_starts

_TABULATED_CUSTOMERS = 1000


@dataclass(frozen=True)
class PitmanYorParams:
    """Discount and strength parameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "The discount must lie between 0 and 1, and the strength above 0."
            )

    def opening(self, total_tables: np.ndarray, parent_prob: np.ndarray) -> np.ndarray:
        """Return the new-table weight of a dish, given its probability at the parent level."""
        return (self.strength + self.discount * total_tables) * parent_prob

    def predict(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        new_table_weight: np.ndarray,
        total_customers: np.ndarray,
    ) -> np.ndarray:
        """Return the predictive probability of a dish after observing ``total_customers``."""
        return (customers - self.discount * tables + new_table_weight) / (
            self.strength + total_customers
        )

    def reseat(
        self,
        customers: np.ndarray,
        new_table_weight: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample the table count of each dish."""
        tables = np.minimum(customers, 1)
        approx_indices = np.flatnonzero(customers > _TABULATED_CUSTOMERS)
        tables[approx_indices] = self._seat_crowds(
            customers[approx_indices], new_table_weight[approx_indices], rng
        )

        exact_indices = np.flatnonzero(
            (customers > 1) & (customers <= _TABULATED_CUSTOMERS)
        )
        exact_indices = exact_indices[
            np.argsort(customers[exact_indices].astype(np.int16), kind="stable")
        ]
        ratios = np.zeros(1)
        for start, end in pairwise(
            [*find_run_starts(customers[exact_indices]), len(exact_indices)]
        ):
            group = exact_indices[start:end]
            while len(ratios) < customers[group[0]]:
                ratios = self._one_more_customer(ratios)
            log_weights = np.arange(len(ratios), dtype=np.float64)[:, None] * np.log(
                new_table_weight[group]
            )
            log_weights[1:] -= np.log(ratios[1:]).cumsum()[:, None]
            cum_weights = np.cumsum(
                np.exp(np.maximum(log_weights - log_weights.max(axis=0), -100)), axis=0
            )
            tables[group] = 1 + (
                cum_weights < rng.random(len(group)) * cum_weights[-1]
            ).sum(axis=0)
        return tables

    def _one_more_customer(self, ratios: np.ndarray) -> np.ndarray:
        """Compute the next row of ``S(c, t - 1) / S(c, t)``. Using ratios avoids overflow in S."""
        n_customers = len(ratios)
        growth = ratios + (
            n_customers - self.discount * np.arange(1.0, n_customers + 1)
        )
        return np.concatenate(
            [ratios[:1], ratios[1:] * growth[:-1] / growth[1:], growth[-1:]]
        )

    def _seat_crowds(
        self,
        customers: np.ndarray,
        new_table_weight: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample table counts from a normal approximation centred on the saddle point."""
        discount = self.discount
        extra_customers = customers - 1
        low = np.full(len(customers), -60.0)
        high = np.full(len(customers), 600.0)
        for _ in range(50):
            log_odds = (low + high) / 2
            log_expected = (
                np.log(new_table_weight)
                + log_odds
                - discount * np.logaddexp(0, log_odds)
            )
            is_too_low = log_expected < np.log(extra_customers)
            low = np.where(is_too_low, log_odds, low)
            high = np.where(is_too_low, high, log_odds)
        mean = -new_table_weight / discount * np.expm1(-discount * np.logaddexp(0, low))
        variance = np.maximum(
            mean - extra_customers / (1 + (1 - discount) * np.exp(low)), 0
        )
        return np.clip(1 + np.rint(rng.normal(mean, np.sqrt(variance))), 1, customers)
