"""Deterministic random values computed by hashing a seed, a salt and a row id.

``rand(seed)`` depends on partitioning and row order, so its values can change on task retry. These values are stable.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    cos,
    exp,
    lit,
    log1p,
    pmod,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

DEFAULT_SEED = 42


@dataclass(frozen=True)
class SeededRandom:
    """Per-row random generator keyed on the ``key`` column. Different salts produce independent values."""

    seed: int = DEFAULT_SEED
    key: str = "txn_id"

    def bits(self, salt: str | Column) -> Column:
        """Return a random 64-bit integer. The hash is a bijection on integers, so distinct integer ids never collide."""
        return xxhash64(lit(self.seed).cast("long"), lit(salt), self.key)

    def below(self, salt: str | Column, limit: int) -> Column:
        """Return a uniformly distributed integer in ``[0, limit)``."""
        return pmod(self.bits(salt), lit(limit))

    def uniform(self, salt: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Return a uniformly distributed double in ``[low, high)``."""
        return low + (high - low) * (
            shiftrightunsigned(self.bits(salt), 11) / float(2**53)
        )

    def log_normal(self, salt: str, log_mean: float, log_stddev: float) -> Column:
        """Return a log-normally distributed double, using the Box-Muller transform."""
        radius = sqrt(-2 * log1p(-self.uniform(f"{salt} radius")))
        angle = self.uniform(f"{salt} angle", 0.0, math.tau)
        return exp(log_mean + log_stddev * radius * cos(angle))

    def choice(
        self, salt: str, options: Sequence, probabilities: Sequence[float] | None = None
    ) -> Column:
        """Sample one of ``options``, uniformly by default. If given, ``probabilities`` must sum to 1."""
        sample = self.uniform(salt)
        cumulative_probs = itertools.accumulate(
            probabilities or [1 / len(options)] * len(options)
        )
        cases = [
            when(sample < bound, lit(option))
            for option, bound in zip(options[:-1], cumulative_probs)
        ]
        return coalesce(*cases, lit(options[-1]))
