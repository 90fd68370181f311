"""Reproducible random numbers keyed by row identity.

``rand(seed)`` depends on how rows are spread over partitions, so the same input could
give another split or sample after a repartition or a lost executor. Hashing the seed, a
purpose label and the row key gives the same draw for a row wherever it is computed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK52 = (1 << 52) - 1


def uniform(seed: int, purpose: str, *key: Column | str) -> Column:
    """A draw from U(0, 1), never exactly 0 or 1, fixed by (seed, purpose, key)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *key)
    return (h.bitwiseAND(F.lit(_MASK52)).cast("double") + 0.5) / float(1 << 52)


def normal(seed: int, purpose: str, *key: Column | str) -> Column:
    """A draw from N(0, 1) by the Box-Muller transform of two keyed uniforms."""
    u1 = uniform(seed, purpose + ":r", *key)
    u2 = uniform(seed, purpose + ":a", *key)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)
