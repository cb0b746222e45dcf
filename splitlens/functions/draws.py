"""Reproducible standard normal draws from a hash of their key.

``randn(seed)`` depends on partitioning, so draws are derived from the text
``seed|experiment|metric|arm|i``: its MD5 gives two 32-bit integers, each
mapped to ``u = (x + 0.5) / 2^32`` in (0, 1), and Box-Muller turns the pair
into ``z = sqrt(-2 ln u1) cos(2 pi u2)``. The arm is part of the key so arms do
not share noise.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _unit(hex_digits: Column) -> Column:
    return (F.conv(hex_digits, 16, 10).cast("double") + F.lit(0.5)) / F.lit(2.0 ** 32)


def hashed_normal(seed, *parts: Column) -> Column:
    """Standard normal draw keyed by ``seed`` and ``parts`` (joined with '|')."""
    h = F.md5(F.concat_ws("|", F.lit(str(seed)), *[p.cast("string") for p in parts]))
    u1 = _unit(F.substring(h, 1, 8))
    u2 = _unit(F.substring(h, 9, 8))
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
