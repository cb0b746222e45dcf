"""Tail probabilities in built-in expressions, good to about 1e-12."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

STEP = 0.5
TERMS = 13


def erfc(x: Column) -> Column:
    """Complementary error function of ``x >= 0``.

    The integral over t of exp(-t^2) / (t^2 + x^2) gives it, and the trapezoidal
    rule with this step sums that integral almost exactly; below pi / step the
    pole at t = ix adds a known term. Near 0 a series takes over.
    """
    total = F.lit(1.0) / (x * x)
    for k in range(1, TERMS):
        t = k * k * STEP * STEP
        total = total + F.lit(2 * math.exp(-t)) / (x * x + F.lit(t))
    wide = F.lit(STEP / math.pi) * x * F.exp(-x * x) * total
    pole = F.when(x < math.pi / STEP, F.lit(2.0) / (F.exp(F.lit(2 * math.pi / STEP) * x) - 1)).otherwise(F.lit(0.0))
    near = F.lit(1.0) - F.lit(2 / math.sqrt(math.pi)) * (x - x * x * x / 3)
    return F.when(x < 1e-3, near).otherwise(wide - pole)


def normal_two_sided(z: Column) -> Column:
    """Chance that a standard normal value lies at least as far from 0 as ``z``."""
    return erfc(F.abs(z) / F.lit(math.sqrt(2)))


def chi_square_tail(value: Column, freedom: Column) -> Column:
    """Chance of a chi-square value of at least ``value`` with a whole number
    ``freedom`` >= 1 of degrees of freedom.

    For 1 and 2 degrees it is an error function and an exponential; every two
    degrees more add one term, made from the term before.
    """
    half = value / 2
    odd = freedom % 2 == 1
    start = F.when(odd, F.lit(0.5)).otherwise(F.lit(1.0))
    first = F.when(odd, erfc(F.sqrt(half))).otherwise(F.exp(-half))
    term = F.when(odd, F.lit(2 / math.sqrt(math.pi)) * F.sqrt(half)).otherwise(half) * F.exp(-half)
    more = F.floor((freedom - 1) / 2).cast("int")
    sums = F.aggregate(F.sequence(F.lit(1), more), F.struct(F.lit(0.0).alias("sum"), term.alias("term")),
                       lambda s, i: F.struct((s["sum"] + s["term"]).alias("sum"), (s["term"] * half / (start + i)).alias("term")))
    return F.when(more > 0, first + sums["sum"]).otherwise(first)
