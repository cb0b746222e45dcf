"""Exact ratio rounding.

Rounded ratios feed the statistics, so ties must round the same way on every
engine. Inputs are reduced to integers (a decimal sum scaled by its scale, a
count as it is) and the quotient is rounded half away from zero with integer
arithmetic only: ``q = (2|x|*10^p + |y|) div (2|y|)``, value ``sign*q/10^p``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def unscaled(col: Column, scale: int) -> Column:
    """``col * 10^scale`` as an exact integer decimal (``col`` has at most
    ``scale`` fractional digits)."""
    if scale == 0:
        return col.cast(WIDE)
    return (col.cast("decimal(38,8)") * F.lit(10 ** scale)).cast(WIDE)


def _floor_div(a: Column, b: Column) -> Column:
    # a, b >= 0 integers as decimal(38,0): (a - a mod b) / b is exact.
    return ((a - F.pmod(a, b)) / b).cast("long")


def rounded_units(x: Column, y: Column, places: int) -> Column:
    """``x / y`` rounded half up to ``places``, as an exact integer count of
    10^-places units (a LONG); NULL if y is 0 or either side is NULL."""
    x, y = x.cast(WIDE), y.cast(WIDE)
    ax, ay = F.abs(x), F.abs(y)
    q = _floor_div(ax * F.lit(2 * 10 ** places) + ay, ay * F.lit(2))
    signed = F.when((x < 0) != (y < 0), -q).otherwise(q)
    return F.when(y != 0, signed)


def round_ratio_int(x: Column, y: Column, places: int) -> Column:
    """Half-up rounding of ``x / y`` for exact integers x, y, as a DOUBLE;
    NULL if y is 0 or either side is NULL."""
    return rounded_units(x, y, places).cast("double") / F.lit(float(10 ** places))


def round_ratio(num: Column, den: Column, places: int, num_scale: int = 0,
                den_scale: int = 0) -> Column:
    """Half-up rounding of ``num / den`` where ``num`` and ``den`` have at most
    ``num_scale`` and ``den_scale`` fractional digits."""
    x = unscaled(num, num_scale)
    y = unscaled(den, den_scale)
    if den_scale:
        x = x * F.lit(10 ** den_scale)
    if num_scale:
        y = y * F.lit(10 ** num_scale)
    return round_ratio_int(x, y, places)


def round_value(value: Column, places: int, scale: int) -> Column:
    """Half-up rounding of an exact decimal ``value`` to ``places``."""
    return round_ratio(value, F.lit(1), places, num_scale=scale)

