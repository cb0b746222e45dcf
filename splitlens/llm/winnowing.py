"""Document fingerprints by winnowing, in built-in expressions only.

Every run of ``k`` words has a hash. Of each window of consecutive hashes the
smallest is kept with its position, the rightmost one where several are equally
small. Two texts that share ``k + window - 1`` words in a row therefore share a
fingerprint, and its positions say where.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
WORDS = 3
WINDOW = 8
POSITIONS = 2**31


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def rolling(items: Column, size: int, join: Callable[[Column, Column], Column]) -> Column:
    """Each item joined with the ``size - 1`` after it, or with what is left of
    them. Results for short runs are joined into those for longer ones, which
    may overlap, so the steps grow with the logarithm of ``size``."""
    def longer(runs: Column, length: int) -> Column:
        if length == size:
            return runs
        step = min(length, size - length)
        return let(F.transform(runs, lambda run, i: join(run, F.get(runs, i + step))), lambda r: longer(r, length + step))

    return longer(items, 1)


def runs_in(count: Column, size: int) -> Column:
    """How many runs of ``size`` lie in ``count`` items; fewer items are one run."""
    return F.when(count > 0, F.greatest(count - (size - 1), F.lit(1))).otherwise(0)


def fingerprint(text: Column, k: int = WORDS, window: int = WINDOW) -> Column:
    """``array<struct<hash bigint, position int>>`` of a text, by position.

    ``position`` is that of the run's first word, from 0. A text with fewer
    than ``k`` words is one run, and one with fewer runs than a window is one
    window. A null text, or one without words, has no fingerprints. The whole
    text is used; a task needs memory for its words a few times over.
    """
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    words = F.when(bare != "", F.split(bare, f"[{WHITE_SPACE}]+")).otherwise(F.array().cast("array<string>"))

    def pick(hashes: Column) -> Column:
        # One number orders by hash, then from right to left.
        ranked = F.transform(hashes, lambda h, i: F.shiftleft(h.bitwiseAND(0xFFFFFFFF), 31) + (POSITIONS - 1 - i))
        smallest = let(ranked, lambda r: F.slice(rolling(r, window, F.least), 1, runs_in(F.size(r), window)))
        places = F.transform(F.array_distinct(smallest), lambda r: (POSITIONS - 1 - r.bitwiseAND(POSITIONS - 1)).cast("int"))
        return F.transform(places, lambda p: F.struct(F.get(hashes, p).alias("hash"), p.alias("position")))

    hashes = let(F.transform(words, lambda w: F.xxhash64(w)),
                 lambda w: F.slice(rolling(w, k, lambda a, b: F.xxhash64(a, b)), 1, runs_in(F.size(w), k)))
    return let(hashes, pick)


def likeness(one: Column, other: Column) -> Column:
    """Share of two texts' different hashes that both have, from 0 to 1; two
    texts without fingerprints are alike."""
    def share(sets: Column) -> Column:
        total = F.size(sets["a"]) + F.size(sets["b"])
        return F.when(total == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(sets["a"], sets["b"])) / total)

    return let(F.struct(F.array_distinct(one["hash"]).alias("a"), F.array_distinct(other["hash"]).alias("b")), share)
