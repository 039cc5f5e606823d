"""Tail probabilities in double precision, as built-in expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TERMS = 80


def normal_two_sided_p(z: Column) -> Column:
    """Chance that a standard normal value is at least as far from 0 as ``z``.

    Near zero this is one minus the power series of the error function; farther out
    the continued fraction of its complement, evaluated from its last term.
    """
    x = F.abs(z) / math.sqrt(2)
    start = F.struct(x.alias("term"), x.alias("total"))

    def add(so_far: Column, n: Column) -> Column:
        term = so_far["term"] * 2 * x * x / (2 * n + 1)
        return F.struct(term.alias("term"), (so_far["total"] + term).alias("total"))

    steps = F.sequence(F.lit(1), F.lit(TERMS))
    series = F.aggregate(steps, start, add, lambda done: done["total"])
    far = F.greatest(x, F.lit(2.0))
    fraction = F.aggregate(F.reverse(steps), far, lambda rest, n: far + n / 2 / rest)
    scale = F.exp(-x * x) / math.sqrt(math.pi)
    return F.when(x < 2, 1 - 2 * scale * series).otherwise(scale / fraction)


def chi_square_p(value: Column, degrees: Column) -> Column:
    """Chance that a chi-square variable is at least ``value``; null for no degrees.

    Two degrees more add one term each.  The first term is that of the normal
    distribution for odd degrees and of the exponential one for even degrees.
    """
    half, odd = value / 2, degrees % 2 == 1
    first = F.when(odd, 2 * F.sqrt(half / math.pi) * F.exp(-half)).otherwise(F.exp(-half))
    start = F.struct(first.alias("term"), F.lit(0.0).alias("total"))

    def add(so_far: Column, n: Column) -> Column:
        following = so_far["term"] * half / (n + F.when(odd, 0.5).otherwise(0.0))
        return F.struct(following.alias("term"), (so_far["total"] + so_far["term"]).alias("total"))

    more = F.floor(degrees / 2).cast("int")
    steps = F.when(more > 0, F.sequence(F.lit(1), F.greatest(more, F.lit(1)))).otherwise(F.expr("cast(array() as array<int>)"))
    added = F.aggregate(steps, start, add, lambda done: done["total"])
    return F.when(degrees > 0, F.least(F.lit(1.0), added + F.when(odd, normal_two_sided_p(F.sqrt(value))).otherwise(0.0)))
