"""Finding equal rows among very many, however often a row repeats.

Rows are dealt into ranges by sampled splitters and every range is sorted on its
own, so that equal rows are neighbours.  A value that repeats very often simply
spans several ranges; their ends are compared afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.llm.storing import stored


def multikey_order(keys: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Order of rows by several keys, and for each key the flags of the ordered
    rows that equal the row before in all keys up to it.  Only rows that are
    still equal are sorted by the next key."""
    order = np.arange(len(keys[0]))
    equal, flags = np.r_[False, np.ones(max(0, len(order) - 1), bool)][: len(order)], []
    for key in keys:
        tied = np.flatnonzero(equal | np.r_[equal[1:], False])
        run = np.cumsum(~equal)[tied]
        rows = order[tied]
        order[tied] = rows[np.lexsort((key[rows], run))]
        ordered = key[order]
        equal = equal & np.r_[False, ordered[1:] == ordered[:-1]][: len(order)]
        flags.append(equal)
    return order, flags


def whole(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    """All rows of a range, None if there are none."""
    filled = [batch for batch in batches if len(batch)]
    return pa.Table.from_batches(filled) if filled else None


def repeated_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows that equal another one in ``keys``, with ``later``: whether they come
    after the first of them in the order of the other columns.

    All columns hold whole numbers without nulls.  Rows that are equal in every
    column are each other's repeats, but come at the same place.
    """
    places = [c for c in rows.columns if c not in keys]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (table := whole(batches)):
            return
        order, flags = multikey_order([table[c].to_numpy() for c in (*keys, *places)])
        same = flags[len(keys) - 1]
        place = np.cumsum(~flags[-1])
        later = place > place[np.flatnonzero(~same)][np.cumsum(~same) - 1]
        end = np.zeros(len(order), bool)
        end[[0, -1]] = True
        keep = np.flatnonzero(same | np.r_[same[1:], False] | end)
        found = table.take(pa.array(order[keep]))
        flagged = {"repeated": (same | np.r_[same[1:], False])[keep], "later": later[keep], "outer": end[keep]}
        for name, values in flagged.items():
            found = found.append_column(name, pa.array(values))
        yield from found.to_batches(1 << 16)

    kinds = ", ".join(f"{c} {t}" for c, t in rows.dtypes)
    dealt = rows.repartitionByRange(*keys, *places)
    found = stored(dealt.mapInArrow(compare, f"{kinds}, repeated boolean, later boolean, outer boolean"), "equal-rows")
    # Two rows a range at most, which may equal those of other ranges.
    ends = found.where("outer")
    lowest = F.min(F.struct(*places)).alias("lowest")
    across = ends.groupBy(*keys).agg(F.count("*").alias("n"), lowest)
    settled = ends.join(across, keys).where("repeated or n > 1")
    after = F.col("later") | (F.struct(*places) > F.col("lowest"))
    inside = found.where("repeated and not outer").select(*rows.columns, "later")
    return inside.unionAll(settled.select(*rows.columns, after.alias("later")))
