"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Vectors are sorted along many random directions.  Two vectors collide in one of
these orders when one lies in the window centred on the other.  Near-duplicates
collide often, others seldom, and only pairs that collide often enough are
compared exactly.  To keep windows short on large tables, every order is sorted
by the signs of a few further projections first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import acos, comb, erf, log2, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.llm.cells import SAMPLE, crowded, split_crowded, whole_cells
from playerpulse.llm.components import components
from playerpulse.llm.storing import stored

LEAST_ORDERS, MOST_ORDERS = 24, 64
WINDOW = 0.6
CELL_WIDTH = 4 * WINDOW
CELL_LIMIT = 4096
ROWS_AT_ONCE = 256


@dataclass(frozen=True)
class Search:
    """Orders, signs that lead each, and collisions that make a pair worth comparing."""

    similarity: float
    orders: int
    signs: int
    collisions: int


def missed(orders: int, near: float, collisions: int) -> float:
    """Chance that a pair which collides in an order with probability ``near``
    does so less than ``collisions`` times."""
    return sum(comb(orders, n) * near**n * (1 - near) ** (orders - n) for n in range(collisions))


def calibrate(similarity: float, rows: int, recall: float = 0.995) -> Search:
    """Settings under which a pair just at ``similarity`` is found with ``recall``.

    More rows get more signs, so that windows hold about as many as before.  Signs
    part near vectors too, so there are as many orders as two collisions need for
    the recall, and fewer signs where that would be too many.  The number of
    collisions asked for is the highest that keeps the recall.
    """
    signs, orders = min(20, max(1, round(log2(max(rows, 2))) - 7)) + 1, None
    apart = sqrt(2 - 2 * similarity)
    while orders is None:
        signs -= 1
        near = (1 - acos(similarity) / pi) ** signs * (erf(WINDOW / apart / sqrt(2)) if apart else 1.0)
        orders = next((n for n in range(LEAST_ORDERS, MOST_ORDERS + 1) if missed(n, near, 2) <= 1 - recall), None)
    collisions = max(c for c in range(2, orders + 1) if missed(orders, near, c) <= 1 - recall)
    return Search(similarity, orders, signs, collisions)


def _places(vectors: np.ndarray, search: Search) -> tuple[np.ndarray, np.ndarray]:
    """Signs and position of each vector in each order."""
    directions = np.random.default_rng(11).standard_normal((vectors.shape[1], search.orders * (search.signs + 1)))
    along = (vectors @ directions).reshape(len(vectors), search.orders, search.signs + 1)
    return (along[:, :, 1:] > 0) @ (1 << np.arange(search.signs)), along[:, :, 0]


def _unit(column: pa.Array, rows: int) -> np.ndarray:
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(rows, -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass
class _Rows:
    """Rows of cells, sorted by cell and then along the cell's order."""

    cell: np.ndarray
    order: np.ndarray
    node: np.ndarray
    copies: np.ndarray
    home: np.ndarray
    block: np.ndarray
    across: np.ndarray
    unit: np.ndarray
    signs: np.ndarray
    along: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, search: Search) -> "_Rows":
        unit = _unit(table["vector"].combine_chunks(), len(table))
        signs, along = _places(unit, search)
        plain = [table[c].to_numpy() for c in ("cell", "order", "node", "copies", "home", "block", "across")]
        by = np.lexsort((along[np.arange(len(table)), plain[1]], plain[0]))
        return cls(*(x[by] for x in (*plain, unit, signs, along)))

    def between(self, start: int, end: int) -> "_Rows":
        return _Rows(*(x[start:end] for x in vars(self).values()))


def _compare(cell: _Rows, search: Search) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes of one cell with their numbers of links, and edges that connect what
    the links connect.  A pair that also collides in an earlier order is left to
    that one, so every link is counted once."""
    order, nodes, copies, block, home = cell.order[0], cell.node, cell.copies, cell.block, cell.home
    across, unit, signs, along = cell.across[0], cell.unit, cell.signs, cell.along
    degree, label, edges = np.zeros(len(nodes), np.int64), np.arange(len(nodes)), []
    ends = np.searchsorted(along[:, order], along[:, order] + WINDOW, "right")
    for start in range(0, len(nodes), ROWS_AT_ONCE):
        rows = np.arange(start, min(start + ROWS_AT_ONCE, len(nodes)))
        others = np.arange(start + 1, ends[rows[-1]])
        if not len(others):
            continue
        met = (others > rows[:, None]) & (others < ends[rows][:, None]) & (home[rows][:, None] | home[others])
        if across:
            met &= block[rows][:, None] != block[others]
        count = np.zeros(met.shape, np.int8)
        for o in range(search.orders):
            hit = (signs[rows, o][:, None] == signs[others, o]) & (np.abs(along[rows, o][:, None] - along[others, o]) <= WINDOW)
            count += hit
            if o < order:
                met &= ~hit
        met &= count >= search.collisions
        left, right = np.nonzero(met)
        if not len(left):
            continue
        close = (unit[rows] @ unit[others].T)[left, right] >= search.similarity
        left, right = rows[left[close]], others[right[close]]
        np.add.at(degree, left, copies[right])
        np.add.at(degree, right, copies[left])
        for row, at in zip(*np.unique(left, return_index=True)):
            linked = right[at : np.searchsorted(left, row, "right")]
            found, first = np.unique(label[linked], return_index=True)
            for other, where in zip(found, first):
                if other != label[row]:
                    edges.append((nodes[row], nodes[linked[where]]))
                    label[label == other] = label[row]
    counted = np.flatnonzero(degree)
    pairs = np.array(edges, np.int64).reshape(-1, 2)
    return nodes[counted], degree[counted], pairs


def near_duplicate_vectors(
    vectors: DataFrame, similarity: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` per row.

    Vectors link when they have the same number of dimensions and their cosine in
    double precision is ``similarity`` or more; no other pair is linked, and a
    pair just at the limit is found with a probability of 0.995.  Equal vectors
    are compared with others once.  Vectors that are null or zero, or that hold
    null or non-finite components, link with nothing; so do rows without an id.
    """
    narrow = vectors.schema[vector_col].dataType.simpleString() == "array<float>"
    vector = F.col(vector_col).cast("array<float>" if narrow else "array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    norm = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    usable = rows.where("vec_id is not null and size(vector) > 0").where(~bad).where(norm > 0)
    sizes = usable.groupBy(F.size("vector").alias("n")).count().orderBy("n").collect()
    if not sizes:
        return _report(rows, None)
    found = [_links(usable.where(F.size("vector") == n), calibrate(similarity, count)) for n, count in sizes]
    members, links = (reduce(DataFrame.unionAll, part) for part in zip(*found))
    degree = links.groupBy("node").agg(F.sum("links").alias("links"))
    graph = components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    placed = members.join(degree, "node", "left").join(graph, "node", "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    return _report(rows, placed.dropDuplicates(["vec_id"]))


def _links(usable: DataFrame, search: Search) -> tuple[DataFrame, DataFrame]:
    """Vectors of one length by the first equal one, ``(vec_id, node, copies)``, and
    what was found for these, ``(node, links, other)``."""
    classes = stored(usable.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "classes")
    members = usable.join(classes, "vector").select("vec_id", "node", "copies")

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            signs, along = _places(_unit(batch.column("vector"), len(batch)), search)
            step = np.floor(along / CELL_WIDTH).astype(np.int64)
            for order in range(search.orders):
                near = np.flatnonzero(along[:, order] - step[:, order] * CELL_WIDTH <= WINDOW)
                who = np.r_[np.arange(len(batch)), near]
                home = np.arange(len(who)) < len(batch)
                cell = ((signs[who, order] * search.orders + order) << 16) + (step[who, order] - ~home + (1 << 15))
                columns = [pa.array(cell), pa.array(np.full(len(who), order, np.int32)), pa.array(home)]
                yield pa.record_batch([*columns, *(c.take(pa.array(who)) for c in batch.columns)], ["cell", "order", "home", *batch.schema.names])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches):
            rows = _Rows.of(table, search)
            starts = np.flatnonzero(np.r_[True, rows.cell[1:] != rows.cell[:-1]])
            ends = np.r_[starts[1:], len(rows.cell)]
            found = [_compare(rows.between(a, b), search) for a, b in zip(starts, ends) if b > a + 1]
            for nodes, links, edges in found:
                if len(nodes):
                    columns = np.r_[nodes, edges[:, 0]], np.r_[links, np.zeros(len(edges), np.int64)], np.r_[nodes, edges[:, 1]]
                    yield pa.record_batch([pa.array(c) for c in columns], ["node", "links", "other"])

    schema = f"cell long, order int, home boolean, vector {classes.schema['vector'].dataType.simpleString()}, node long, copies long"
    sampled = classes.where(F.pmod(F.xxhash64("node"), F.lit(SAMPLE)) == 0).mapInArrow(enter, schema)
    entered = split_crowded(classes.mapInArrow(enter, schema), crowded(sampled, CELL_LIMIT), "node")
    found = entered.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "node long, links long, other long")
    return members, stored(found, "vector-links")


def _report(rows: DataFrame, placed: DataFrame | None) -> DataFrame:
    """Every row with its links; rows that are not in ``placed`` have none."""
    if placed is None:
        result = rows.select("vec_id", F.lit(0).alias("n_links"), F.col("vec_id").alias("component_id"))
    else:
        result = rows.select("vec_id").join(placed, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
