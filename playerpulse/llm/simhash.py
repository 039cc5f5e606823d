"""Near-duplicate texts by SimHash fingerprints.

A fingerprint is cut into segments and mapped to the number of bits set in each
one.  Flipping a bit changes one of these counts by one, so the Manhattan
distance of two count vectors never exceeds the number of differing bits.  A
grid over the counts therefore finds every pair within the allowed distance;
the pairs it brings together are then compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.llm.cells import SAMPLE, crowded, split_crowded, whole_cells
from playerpulse.llm.components import components
from playerpulse.llm.storing import stored

SEED = 42
MAX_BITS = 3
HALF_SEGMENTS = 16
CELL_LIMIT = 16384
SMALL_CELL = 8


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text: a bit is set if more than half of the shingle
    hashes set it.  Shorter texts are one shingle; no words give zero."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    parts = [words[i:] for i in range(shingle_words)] if len(words) >= shingle_words else [[w] for w in words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, zip(*parts)), repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        some = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` with the fingerprint's 64 bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return source.mapInArrow(run, "doc_id long, fingerprint long")


def grid_cells(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and cells in which fingerprints must be entered.

    Of the at most three differing bits, one half of the fingerprint has at
    most one.  There the count vectors are equal or differ by one in a single
    segment, and then one of the two halves has an odd number of bits.  So each
    half enters its own cell, and odd halves also all neighbouring cells.
    """
    steps = 3 ** np.arange(HALF_SEGMENTS, dtype=np.int64)
    rows, cells = [], []
    everyone = np.arange(len(values))
    for half in range(2):
        bits = (values >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)
        counts = np.stack(
            [np.bitwise_count((bits >> np.uint64(2 * s)) & np.uint64(3)) for s in range(HALF_SEGMENTS)], axis=1
        ).astype(np.int64)
        own = counts @ steps
        odd = counts.sum(axis=1) % 2 == 1
        rows.append(everyone)
        cells.append(2 * own + half)
        for s in range(HALF_SEGMENTS):
            for step, fits in ((1, counts[:, s] < 2), (-1, counts[:, s] > 0)):
                near = odd & fits
                rows.append(everyone[near])
                cells.append(2 * (own[near] + step * steps[s]) + half)
    return np.concatenate(rows), np.concatenate(cells)


def spanning_edges(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Edges that connect whatever links within ``max_bits`` can connect.

    Each value is compared only with those not reached yet, so a group of
    near-identical values costs little and yields one edge per value.
    """
    edges, todo = [], np.arange(len(values))
    while len(todo):
        reached, todo = [int(todo[0])], todo[1:]
        while reached and len(todo):
            at = reached.pop()
            near = np.bitwise_count(values[todo] ^ values[at]) <= max_bits
            found = todo[near].tolist()
            edges += [(at, x) for x in found]
            reached += found
            todo = todo[~near]
    return edges


def _edges_of_cells(cells: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
    sizes = np.diff(np.r_[starts, len(cells)])
    small = np.repeat(sizes <= SMALL_CELL, sizes)
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for apart in range(1, SMALL_CELL):
        same = np.flatnonzero(small[apart:] & (cells[apart:] == cells[:-apart]))
        same = same[np.bitwise_count(values[same] ^ values[same + apart]) <= max_bits]
        left.append(same)
        right.append(same + apart)
    for start, size in zip(starts[sizes > SMALL_CELL], sizes[sizes > SMALL_CELL]):
        if edges := spanning_edges(values[start : start + size], max_bits):
            pairs = np.array(edges) + start
            left.append(pairs[:, 0])
            right.append(pairs[:, 1])
    return np.concatenate(left), np.concatenate(right)


def links(classes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all of ``classes(fingerprint, node)`` whose
    fingerprints differ in at most ``max_bits`` bits (three at most)."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the grid finds pairs of up to {MAX_BITS} differing bits")

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, cells = grid_cells(batch.column("fingerprint").to_numpy().view(np.uint64))
            yield pa.record_batch([pa.array(cells), *(c.take(pa.array(rows)) for c in batch.columns)], ["cell", *batch.schema.names])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches):
            values, nodes = table["fingerprint"].to_numpy().view(np.uint64), table["node"].to_numpy()
            left, right = _edges_of_cells(table["cell"].to_numpy(), values, max_bits)
            yield pa.record_batch([pa.array(nodes[left]), pa.array(nodes[right])], ["a", "b"])

    schema = "cell long, fingerprint long, node long"
    classes = classes.select("fingerprint", "node")
    sampled = classes.where(F.pmod(F.xxhash64("fingerprint"), F.lit(SAMPLE)) == 0).mapInArrow(enter, schema)
    entered = split_crowded(classes.mapInArrow(enter, schema), crowded(sampled, CELL_LIMIT), "fingerprint")
    return (
        entered.select("cell", "fingerprint", "node")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(compare, "a long, b long")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per document.

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    the component is the smallest id reachable by links.  Null and empty texts
    have fingerprint zero and link like any other.  Equal fingerprints are one
    node of the graph, however many documents share them.  Rows without an id
    keep their fingerprint and take the component of documents equal to it.
    """
    marks = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    classes = stored(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null"), "classes")
    found = components(links(classes, max_bits))
    classes = classes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marks.join(classes, "fingerprint", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
