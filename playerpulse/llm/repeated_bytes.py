"""Removing long byte strings that occur more than once in a corpus.

Comparing every suffix of every text would move the corpus hundreds of times, so
suffixes start only at anchors: places picked by what follows them, so closely
that every string of the wanted length holds one, at the same place wherever the
string occurs.  Suffixes are dealt into ranges of their leading bytes by sampled
splitters, every range is sorted on its own, and neighbours are compared.  That
settles all strings inside of repeated stretches.  Those at the ends of
stretches and of ranges are then compared one by one in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.llm.equal_rows import multikey_order, repeated_rows, whole
from playerpulse.llm.storing import stored

# A text is read in parts of so many bytes.
PART = 1 << 20
# Share of a string's length among which an anchor is chosen.  More of it gives
# fewer anchors, but more strings at the ends of stretches.
CHOICE = 5 / 16

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(5).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = np.uint64((1 << 24) - 1)


def _powers(base: int, n: int) -> np.ndarray:
    out, done, step = np.ones(n, np.uint64), 1, np.uint64(base)
    while done < n:
        more = min(done, n - done)
        out[done : done + more] = out[:more] * step
        done, step = done + more, step * step
    return out


class Anchors:
    """Picks the anchor of every string of ``length`` bytes: the place in it with
    the lowest hash of the ``reach`` bytes that follow, the first of equals."""

    def __init__(self, length: int):
        self.length, self.choices = length, max(1, int(length * CHOICE))
        self.reach = length - self.choices + 1
        with np.errstate(over="ignore"):
            self.up = _powers(_BASE, PART + length)
            self.down = _powers(pow(_BASE, -1, 1 << 64), PART + length)

    def _part(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * self.up[: len(data)], out=sums[1:])
        hashes = (sums[self.reach :] - sums[: -self.reach]) * self.down[: len(data) - self.reach + 1]
        hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        hashes = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
        # The lowest of any so many neighbours lies in at most two blocks of that size.
        n, size = len(hashes), self.choices
        blocks = np.r_[hashes, np.full(-n % size, ~np.uint64(0))].reshape(-1, size)
        until = np.minimum.accumulate(blocks, 1).ravel()[size - 1 : n]
        since = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()[: n - size + 1]
        anchor = (np.minimum(since, until) & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        return anchor[first], first, np.r_[first[1:], len(anchor)] - 1

    def of(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """``(anchor, first, last)``: the strings that start from ``first`` to
        ``last`` have this anchor."""
        for start in range(0, len(text) - self.length + 1, PART):
            data = np.frombuffer(text, np.uint8, min(PART + self.length - 1, len(text) - start), start)
            yield from zip(*((x + start).tolist() for x in self._part(data)))


def _sorted_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of one range that repeat as a whole, and those to look into.

    Anchors followed by equal bytes are neighbours, and so are equal stretches
    among them.  If a stretch has a neighbour with the same anchor that differs,
    one copy of either is looked into; so is what might go on in another range.
    """
    if not (table := whole(batches)):
        return
    order, (_, near, wide) = multikey_order([table[c].to_numpy() for c in ("lead", "near", "wide")])
    if not len(order):
        return
    group = np.cumsum(~near) - 1
    kinds = np.bincount(group, ~wide)
    kinds[[0, -1]] = 2
    repeated = wide | np.r_[wide[1:], False]
    unclear = ~wide & (kinds[group] > 1)
    keep = np.flatnonzero(repeated | unclear)
    rows = table.select(["row", "first", "last"]).take(pa.array(order[keep]))
    for batch in rows.append_column("repeated", pa.array(repeated[keep])).append_column("unclear", pa.array(unclear[keep])).to_batches(1 << 16):
        yield batch


def repeated_stretches(texts: DataFrame, length: int) -> DataFrame:
    """``(row, first, last)``: strings of ``length`` bytes that start from
    ``first`` to ``last`` in the text of ``row`` and also start elsewhere.

    ``texts`` has ``(row, id, text)`` with binary text.
    """

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, digest = Anchors(length), xxhash.xxh3_64_intdigest
        for batch in batches:
            for row, text in zip(batch["row"].to_pylist(), batch["text"]):
                text = text.as_py()
                found = [
                    (text[at : at + 8], digest(text[at : at + anchors.reach]), digest(text[first : last + length]), first, last)
                    for at, first, last in anchors.of(text)
                ]
                if not found:
                    continue
                lead, near, wide, first, last = zip(*found)
                leads = np.frombuffer(b"".join(x.ljust(8, b"\0") for x in lead), ">u8").astype(np.uint64)
                numbers = [(leads ^ np.uint64(1 << 63)).view(np.int64), *(np.array(x, np.uint64).view(np.int64) for x in (near, wide))]
                columns = [pa.array(x) for x in numbers] + [pa.array(np.full(len(found), row))] + [pa.array(x, pa.int32()) for x in (first, last)]
                yield pa.record_batch(columns, ["lead", "near", "wide", "row", "first", "last"])

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_128_digest
        for batch in batches:
            for row, text, ranges in zip(batch["row"].to_pylist(), batch["text"], batch["ranges"]):
                if not ranges.is_valid:
                    continue
                text, starts = text.as_py(), [s for r in ranges.as_py() for s in range(r["first"], r["last"] + 1)]
                high, low = np.frombuffer(b"".join(digest(text[s : s + length]) for s in starts), np.int64).reshape(-1, 2).T
                columns = [pa.array(high), pa.array(low), pa.array(np.full(len(starts), row)), pa.array(starts, pa.int32())]
                yield pa.record_batch(columns, ["high", "low", "row", "first"])

    dealt = texts.mapInArrow(suffixes, "lead long, near long, wide long, row long, first int, last int")
    dealt = dealt.repartitionByRange("lead", "near", "wide", "row", "first")
    stretches = stored(dealt.mapInArrow(_sorted_suffixes, "row long, first int, last int, repeated boolean, unclear boolean"), "stretches")

    ranges = stretches.where("unclear").groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    single = texts.join(ranges, "row", "left").mapInArrow(strings, "high long, low long, row long, first int")
    string = repeated_rows(single, ["high", "low"]).select("row", "first", F.col("first").alias("last"))
    return stretches.where("repeated").select("row", "first", "last").unionAll(string)


def _cut(text: bytes, starts: list[dict], length: int) -> tuple[bytes, list[dict]]:
    """What is left of a text without the strings that start in some ranges, and
    the offset and length of the removed runs."""
    removed: list[list[int]] = []
    for first, last in sorted((r["first"], r["last"]) for r in starts):
        if removed and first <= removed[-1][1]:
            removed[-1][1] = max(removed[-1][1], last + length)
        else:
            removed.append([first, last + length])
    ends = [0, *(end for _, end in removed)]
    kept = b"".join(text[a:b] for a, b in zip(ends, [*(start for start, _ in removed), len(text)]))
    return kept, [{"offset": start, "length": end - start} for start, end in removed]


def remove_repeated_bytes(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, kept, removed)`` per document: the size of its text in
    UTF-8, what is left of it, and the removed runs by offset and length.

    Every byte is removed that lies in a string of ``length`` bytes that also
    starts anywhere else, in the same document or another one, overlaps
    included; the first occurrence is no exception.  What is left may end within
    a character, so it is binary.  A null text counts as empty.  Rows may share
    an id or be equal; each is a text of its own.  Other columns are not used.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.xxhash64(id_col, text_col).alias("row"), F.col(id_col).alias("id"), text.cast("binary").alias("text"))
    starts = repeated_stretches(rows, length).groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("starts"))

    @F.pandas_udf("kept binary, removed array<struct<offset:int,length:int>>")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        left = [_cut(t, s, length) if t is not None else (None, None) for t, s in zip(texts, starts)]
        return pd.DataFrame(left, columns=["kept", "removed"], dtype=object)

    joined = rows.join(starts, "row", "left").withColumn("cut", cut(F.when(F.col("starts").isNotNull(), F.col("text")), "starts"))
    return joined.select(
        F.col("id").alias("doc_id"),
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.coalesce("cut.kept", "text").alias("kept"),
        F.coalesce("cut.removed", F.expr("cast(array() as array<struct<offset:int,length:int>>)")).alias("removed"),
    )
