"""Token ids stored as small grammars.

Frequent pairs of neighbouring ids are replaced by new symbols, round by round,
so that a block of documents becomes a shorter sequence of symbols and a list of
rules.  The number of ids each rule expands to is stored with it: any document,
or any range of ids, is found and decoded without decoding what is before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, islice
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playerpulse.llm.encoding import END, END_ID, word_encoder

BLOCK_IDS = 1 << 19
LEAST = 16
SLOT_BITS = 17

SCHEMA = "part int, block int, n_ids long, doc_ids binary, ends binary, first_rule long, left binary, right binary, lengths binary, symbols binary"


@dataclass
class Grammar:
    """Symbols from ``first_rule`` on stand for a ``left`` and a ``right`` symbol
    and for ``lengths`` ids in the end."""

    first_rule: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray


def build_grammar(ids: np.ndarray, rounds: int | None = None, least: int = LEAST) -> Grammar:
    """Replace pairs that occur ``least`` times or more, until a round finds none
    or after ``rounds``.

    Each round replaces every place whose pair is more frequent than the pairs
    that overlap it.  Pairs are counted and named in a hash table; of pairs that
    share a slot one is named and the others wait for the next round.  The end
    id stays a symbol of its own, so that documents begin at a symbol.
    """
    symbols = ids.astype(np.uint32)
    first = int(symbols.max(initial=0)) + 1
    left, right, lengths = [], [], np.ones(first, np.int64)
    for _ in islice(count(), rounds):
        if len(symbols) < 2:
            break
        slot = ((symbols[:-1] * np.uint32(2654435769) ^ symbols[1:] * np.uint32(2246822519)) >> np.uint32(32 - SLOT_BITS)).astype(np.intp)
        rank = np.bincount(slot, minlength=1 << SLOT_BITS)[slot]
        ends = np.flatnonzero(symbols == END_ID)
        rank[ends[ends < len(rank)]] = 0
        rank[ends[ends > 0] - 1] = 0
        best = rank >= least
        # Equally frequent pairs go by slot, so that all copies of a passage are
        # replaced alike, and only equal neighbours by place.
        rank = (rank << SLOT_BITS | slot) << 1
        rank[1::2] += 1
        best[1:] &= rank[1:] > rank[:-1]
        best[:-1] &= rank[:-1] > rank[1:]
        at = np.flatnonzero(best)
        slot, pair = slot[at], (symbols[at].astype(np.int64) << 32) | symbols[at + 1]
        named = np.zeros(1 << SLOT_BITS, np.int64)
        named[slot] = pair
        same = named[slot] == pair
        at, slot = at[same], slot[same]
        frequent = np.bincount(slot, minlength=1 << SLOT_BITS) >= least
        if not frequent.any():
            break
        at, slot = at[frequent[slot]], slot[frequent[slot]]
        number = (np.cumsum(frequent) - 1 + len(lengths)).astype(np.uint32)
        left.append(named[frequent] >> 32)
        right.append(named[frequent] & 0xFFFFFFFF)
        lengths = np.concatenate([lengths, lengths[left[-1]] + lengths[right[-1]]])
        symbols[at] = number[slot]
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        symbols = symbols[stays]
    join = lambda parts: np.concatenate([np.empty(0, np.int64), *parts])
    return Grammar(first, join(left), join(right), lengths[first:], symbols)


def _spelled_out(grammar: Grammar) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all symbols one after the other, and where each begins."""
    rules = grammar.first_rule + np.arange(len(grammar.left))
    while (open_ := rules >= grammar.first_rule).any():
        to = np.arange(len(rules)) + np.cumsum(open_) - open_
        longer = np.empty(len(rules) + int(open_.sum()), np.int64)
        named = rules[open_] - grammar.first_rule
        longer[to] = rules
        longer[to[open_]] = grammar.left[named]
        longer[to[open_] + 1] = grammar.right[named]
        rules = longer
    begins = np.arange(grammar.first_rule + len(grammar.left))
    begins[grammar.first_rule :] = grammar.first_rule + np.cumsum(grammar.lengths) - grammar.lengths
    return np.concatenate([np.arange(grammar.first_rule), rules]).astype(np.uint32), begins


def expand(grammar: Grammar, symbols: np.ndarray) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    spelled, begins = _spelled_out(grammar)
    lengths = np.concatenate([np.ones(grammar.first_rule, np.int64), grammar.lengths])[symbols]
    ends = np.cumsum(lengths)
    return spelled[np.repeat(begins[symbols] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


def ids_between(grammar: Grammar, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` of a block.  Only rules that reach into the range are
    followed, and of those only the sides that do."""
    lengths = lambda symbols: np.where(symbols < grammar.first_rule, 1, grammar.lengths[np.maximum(symbols - grammar.first_rule, 0)] if len(grammar.lengths) else 1)
    symbols, before = grammar.symbols.astype(np.int64), 0
    while True:
        known = lengths(symbols)
        ends = before + np.cumsum(known)
        inside = np.flatnonzero((ends > start) & (ends - known < end))
        if not len(inside):
            return np.empty(0, np.int64)
        before, symbols = ends[inside[0]] - known[inside[0]], symbols[inside]
        rules = symbols >= grammar.first_rule
        if not rules.any():
            return symbols
        sides = np.repeat(symbols, 1 + rules)
        first = (np.arange(len(symbols)) + np.cumsum(rules) - rules)[rules]
        named = symbols[rules] - grammar.first_rule
        sides[first], sides[first + 1] = grammar.left[named], grammar.right[named]
        symbols = sides


def _pack(values: np.ndarray, kind: str = "<u4") -> bytes:
    return zstandard.compress(values.astype(kind).tobytes(), 1)


def _unpack(data: bytes, kind: str = "<u4") -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind).astype(np.int64)


def write_token_shards(docs: DataFrame, definition: str, path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of all texts, each followed by the end id, to ``path``.

    The files are Parquet with one row per block of about half a million ids, in
    ascending order of document id over all files.  Null texts count as empty;
    rows without an id come first, and rows that share an id are in order of their
    text.  A document is never cut, so one with very
    many ids makes a larger block.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(definition), TaskContext.get().partitionId()
        block, held, doc_ids, ends = 0, [], [], []

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            g = build_grammar(ids)
            present = np.array([i is not None for i in doc_ids])
            numbers = np.where(present, np.array([i or 0 for i in doc_ids], np.int64), np.iinfo(np.int64).min)
            row = [part, block, len(ids), _pack(numbers, "<i8"), _pack(np.array(ends), "<i8"), g.first_rule]
            row += [_pack(x) for x in (g.left, g.right, g.lengths, g.symbols)]
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, row))], schema)

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.append(encoder.encode(text.as_py()) + END)
                doc_ids.append(doc)
                ends.append((ends[-1] if ends else 0) + len(held[-1]) // 4)
                if ends[-1] >= BLOCK_IDS:
                    yield close()
                    block, held, doc_ids, ends = block + 1, [], [], []
        if held:
            yield close()

    ints, longs, binary = pa.int32(), pa.int64(), pa.binary()
    types = [ints, ints, longs, binary, binary, longs, binary, binary, binary, binary]
    schema = pa.schema(list(zip([c.split()[0] for c in SCHEMA.split(", ")], types)))
    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(run, SCHEMA).write.parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in the files.

    ``start`` counts the ids of all documents before it, and the checksum is over
    the ids as four bytes each, lowest first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rules = [_unpack(row[c]) for c in ("left", "right", "lengths", "symbols")]
                ids = expand(Grammar(row["first_rule"], *rules[:3], rules[3]), rules[3]).astype("<u4", copy=False)
                numbers, ends = _unpack(row["doc_ids"], "<i8"), _unpack(row["ends"], "<i8")
                starts = np.r_[0, ends[:-1]]
                sums = [crc32(ids[a:b].data) for a, b in zip(starts, ends)]
                doc_ids = pa.array(numbers, mask=numbers == np.iinfo(np.int64).min)
                columns = [doc_ids, *(pa.array(np.full(len(ends), row[c], np.int32)) for c in ("part", "block"))]
                columns += [pa.array(starts), pa.array(ends - starts), pa.array(sums, pa.int64())]
                yield pa.record_batch(columns, ["doc_id", "part", "block", "at", "n_tokens", "ids_crc32"])

    files = spark.read.schema(SCHEMA).parquet(path)
    blocks = files.select("part", "block", "n_ids")
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    # One row for each written partition, so that a single task can add them up.
    parts = parts.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("before"))
    inside = F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")) - F.col("n_ids")
    starts = blocks.select("part", "block", inside.alias("inside")).join(parts, "part")
    decoded = files.mapInArrow(run, "doc_id long, part int, block int, at long, n_tokens long, ids_crc32 long")
    return decoded.join(starts, ["part", "block"]).select(
        "doc_id", (F.col("before") + F.col("inside") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"
    )
