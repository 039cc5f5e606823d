"""Packing token sequences of documents into few sequences of a fixed length.

Which lengths go together is decided on the histogram of lengths, whose size is
bounded by the sequence length and not by the number of documents.  The
documents are then dealt to the planned places by their rank among those of the
same length.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.llm.encoding import END, word_encoder
from playerpulse.llm.storing import stored

CAPACITY = 2048
# Workers keep these while they run other steps.
REMEMBERED_WORDS = 600_000

# How many sequences hold these lengths, each with its number of copies.
Plan = list[tuple[int, tuple[tuple[int, int], ...]]]


def _fitting(left: Counter, room: int) -> int:
    return max((n for n in left if n <= room), default=0)


def fix_dominating(counts: dict[int, int], capacity: int = CAPACITY) -> tuple[Plan, Counter]:
    """Fix the sets that no other filling of their sequence can beat.

    For the longest piece not yet looked at: if nothing fits beside it, it stays
    alone.  If another piece fills the sequence exactly, or if only one more can
    fit at all, the longest fitting one joins it.  If two more can fit but no two
    together are longer than the longest single one, that one joins it as well.
    In all these cases every other set could be exchanged for the fixed one
    without needing another sequence.  Returns the fixed sets and what is left.
    """
    left, fixed = Counter({n: c for n, c in counts.items() if c}), []
    for size in sorted(left, reverse=True):
        while left[size]:
            room = capacity - size
            others = left - Counter([size])
            best = _fitting(others, room)
            if not best:
                group, times = Counter([size]), left[size]
            else:
                short = [n for n in sorted(others)[:3] for _ in range(min(3, others[n]))][:3]
                alone = best == room or sum(short[:2]) > room
                if not alone and sum(short) > room:
                    pair = max((a + b for a in others if a < room and (b := _fitting(others - Counter([a]), room - a))), default=0)
                    alone = best >= pair
                if not alone:
                    break
                group = Counter([size, best])
                times = min(left[n] // k for n, k in group.items())
            fixed.append((times, tuple(group.items())))
            for n, k in group.items():
                left[n] -= k * times
            left = +left
    return fixed, left


def best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> Plan:
    """Best fit with the longest first, equal sequences handled together."""
    open_: defaultdict[int, list[tuple[int, tuple]]] = defaultdict(list)
    for size in sorted(counts, reverse=True):
        todo = counts[size]
        while todo:
            room = min((r for r, groups in open_.items() if r >= size and groups), default=capacity)
            number, held = open_[room].pop() if open_[room] else (todo, ())
            each = min(room // size, todo)
            filled = min(number, todo // each)
            open_[room - each * size].append((filled, (*held, (size, each))))
            todo -= filled * each
            if held and number > filled:
                open_[room].append((number - filled, held))
    return [group for groups in open_.values() for group in groups]


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> Plan:
    fixed, left = fix_dominating(counts, capacity)
    return fixed + best_fit(left, capacity)


def token_pieces(docs: DataFrame, definition: str, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document's ids, the end id included.

    ``part`` and ``nth`` number the pieces of one length within a task's output.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = word_encoder(definition, REMEMBERED_WORDS), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + END
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    some = ids[at : at + 4 * capacity]
                    length = len(some) // 4
                    rows.append((doc, piece, at // 4, length, crc32(some), part, seen[length]))
                    seen[length] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names) if rows else pa.RecordBatch.from_arrays([pa.array([], t) for t in types], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"
    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, schema)


def pack(docs: DataFrame, definition: str, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``.

    A document is the ids of its text and the end id; null counts as empty and
    leaves the end id alone.  Only longer documents than ``capacity`` are cut.
    Repeated rows and rows without an id are packed like any other.
    """
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, definition, capacity, id_col, text_col), "pieces")
    sizes = pieces.groupBy("part", "length").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    ranked = pieces.join(sizes.select("part", "length", before.alias("before")), ["part", "length"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("nth"))

    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places, taken, sequence = [], Counter(), 0
    for number, held in plan_sequences(counts, capacity):
        offset = 0
        for length, copies in held:
            for _ in range(copies):
                places.append((length, taken[length], taken[length] + number, sequence - taken[length], offset))
                taken[length] += number
                offset += length
        sequence += number
    # At most a few places for each length up to the capacity, whatever the input.
    plan = F.broadcast(spark.createDataFrame(places, "size long, first long, end long, shift long, offset long"))
    fits = (F.col("length") == F.col("size")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))
    return ranked.join(plan, fits).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("shift")).alias("sequence_id"), "offset"
    )
