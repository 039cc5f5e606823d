"""Removing passages that repeat across documents.

Texts are cut into lines, and lines into sentences, also where a capital follows
a blank, since a passage may have been pasted into the middle of a sentence.
Runs of neighbouring pieces are normalised and their digests compared over
all documents.  What an earlier document has is removed where it is long enough.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.llm.equal_rows import repeated_rows

# Shorter passages, such as headings and notices, recur in honest text.
MIN_WORDS = 40
# Words that are compared at a time.  Fewer would often be equal by chance.
RUN_WORDS = 15
PARAGRAPH = re.compile(r"\n\s*\n|\Z")
CUT = re.compile(r"[.!?。！？]+\s*|\n\s*|(?<=\s)(?=[A-ZÀ-ÖØ-ÞΑ-ΩА-Я])")


def pieces(text: str) -> tuple[list[int], list[str], list[int]]:
    """Where the pieces of a text start and the last one ends, their words, and
    the numbers of the pieces that start more than a line.

    A line break before a small letter may only wrap a sentence.  Passages are
    therefore compared with and without such breaks.
    """
    starts, words, firm, start, wrapped = [], [], [], 0, False
    for end, found in [*((m.end(), m.group()) for m in CUT.finditer(text)), (len(text), "")]:
        if piece := " ".join(text[start:end].lower().split()):
            if not wrapped:
                firm.append(len(words))
            starts.append(start)
            words.append(piece)
            start = end
            wrapped = found[:1] == "\n" and text[end : end + 1].islower()
    return [*starts, len(text)], words, [*firm, len(words)]


def runs(bounds: list[int], before: list[int], least: int) -> set[tuple[int, int]]:
    """The shortest runs with ``least`` words from and up to each of the bounds,
    given how many words come before every piece."""
    counts, found = [before[b] for b in bounds], set()
    for at, count in enumerate(counts):
        if (end := bisect_left(counts, count + least)) < len(counts):
            found.add((bounds[at], bounds[end]))
        if (start := bisect_right(counts, count - least) - 1) >= 0:
            found.add((bounds[start], bounds[at]))
    return found


def passages(text: str, least: int = RUN_WORDS) -> Iterator[tuple[int, int, int]]:
    """Digest, start and end of every run of pieces to compare, each within a
    paragraph, so that a heading is not compared together with what follows."""
    offset = 0
    for paragraph in PARAGRAPH.finditer(text):
        starts, words, firm = pieces(text[offset : paragraph.end()])
        before = [0, *accumulate(piece.count(" ") + 1 for piece in words)]
        found = runs(list(range(len(starts))), before, least)
        if len(firm) < len(starts):
            found |= runs(firm, before, least)
        for first, end in found:
            yield xxhash.xxh3_64_intdigest(" ".join(words[first:end])), offset + starts[first], offset + starts[end]
        offset = paragraph.end()


def chains(text: str, spans: list[dict], least: int) -> list[dict]:
    """Spans joined where nothing but white space is between them, as offset and
    length, if they have enough words together."""
    joined: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if joined and not text[joined[-1][1] : start].strip():
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([start, end])
    return [{"offset": a, "length": b - a} for a, b in joined if len(text[a:b].split()) >= least]


def remove_repeated_lines(
    docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with every repeated passage of ``min_words`` words or more removed
    but for its first occurrence by document id and place.

    All rows and columns are returned, with the remaining text in ``text_col``
    and two columns more, which replace any of their names: ``removed``, the
    passages taken out as offset and length in the original text, and
    ``n_removed``.  Texts that lose nothing stay as they are, null included.
    Rows without an id neither lose nor claim passages.  Rows with equal id and
    text are one document, so that they lose the same passages.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, row, text in zip(batch["id"].to_pylist(), batch["row"].to_pylist(), batch["text"]):
                if found := list(passages(text.as_py())):
                    digest, start, end = zip(*found)
                    columns = [np.array(digest, np.uint64).view(np.int64), *(np.full(len(found), x) for x in (doc, row))]
                    columns += [np.array(x, np.int32) for x in (start, end)]
                    yield pa.record_batch([pa.array(c) for c in columns], ["digest", "id", "row", "start", "end"])

    row = F.xxhash64(id_col, text_col)
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
    texts = texts.select(F.col(id_col).cast("long").alias("id"), row.alias("row"), F.col(text_col).alias("text"))
    found = texts.mapInArrow(cut, "digest long, id long, row long, start int, end int")
    later = repeated_rows(found, ["digest"]).where("later")
    spans = later.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    @F.pandas_udf("text string, removed array<struct<offset:int,length:int>>")
    def remove(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        left = []
        for text, found in zip(texts, spans):
            gone = [] if text is None else chains(text, found, min_words)
            ends = [0, *(g["offset"] + g["length"] for g in gone)]
            left.append(("".join(text[a:b] for a, b in zip(ends, [*(g["offset"] for g in gone), len(text)])) if gone else None, gone))
        return pd.DataFrame(left, columns=["text", "removed"], dtype=object)

    # One struct holds all given columns, so that none clashes with those added here.
    given = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), F.when(F.col(id_col).isNotNull(), row).alias("row"))
    joined = given.join(spans, "row", "left")
    text = F.col("doc").getField(text_col)
    done = joined.withColumn("left", remove(F.when(F.col("spans").isNotNull(), text), "spans"))
    kept = [c for c in docs.columns if c not in ("removed", "n_removed")]
    return done.select(
        *(F.coalesce("left.text", text).alias(c) if c == text_col else F.col("doc").getField(c).alias(c) for c in kept),
        F.col("left.removed").alias("removed"),
        F.size("left.removed").alias("n_removed"),
    )
