"""Comparing rows that share a cell: splitting crowded cells, reading whole ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE = 64


def crowded(sample: DataFrame, limit: int) -> DataFrame:
    """``(cell, blocks)`` for cells holding more than about ``limit`` rows.

    ``sample`` has the rows whose member hash is divisible by ``SAMPLE``.  The
    estimate only decides how work is split; results do not depend on it.
    """
    size = F.count("*") * SAMPLE
    return sample.groupBy("cell").agg(F.ceil(size / limit).cast("int").alias("blocks")).where("blocks > 1")


def split_crowded(rows: DataFrame, heavy: DataFrame, member: str) -> DataFrame:
    """Deal the rows of crowded cells into pairs of blocks.

    Every two rows of a cell still meet in at least one part.  ``cell`` is
    replaced by a key of the part, ``block`` is the row's own block, and
    ``across`` tells parts of two different blocks, where only rows of different
    blocks need be compared.
    """
    if heavy.isEmpty():
        return rows.withColumn("block", F.lit(0)).withColumn("across", F.lit(False))
    dealt = rows.join(heavy, "cell", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64(F.lit(7), F.col(member)), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = F.least("block", "other") * F.col("blocks") + F.greatest("block", "other")
    return (
        dealt.withColumn("across", F.col("block") != F.col("other"))
        .withColumn("cell", F.when(F.col("blocks") > 1, F.xxhash64("cell", pair)).otherwise(F.col("cell")))
        .drop("blocks", "other")
    )


def whole_cells(batches: Iterator[pa.RecordBatch], key: str = "cell") -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no key is cut in two."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        if not len(table):
            continue
        keys = table[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest is not None and len(rest):
        yield rest
