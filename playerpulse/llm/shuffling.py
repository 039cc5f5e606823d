"""A global shuffle in two passes over data larger than memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BYTES = 32 << 20


def write_shuffled(
    docs: DataFrame,
    path: str,
    shards: int = 16,
    seed: int = 1,
    bucket_bytes: int = BUCKET_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write ``docs`` in random order to ``path``, one folder for each shard.

    The first pass scatters rows over buckets by a seeded hash of their id and
    text, as many buckets as make one fit into memory.  The second shuffles each
    bucket by Fisher-Yates.  One after the other the buckets are one random
    order of all rows, which is cut into shards whose row counts differ by one
    at most.  Files carry all columns, ``shard`` and ``slot``, the row's place
    in its shard; columns of these names are replaced.

    The same seed and rows give the same order.  Rows equal in id and text go
    to one bucket; ids are expected to tell nearly all rows apart.
    """
    rows = docs.drop("shard", "slot")
    size = F.coalesce(F.octet_length(text_col), F.lit(0)) + 64
    n_rows, n_bytes = rows.agg(F.count("*"), F.coalesce(F.sum(size), F.lit(0))).first()
    buckets = max(1, -(-n_bytes // bucket_bytes))
    number = F.pmod(F.xxhash64(F.lit(seed), id_col, F.when(F.col(id_col).isNull(), F.col(text_col))), F.lit(buckets)).cast("int")
    # Names that no given column has.
    longest = "_" * max(map(len, rows.columns))
    bucket, before = f"{longest}bucket", f"{longest}before"
    counts = rows.groupBy(number.alias(bucket)).count()
    # One row for each bucket, so that a single task can add them up.
    counts = counts.select(bucket, (F.sum("count").over(Window.orderBy(bucket)) - F.col("count")).alias(before))
    # A few bytes for each bucket, a millionth of the rows, so they can be broadcast.
    # Every bucket is a partition of its own.
    placed = rows.withColumn(bucket, number).join(F.broadcast(counts), bucket).repartitionById(buckets, F.col(bucket))
    starts = np.array([k * n_rows // shards for k in range(shards)])

    def shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = [batch for batch in batches if len(batch)]
        if not filled:
            return
        table = pa.Table.from_batches(filled).sort_by([(id_col, "ascending"), (text_col, "ascending")])
        order = np.arange(len(table))
        np.random.default_rng([seed, table[bucket][0].as_py()]).shuffle(order)
        place = np.arange(len(table)) + table[before][0].as_py()
        shard = np.searchsorted(starts, place, "right") - 1
        table = table.take(pa.array(order)).drop_columns([bucket, before])
        table = table.append_column("shard", pa.array(shard, pa.int32())).append_column("slot", pa.array(place - starts[shard]))
        yield from table.to_batches(1 << 12)

    schema = rows.withColumn("shard", F.lit(0)).withColumn("slot", F.lit(0).cast("long")).schema
    placed.mapInArrow(shuffle, schema).write.partitionBy("shard").parquet(path)
