"""Arriving sessions and payments as Structured Streaming sources, and the
small pieces every stream job shares.

A feed is a folder of Parquet files that grows as data arrives; the file source
reads new files in modification-time order, so rows are seen in arrival order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from playerpulse.schemas import SCHEMAS
from playerpulse.sources.store import read_if_written, replace_partitions
from playerpulse.sources.tables import conform

def read_feed(spark: SparkSession, folder: str, table: str, files_per_trigger: int = 1) -> DataFrame:
    """A stream of the rows of ``table`` landing below ``folder``.

    The folder may be split into ``name=value`` sub-folders (for example one
    per ingest date); those columns are read and then dropped.
    ``files_per_trigger`` bounds a micro-batch; on a cluster it is sized so a
    batch is a few executor-waves of files.
    """
    schema = T.StructType(SCHEMAS[table].fields + [T.StructField("ingest_date", T.StringType())])
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)
    return conform(stream, table)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a stream over everything that has arrived, then stop.

    Progress is kept in ``checkpoint``, so running again later continues from
    where this run stopped.  A scheduled job calls this every few minutes; a
    long-lived service would use a processing-time trigger instead.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def cached(handler: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``handler`` for ``foreachBatch`` with a micro-batch that is computed once,
    however often it is read."""

    def run(batch: DataFrame, number: int) -> None:
        batch.persist()
        try:
            handler(batch, number)
        finally:
            batch.unpersist()

    return run


class ChangeLog:
    """A table of the latest row for each key, kept by adding changed rows.

    The rows of a micro-batch are a partition of their own, so that a batch
    repeated after a stop replaces itself, and adding rows costs no more the
    longer the stream runs.
    """

    BATCH = "batch"

    def __init__(self, path: str, keys: list[str]):
        self.path, self.keys = path, keys

    def add(self, rows: DataFrame, number: int) -> None:
        replace_partitions(rows.withColumn(self.BATCH, F.lit(number)), self.path, self.BATCH)

    def added(self, spark: SparkSession, number: int) -> DataFrame | None:
        """The stored rows of a micro-batch, or None if it had none."""
        return read_if_written(spark, f"{self.path}/{self.BATCH}={number}")

    def latest(self, spark: SparkSession, *columns: str) -> DataFrame:
        """The latest row for each key, or only ``columns`` of it."""
        log = spark.read.parquet(self.path)
        columns = columns or [c for c in log.columns if c != self.BATCH]
        newest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*columns), self.BATCH).alias("row"))
        return newest.select("row.*")
