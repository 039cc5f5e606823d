"""Loading arrivals day by day.

Arrivals lie in one folder per table, with an ``ingest_date=`` folder for each
day.  The stored table has the same partitions, so a day loaded again replaces
itself.  A log names the days that are complete.  KPI tables are kept current
from the same folders by the jobs in ``playerpulse.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.sources.store import read_if_written, replace_partitions

DAY = "ingest_date"


def append_arrivals(spark: SparkSession, landing: str, folder: str, table: str = "payment_txns", max_days: int | None = None) -> int:
    """Load the days below ``landing`` that ``folder`` does not hold yet, and
    return their number.

    The log is written after the rows.  After a stop between the two, the next run
    loads the same days again in place of what is there.  ``max_days`` takes
    only the earliest ones, as when a run is stopped part way.
    """
    arrived = read_if_written(spark, landing)
    if arrived is None:
        return 0
    log = read_if_written(spark, f"{folder}/{table}_log")
    days = arrived.select(DAY).distinct()
    pending = days if log is None else days.join(log, DAY, "left_anti")
    # One value for each calendar day that is not loaded yet.
    chosen = sorted(r[0] for r in pending.collect())[:max_days]
    if chosen:
        replace_partitions(arrived.where(F.col(DAY).isin(chosen)), f"{folder}/{table}", DAY)
        stored = spark.read.parquet(f"{folder}/{table}").where(F.col(DAY).isin(chosen))
        replace_partitions(stored.groupBy(DAY).agg(F.count("*").alias("rows_loaded")), f"{folder}/{table}_log", DAY)
    return len(chosen)


def load_log(spark: SparkSession, folder: str, table: str = "payment_txns") -> DataFrame:
    """Rows loaded per day of arrival."""
    return spark.read.parquet(f"{folder}/{table}_log").select(F.col(DAY).cast("date").alias(DAY), "rows_loaded").orderBy(DAY)
