"""Fact tables stored by calendar month of their business date.

A report for a window then reads only the partitions of the window's months.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.config import ReportWindow
from playerpulse.functions.rules import month_of
from playerpulse.schemas import BUSINESS_DATES
from playerpulse.sources.store import write_table
from playerpulse.sources.tables import conform

MONTH = "business_month"


def write_fact_tables(folder: str, facts: dict[str, DataFrame]) -> None:
    """Write each fact table, its rows unchanged, partitioned by business month.
    Rows without a date go to one partition of their own."""
    for table, df in facts.items():
        write_table(df.withColumn(MONTH, month_of(BUSINESS_DATES[table])), f"{folder}/{table}", MONTH)


def read_window(spark: SparkSession, folder: str, table: str, w: ReportWindow) -> DataFrame:
    """The stored rows of the window's months."""
    return conform(spark.read.parquet(f"{folder}/{table}").where(F.col(MONTH).isin(w.months())), table)


def partition_counts(spark: SparkSession, folder: str, tables: list[str]) -> DataFrame:
    """Rows per table and month partition."""
    parts = [
        spark.read.parquet(f"{folder}/{t}")
        .groupBy(F.col(MONTH).cast("date").alias("month"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(t).alias("table_name"), "month", "rows")
        for t in tables
    ]
    return reduce(DataFrame.unionByName, parts).orderBy("table_name", F.col("month").asc_nulls_last())
