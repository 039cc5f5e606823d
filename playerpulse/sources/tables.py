"""Reading the six source tables.

Tables live in one folder, one Parquet dataset per table, named after the
table (``players.parquet``, ``play_sessions.parquet`` ...).  Columns are
selected in their declared order and cast to their declared types, so a
report sees the same schema whatever wrote the files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.schemas import SCHEMAS


def conform(df: DataFrame, table: str) -> DataFrame:
    """Project ``df`` onto the declared columns and types of ``table``."""
    schema = SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def scan_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one source table from ``folder``."""
    return conform(spark.read.parquet(table_path(folder, table)), table)


@dataclass(frozen=True)
class Tables:
    """The six source tables as lazy DataFrames."""

    players: DataFrame
    sessions: DataFrame
    payments: DataFrame
    campaigns: DataFrame
    bonuses: DataFrame
    assignments: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "players": self.players,
            "play_sessions": self.sessions,
            "payment_txns": self.payments,
            "campaigns": self.campaigns,
            "bonuses": self.bonuses,
            "ab_test_assignments": self.assignments,
        }


def read_tables(spark: SparkSession, folder: str) -> Tables:
    """Read all six source tables from ``folder``."""
    return Tables(
        players=scan_table(spark, folder, "players"),
        sessions=scan_table(spark, folder, "play_sessions"),
        payments=scan_table(spark, folder, "payment_txns"),
        campaigns=scan_table(spark, folder, "campaigns"),
        bonuses=scan_table(spark, folder, "bonuses"),
        assignments=scan_table(spark, folder, "ab_test_assignments"),
    )
