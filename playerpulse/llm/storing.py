"""Intermediate tables that outlive the executors that computed them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playerpulse.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the cluster's shared folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs its running tasks only.  Each call writes to a new folder.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
