"""Arrivals are counted once, however often jobs stop and start."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from playerpulse.operators.payments import dedupe_transactions
from playerpulse.plans import incremental
from playerpulse.session import run_dir
from playerpulse.sources.tables import read_tables
from playerpulse.streaming import jobs as streams

PERIODS = ("2026-01-25", "2026-03-01", "2100-01-01")


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return read_tables(spark, f"{data_dir}/sf0.001")


def deliveries(tables, root):
    """Delivers sessions and payments in three parts, by time of arrival."""
    facts = {"play_sessions": tables.sessions, "payment_txns": tables.payments}
    for start, end in zip(("1970-01-01", *PERIODS), PERIODS):
        for name, df in facts.items():
            part = df.where((F.col("ingested_at") >= start) & (F.col("ingested_at") < end))
            part.coalesce(1).write.mode("append").parquet(f"{root}/{name}")
        yield {name: f"{root}/{name}" for name in facts}


def test_days_are_loaded_once_after_a_stop(spark, tables, monkeypatch):
    landing, folder = run_dir(spark, "landing"), run_dir(spark, "loaded")
    assert incremental.append_arrivals(spark, landing, folder) == 0
    days = tables.payments.withColumn("ingest_date", F.to_date("ingested_at")).where("ingested_at < '2025-10-20'")
    days.write.partitionBy("ingest_date").parquet(landing)
    assert incremental.append_arrivals(spark, landing, folder, max_days=3) == 3
    write = incremental.replace_partitions

    def stop_before_the_log(df, path, by):
        if path.endswith("_log"):
            raise KeyboardInterrupt
        write(df, path, by)

    monkeypatch.setattr(incremental, "replace_partitions", stop_before_the_log)
    with pytest.raises(KeyboardInterrupt):
        incremental.append_arrivals(spark, landing, folder)
    monkeypatch.setattr(incremental, "replace_partitions", write)
    assert incremental.append_arrivals(spark, landing, folder) == days.select("ingest_date").distinct().count() - 3
    assert incremental.append_arrivals(spark, landing, folder) == 0
    stored = spark.read.parquet(f"{folder}/payment_txns")
    assert rows(stored.select(days.columns)) == rows(days)
    expected = days.groupBy("ingest_date").agg(F.count("*").alias("rows_loaded"))
    assert rows(incremental.load_log(spark, folder)) == rows(expected)


def test_each_payment_record_is_passed_on_once(spark, tables):
    folder, state, root = run_dir(spark, "tables"), run_dir(spark, "state"), run_dir(spark, "feed")
    payments = tables.payments.limit(200).cache()
    late = payments.withColumn("ingested_at", F.col("ingested_at") + dt.timedelta(days=3))
    for part in (payments, late, payments.limit(50)):
        part.coalesce(1).write.mode("append").parquet(root)
        found = streams.stream_transactions_dedup(spark, root, folder, state)
        assert rows(found) == rows(dedupe_transactions(payments))
