"""Stored tables replace themselves; delivered files load as they are."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playerpulse.config import Q1_2026
from playerpulse.plans import fact_store
from playerpulse.schemas import SCHEMAS
from playerpulse.session import run_dir
from playerpulse.sources import store
from playerpulse.sources.csv_load import TIMESTAMP_FORMAT, MalformedSourceError, load_source_files, read_source_csv
from playerpulse.sources.tables import read_tables, scan_table


def rows(df):
    return sorted(map(repr, df.collect()))


def test_tables_and_partitions_replace_themselves(spark):
    path = run_dir(spark, "table")
    assert store.read_if_written(spark, path) is None
    first = spark.createDataFrame([(1, "a"), (2, None), (3, "a")], "k int, part string")
    store.write_table(first, path, "part")
    store.replace_partitions(spark.createDataFrame([(9, "a"), (8, "b")], first.schema), path, "part")
    assert rows(spark.read.parquet(path)) == rows(spark.createDataFrame([(9, "a"), (8, "b"), (2, None)], first.schema))
    store.write_table(first, path, "part")
    assert rows(spark.read.parquet(path)) == rows(first)


def test_facts_by_month_hold_every_row(spark, odd):
    t, folder = read_tables(spark, odd), run_dir(spark, "facts")
    facts = {"play_sessions": t.sessions, "payment_txns": t.payments, "bonuses": t.bonuses}
    for _ in range(2):
        fact_store.write_fact_tables(folder, facts)
    counts = fact_store.partition_counts(spark, folder, list(facts)).collect()
    for name, df in facts.items():
        assert sum(r["rows"] for r in counts if r["table_name"] == name) == df.count()
    window = fact_store.read_window(spark, folder, "payment_txns", Q1_2026)
    assert rows(window) == rows(t.payments.where("transaction_date >= '2026-01-01' and transaction_date < '2026-04-01'"))
    assert any(r["month"] is None for r in counts)
    assert "PartitionFilters: [business_month" in window._jdf.queryExecution().toString()


def deliver(df, path):
    times = [F.date_format(f.name, TIMESTAMP_FORMAT).alias(f.name) if isinstance(f.dataType, T.TimestampType) else f.name for f in df.schema]
    options = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    df.select(*times).write.options(header="true", quote='"', escape='"', **options).csv(path)


def test_delivered_files_load_as_they_are(spark, odd):
    # A payment made up for the test, with a note that needs quoting.
    note = ' two "quoted" words, a comma\nand a line break '
    strange = [(1, None, dt.date(2026, 1, 2), "deposit ", Decimal("-0.10"), None, note, dt.datetime(2026, 1, 2, 3, 4, 5, 6))]
    sources = {name: scan_table(spark, odd, name) for name in SCHEMAS}
    sources["payment_txns"] = sources["payment_txns"].unionAll(spark.createDataFrame(strange, SCHEMAS["payment_txns"]))
    root, folder = run_dir(spark, "delivered"), run_dir(spark, "loaded")
    for name, df in sources.items():
        deliver(df, f"{root}/{name}")
    for _ in range(2):
        loaded = load_source_files(spark, {name: f"{root}/{name}" for name in sources}, folder)
    assert {r["table_name"]: r["rows_loaded"] for r in loaded.collect()} == {name: df.count() for name, df in sources.items()}
    for name, df in sources.items():
        found = scan_table(spark, folder, name)
        assert found.dtypes == df.dtypes and rows(found) == rows(df)


def test_large_files_are_read_in_parts(spark):
    path, most = run_dir(spark, "delivered"), "spark.sql.files.maxPartitionBytes"
    bonuses = spark.range(5000).selectExpr("id bonus_id", "id player_id", "1L campaign_id", "date'2026-01-02' bonus_date", "1.25 bonus_amount", "'a, \"b\"' bonus_status")
    deliver(bonuses.coalesce(1), path)
    before = spark.conf.get(most)
    spark.conf.set(most, "20k")
    try:
        found = read_source_csv(spark, path, "bonuses")
        assert found.rdd.getNumPartitions() > 5
        assert rows(found.select(bonuses.columns)) == rows(bonuses)
    finally:
        spark.conf.set(most, before)


CAMPAIGN = "campaign_id string, campaign_name string, campaign_type string, start_date string, end_date string"


@pytest.mark.parametrize(
    "schema, row",
    [
        ("campaign_id string, campaign_type string, campaign_name string, start_date string, end_date string", ("1", "Welcome", "Alpha", None, None)),
        (CAMPAIGN, ("1.0", "Alpha", "Welcome", None, None)),
        (CAMPAIGN, ("1", "Alpha", "Welcome", "2026-02-30", None)),
    ],
    ids=["columns in another order", "id with decimals", "no such day"],
)
def test_malformed_files_leave_the_tables_alone(spark, odd, schema, row):
    root, folder = run_dir(spark, "delivered"), run_dir(spark, "loaded")
    deliver(scan_table(spark, odd, "campaigns"), f"{root}/good")
    load_source_files(spark, {"campaigns": f"{root}/good"}, folder)
    deliver(spark.createDataFrame([row], schema), f"{root}/bad")
    with pytest.raises(Exception) as error:
        load_source_files(spark, {"campaigns": f"{root}/bad"}, folder)
    assert schema != CAMPAIGN or error.type is MalformedSourceError
    assert rows(scan_table(spark, folder, "campaigns")) == rows(scan_table(spark, odd, "campaigns"))
