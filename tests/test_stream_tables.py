"""KPI streams over a few rows written for these tests: repeated, late and
incomplete ones count as in the batch reports, and stored results are used again."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from playerpulse.schemas import SCHEMAS
from playerpulse.session import run_dir
from playerpulse.streaming import jobs as streams
from playerpulse.streaming.feeds import ChangeLog

ARRIVAL = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def rows(df):
    return sorted(map(repr, df.collect()))


def session(session_id, player_id, day, stake="10.00", win="4.00"):
    amounts = [None if v is None else Decimal(v) for v in (stake, win)]
    return (session_id, player_id, day and dt.date.fromisoformat(day), "slots", 5, *amounts, ARRIVAL)


def payment(transaction_id, player_id, day, kind, amount):
    return (transaction_id, player_id, dt.date.fromisoformat(day), kind, amount and Decimal(amount), "card", None, ARRIVAL)


# Made up for the tests: copies, an id that two players share, missing players,
# dates and amounts, and rows outside the quarter.
SESSIONS = [
    [
        session(1, 1, "2026-01-05"),
        session(1, 1, "2026-01-05"),
        session(1, 2, "2026-01-05", None),
        session(2, 1, "2026-01-05"),
        session(3, None, "2026-01-06"),
        session(4, 2, None),
        session(5, 2, "2025-12-31"),
    ],
    [
        session(1, 1, "2026-01-05"),
        session(2, 1, "2026-02-28", "1.00", "900.00"),
        session(6, 9, "2026-02-01"),
        session(7, None, "2026-03-31", "1.00", None),
    ],
]
PAYMENTS = [
    [payment(1, 1, "2026-01-05", "deposit", "20.00"), payment(2, 3, "2026-01-07", "withdrawal", "5.00")],
    [payment(1, 1, "2026-01-05", "deposit", "20.00"), payment(3, 2, "2026-03-01", "deposit", None), payment(4, 4, "2026-03-01", "deposit", "100.00")],
]


@pytest.fixture(scope="module")
def made(spark):
    """Players and bonuses, and the two deliveries of sessions and payments."""

    def table(name, data):
        return spark.createDataFrame(data, SCHEMAS[name]).coalesce(1)

    registered = dt.date(2025, 11, 1)
    players = [(i, registered, "MT", "Organic", "VIP", "25-34", "Active") for i in (1, 2, 3, 4, 5)]
    bonuses = [(i, i, 1, dt.date(2026, 1, 10), Decimal("60.00"), "Redeemed") for i in (1, 2, 4)]
    facts = {"play_sessions": SESSIONS, "payment_txns": PAYMENTS}
    parts = [{name: table(name, data[i]) for name, data in facts.items()} for i in (0, 1)]
    return table("players", players), table("bonuses", bonuses), parts


def deliver(spark, parts):
    root = run_dir(spark, "feeds")
    for part in parts:
        for name, df in part.items():
            df.write.mode("append").parquet(f"{root}/{name}")
        yield {name: f"{root}/{name}" for name in part}


def counting_rows(spark, df):
    """``df`` and the number of its rows that have been computed so far."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for b in batches:
            read.add(b.num_rows)
            yield b

    return df.mapInArrow(counted, df.schema), read


def test_latest_rows_can_be_read_in_part(spark):
    log = ChangeLog(run_dir(spark, "log"), ["k"])
    for number in (0, 1):
        log.add(spark.range(3 - number).selectExpr("id k", f"id + {number} v", "'unused' other"), number)
    part = log.latest(spark, "k", "v")
    assert sorted(map(tuple, part.collect())) == [(0, 1), (1, 2), (2, 2)]
    assert "other" not in part._jdf.queryExecution().executedPlan().toString()
    assert log.added(spark, 2) is None and log.added(spark, 1).count() == 2
