"""Reports over a few made-up rows whose results were worked out by hand.

The players are idle for exactly 30, 29, 14 and 13 days, and sit on or next to
the limits of the bonus-abuse rule.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from playerpulse.operators import experiments, quality, retention
from playerpulse.schemas import SCHEMAS

ROWS = {
    "players": """player_id,registration_date,initial_segment
1,2025-12-15,VIP
2,2025-12-20,VIP
3,2026-01-05,Casual
4,2026-01-31,Casual
5,2025-12-01,Casual
6,2026-04-05,""",
    "play_sessions": """session_id,player_id,activity_date,stake_amount,win_amount
1,1,2026-01-01,100,40
2,1,2026-03-02,50,10
3,2,2026-03-03,30,10
4,3,2026-03-18,10,30
5,4,2026-03-19,50,0
6,4,2026-03-19,7,
7,5,2025-12-31,10,0
8,1,2026-04-01,10,0
9,99,2026-01-15,5,0
10,,2026-01-15,3,0""",
    "payment_txns": """transaction_id,player_id,transaction_date,transaction_type,amount
1,1,2026-01-02,deposit,100
1,1,2026-01-02,deposit,100
2,2,2026-03-01,deposit,80
3,3,2026-02-10,deposit,10
4,4,2026-03-05,deposit,10
5,1,2026-03-06,withdrawal,25
6,,2026-01-10,deposit,40
7,5,2026-01-11,deposit,-15
8,2,2026-04-01,deposit,500
9,2,,deposit,5
10,5,2026-01-12,deposit,0""",
    "campaigns": """campaign_id,campaign_name,campaign_type
1,Alpha,Welcome
2,Beta,Cashback
3,Gamma,Retention""",
    "bonuses": """bonus_id,player_id,campaign_id,bonus_date,bonus_amount,bonus_status
1,1,1,2026-01-03,10,Redeemed
2,1,2,2026-01-20,5,Redeemed
3,1,2,2026-03-01,99,Expired
4,2,1,2026-03-01,60,Redeemed
5,3,2,2026-02-10,49.99,Redeemed
6,4,77,2026-03-05,50,Redeemed
7,5,1,2026-01-12,50,Redeemed""",
    "ab_test_assignments": """player_id,test_group,deposit_converted,retained_14d,revenue_14d
1,Control,1,1,10
2,Control,0,0,0
3,Control,0,1,5
4,Variant,1,1,1.00
5,Variant,0,0,1.01""",
}
FILL = {"ingested_at": dt.datetime(2026, 4, 1), "test_start_date": dt.date(2026, 3, 1)}


@pytest.fixture(scope="module")
def t(spark):
    tables = {}
    for name, text in ROWS.items():
        header, *lines = text.split("\n")
        rows = [dict(zip(header.split(","), line.split(","))) for line in lines]
        texts = spark.createDataFrame(
            [tuple(r.get(f.name) or (str(FILL[f.name]) if f.name in FILL else None) for f in SCHEMAS[name]) for r in rows],
            ", ".join(f"{f.name} string" for f in SCHEMAS[name]),
        )
        tables[name] = texts.select(*[texts[f.name].cast(f.dataType) for f in SCHEMAS[name]])
    return tables


def shown(df, *columns) -> list[str]:
    """Rows as text, numbers without trailing zeros."""

    def text(value):
        if value is None:
            return ""
        if isinstance(value, (int, float, Decimal)):
            return f"{Decimal(str(value)).normalize() + 0:f}"
        return str(value)

    return [",".join(text(v) for v in row) for row in (df.select(*columns) if columns else df).collect()]


def test_retention_by_segment(t):
    found = shown(retention.retention_by_segment(t["players"], t["play_sessions"]))
    assert sorted(found) == [",1,1,0,0,0,0", "Casual,3,1,0,1,1,0", "VIP,2,0,1,1,0,50"]


def test_cohort_retention(t):
    assert shown(retention.cohort_retention(t["players"], t["play_sessions"])) == [
        "2025-12-01,3,1,0,2,33.33,0,66.67",
        "2026-01-01,2,0,0,2,0,0,100",
        "2026-04-01,1,0,0,0,0,0,0",
    ]


def test_top_churn_risk_counts_twice_and_the_corrected_one_once(t):
    columns = "player_id total_sessions ggr bonus_cost estimated_ngr".split()
    rows = t["players"], t["play_sessions"], t["bonuses"]
    assert shown(retention.top_churn_risk(*rows), *columns) == ["1,2,300,30,270"]
    assert shown(retention.top_churn_risk_corrected(*rows), *columns) == ["1,2,100,15,85"]


def test_experiment_reports(t):
    assert sorted(shown(experiments.ab_summary(t["ab_test_assignments"]))) == [
        "Control,3,1,33.33,2,66.67,5,15",
        "Variant,2,1,50,1,50,1.01,2.01",
    ]
    assert shown(experiments.ab_lift(t["ab_test_assignments"])) == ["3,1,33.33,2,1,50,16.67,50,5,1.01,-4"]


def test_quality_checks(t):
    payments, ids = t["payment_txns"], lambda df, key: sorted(r[key] for r in df.collect())
    assert shown(quality.duplicate_keys(payments)) == ["1,2"]
    assert ids(quality.missing_values(payments), "transaction_id") == [6]
    assert ids(quality.negative_values(payments), "transaction_id") == [7]
    assert ids(quality.out_of_window(payments), "transaction_id") == [8]
    assert ids(quality.dq_orphan_sessions(t["play_sessions"], t["players"]), "session_id") == [9, 10]
    assert ids(quality.dq_orphan_bonuses(t["bonuses"], t["campaigns"]), "bonus_id") == [6]


def test_cohort_ngr_curve(t):
    found = shown(retention.cohort_ngr_curve(t["players"], t["play_sessions"], t["bonuses"]))
    # December: players 1, 2 and 5.  January: players 3 and 4.  April is too late.
    assert found == [
        "2025-12-01,0,3,10,10,3.33",
        "2025-12-01,1,3,-5,5,1.67",
        "2025-12-01,2,3,0,5,1.67",
        "2025-12-01,3,3,0,5,1.67",
        "2026-01-01,0,2,0,0,0",
        "2026-01-01,1,2,-49.99,-49.99,-25",
        "2026-01-01,2,2,-20,-69.99,-35",
    ]


def test_retention_status_migration(t):
    assert shown(retention.retention_status_migration(t["players"], t["play_sessions"])) == [
        "2026-01-01,Active,Churn Risk,1,100",
        "2026-01-01,No Activity,Churn Risk,1,20",
        "2026-01-01,No Activity,No Activity,4,80",
        "2026-02-01,Churn Risk,Churn Risk,2,100",
        "2026-02-01,No Activity,No Activity,4,100",
        "2026-03-01,Churn Risk,Churn Risk,1,50",
        "2026-03-01,Churn Risk,No Activity,1,50",
        "2026-03-01,No Activity,Active,1,25",
        "2026-03-01,No Activity,At Risk,2,50",
        "2026-03-01,No Activity,No Activity,1,25",
    ]
