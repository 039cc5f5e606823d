"""Held-out checks of the learned models on the sf0.1 tables: every held-out
player with a label is scored once, scores are probabilities, and the ranking
beats chance by the required margin."""

from __future__ import annotations

import datetime as dt

import pytest

from playerpulse.operators import models
from playerpulse.plans import jobs
from playerpulse.session import run_dir
from playerpulse.sources.tables import read_tables
from tests.compare import duck


def _auc(pairs):
    """Area under the ROC curve by counting ordered positive/negative pairs."""
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize(
    "job, label, bound",
    [
        (jobs.deposit_conversion_model_job, "deposit_converted", 0.6),
        (jobs.retention_14d_model_job, "retained_14d", 0.57),
    ],
)
def test_holdout_scores(spark, data_dir, job, label, bound):
    folder = f"{data_dir}/sf0.1"
    rows = job(spark, folder).collect()
    scores = {r["player_id"]: r["score"] for r in rows}
    assert len(scores) == len(rows)
    _, truth = duck(
        folder,
        f"SELECT player_id, max({label}) FROM ab_test_assignments "
        f"WHERE {label} IS NOT NULL AND player_id % 5 = 0 GROUP BY player_id",
    )
    labels = dict(truth)
    assert set(scores) == set(labels)
    assert all(0.0 <= s <= 1.0 for s in scores.values())
    if len(labels) >= 300:
        assert _auc([(scores[p], labels[p]) for p in labels]) >= bound


def test_uplift_is_difference_of_arm_probabilities(spark, sf001):
    rows = jobs.ab_uplift_model_job(spark, sf001).collect()
    _, assigned = duck(sf001, "SELECT count(DISTINCT player_id) FROM ab_test_assignments")
    assert len(rows) == assigned[0][0] == len({r["player_id"] for r in rows})
    for r in rows:
        assert 0.0 <= r["p_convert_control"] <= 1.0
        assert 0.0 <= r["p_convert_variant"] <= 1.0
        assert abs(r["uplift"] - (r["p_convert_variant"] - r["p_convert_control"])) < 1e-9


def test_uplift_finds_whom_the_variant_helps(spark, tmp_path):
    """Made-up assignments: the variant lifts conversion from 2 to 8 in 10 for VIP
    players and changes nothing for the others."""
    players = spark.sql(
        """select id as player_id, date'2025-01-01' as registration_date, 'DE' as country, 'ads' as acquisition_channel,
                  if(id % 2 = 0, 'VIP', 'Casual') as initial_segment, '25-34' as age_band, 'active' as account_status from range(2000)"""
    )
    assigned = spark.sql(
        """select id as player_id, if(id % 4 < 2, 'Control', 'Variant') as test_group, date'2026-02-01' as test_start_date,
                  int(pmod(xxhash64(id), 10) < if(id % 4 = 2, 8, 2)) as deposit_converted from range(2000)"""
    )
    sessions = spark.sql(
        """select id as session_id, id as player_id, date'2026-01-05' as activity_date, 10 as session_minutes,
                  cast(1 as decimal(12,2)) as stake_amount, cast(0 as decimal(12,2)) as win_amount from range(2000)"""
    )
    features = models.pre_start_features(assigned, players, sessions)
    scores = models.uplift_scores(features, assigned, f"{tmp_path}/models").where("held_out").collect()
    mean = {vip: [r["uplift"] for r in scores if (r["player_id"] % 2 == 0) == vip] for vip in (True, False)}
    assert len(scores) == 400
    assert 0.3 < sum(mean[True]) / len(mean[True]) < 0.7
    assert -0.15 < sum(mean[False]) / len(mean[False]) < 0.15


def test_churn_forecast_ranks_players_and_reads_no_later_rows(spark, sf001):
    t = read_tables(spark, sf001)
    scores = {r["player_id"]: r["score"] for r in jobs.churn_risk_forecast_job(spark, sf001).collect()}
    played = "SELECT DISTINCT player_id FROM play_sessions WHERE player_id IN (SELECT player_id FROM players) AND activity_date"
    _, before = duck(sf001, f"{played} >= DATE '2026-01-01' AND activity_date < DATE '2026-03-03'")
    _, after = duck(sf001, f"{played} >= DATE '2026-03-03' AND activity_date < DATE '2026-04-01'")
    assert set(scores) == {p for p, in before}
    stayed = {p for p, in after}
    assert _auc([(s, int(p not in stayed)) for p, s in scores.items()]) >= 0.6
    cut = t.sessions.where("activity_date < '2026-03-03'"), t.payments.where("transaction_date < '2026-03-03'")
    again = models.churn_risk_forecast(t.players, *cut, t.bonuses.where("bonus_date < '2026-03-03'"), run_dir(spark, "forecast"))
    assert {r["player_id"]: r["score"] for r in again.collect()} == pytest.approx(scores)


def test_snapshots_spread_more_facts_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(models, "FACTS_PER_TASK", 100)
    player = "id player_id, date'2025-01-01' registration_date, 'x' country, 'x' acquisition_channel, 'x' initial_segment, 'x' age_band, 'x' account_status"
    players, none = spark.range(200).selectExpr(*player.split(", ")), spark.range(0)
    sessions = spark.range(2000).selectExpr("id % 200 player_id", "date'2026-01-31' - cast(id div 200 as int) activity_date", "1.5 stake_amount", "0.5 win_amount")
    payments = none.selectExpr("id player_id", "'Deposit' transaction_type", "1.5 amount", "date'2026-01-01' transaction_date")
    bonuses = none.selectExpr("id player_id", "'Redeemed' bonus_status", "date'2026-01-01' bonus_date")
    found = models.activity_snapshots(players, sessions, payments, bonuses, [dt.date(2026, 2, 1)], back=30, ahead=5)
    assert {(r["sessions"], r["active_days_7"], r["label"]) for r in found.collect()} == {(10.0, 7.0, 1.0)}
    assert found.count() == 200 and found.rdd.getNumPartitions() >= 20
