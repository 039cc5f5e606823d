"""Further reports over the rows of ``test_reports_by_hand``, whole runs over them,
and tail probabilities against known values."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from playerpulse.functions.tails import chi_square_p, normal_two_sided_p
from playerpulse.operators import experiments, forecasts, retention
from playerpulse.plans import analysis
from playerpulse.plans.jobs import player_value_forecast_job
from playerpulse.session import run_dir
from playerpulse.sources.tables import Tables
from tests.test_reports_by_hand import shown
from tests.test_reports_by_hand import t as t


def test_all_lapsing_players(t):
    # Player 2 was idle for 29 days, one too few.
    assert shown(retention.churn_risk_players_all(t["players"], t["play_sessions"], t["bonuses"])) == ["1,,VIP,2026-03-02,30,2,100,15,85"]


def test_balance_of_arms(t):
    found = {r["trait"]: r for r in experiments.ab_balance_check(t["ab_test_assignments"], t["players"]).collect()}
    # Control has two VIPs and a casual player, Variant two casual players.
    assert found["initial_segment"]["chi_square"] == pytest.approx(16 / 12 + 16 / 18)
    assert (found["initial_segment"]["degrees"], found["initial_segment"]["p_value"]) == (1, 0.136037)
    assert (found["arm_size"]["chi_square"], found["arm_size"]["p_value"]) == (pytest.approx(0.2), 0.654721)
    assert tuple(found["country"])[1:] == (0, 0, None)
    empty = experiments.ab_balance_check(t["ab_test_assignments"].where("test_group = 'Control'"), t["players"])
    assert [tuple(r)[1:] for r in empty.collect()] == [(None, None, None)] * 5


def test_tail_probabilities(spark):
    z = [0.0, 0.3, -1.0, 2.5, 2.9, 4.0, 8.0, 30.0]
    found = spark.createDataFrame([(x,) for x in z], "z double").select(normal_two_sided_p(F.col("z"))).collect()
    assert [r[0] for r in found] == pytest.approx([math.erfc(abs(x) / math.sqrt(2)) for x in z], rel=1e-12)
    # Published points of the distribution, where the tail is 5 percent.
    points = [(3.841458820694124, 1), (5.991464547107979, 2), (7.814727903251179, 3), (18.307038053275146, 10), (43.77297182574219, 30), (67.50480654954, 50)]
    found = spark.createDataFrame([*points, (0.0, 0), (0.0, 4)], "x double, k int").select(chi_square_p(F.col("x"), F.col("k"))).collect()
    assert [r[0] for r in found] == [*(pytest.approx(0.05, rel=1e-9) for _ in points), None, 1.0]


def test_whole_run_and_its_checks(spark, t):
    names = ("players", "play_sessions", "payment_txns", "campaigns", "bonuses", "ab_test_assignments")
    tables = Tables(*(t[name] for name in names))
    for _ in range(2):
        counts = analysis.run_analysis(tables, run_dir(spark, "analysis"))
    assert {r["output_name"]: r["rows"] for r in counts.collect()} == dict(
        zip(analysis.CHECKS + analysis.REPORTS, [1, 1, 1, 1, 2, 1, 6, 3, 3, 1, 1, 2, 2, 1, 2])
    )
    assert all(r["passed"] for r in analysis.consistency_checks(tables).collect())


def test_value_forecast_beats_the_last_quarter(spark, sf001):
    forecast = player_value_forecast_job(spark, sf001)
    value = forecasts.quarterly_value(*(spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("past_sessions", "past_bonuses")), dt.date(2025, 10, 1))
    limited = lambda c: F.greatest(F.least(F.coalesce(c, F.lit(0.0)), F.lit(1000.0)), F.lit(-1000.0))
    quarters = value.groupBy("player_id").pivot("back", [1, 2]).agg(F.first("ngr"))
    rows = forecast.join(quarters, "player_id", "left").select(*(limited(F.col(c)) for c in ("expected_ngr", "1", "2"))).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/players.parquet").count()
    error = lambda k: sum((r[k] - r[1]) ** 2 for r in rows)
    assert error(0) <= 0.9 * error(2)
    best = sorted(rows, key=lambda r: -r[0])[: len(rows) // 10]
    assert sum(r[1] for r in best) >= 0.4 * sum(r[1] for r in rows)
