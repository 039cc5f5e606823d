"""Reports without an exact SQL statement, checked against brute-force
computations of the same quantities."""

from __future__ import annotations

import math

from playerpulse.plans import jobs
from tests.compare import duck

WINDOW = "activity_date >= DATE '2026-01-01' AND activity_date < DATE '2026-04-01'"


def test_monthly_active_players_close_to_exact(spark, sf001):
    got = {r["month"]: r for r in jobs.monthly_active_players_approx_job(spark, sf001).collect()}
    _, exact = duck(
        sf001,
        f"SELECT date_trunc('month', activity_date)::DATE, count(DISTINCT player_id), count(*) "
        f"FROM play_sessions WHERE {WINDOW} GROUP BY 1",
    )
    assert len(got) == len(exact)
    for month, players, rows in exact:
        r = got[month]
        assert r["sessions"] == rows
        assert abs(r["active_players_approx"] - players) <= 0.05 * players


def test_stake_quantiles_within_rank_error(spark, sf001):
    got = {r["game_type"]: r for r in jobs.stake_quantiles_by_game_type_job(spark, sf001).collect()}
    _, exact = duck(
        sf001,
        f"SELECT game_type, list(stake_amount::DOUBLE ORDER BY stake_amount) FROM play_sessions "
        f"WHERE {WINDOW} AND stake_amount IS NOT NULL GROUP BY game_type",
    )
    assert len(got) == len(exact)
    for game_type, values in exact:
        r = got[game_type]
        n = len(values)
        assert r["n"] == n
        slack = max(1, math.ceil(n / 100_000))
        for q, col in ((0.5, "p50_stake"), (0.9, "p90_stake"), (0.99, "p99_stake")):
            rank = max(0, math.ceil(q * n) - 1)
            lo = values[max(0, rank - slack)]
            hi = values[min(n - 1, rank + slack)]
            assert lo <= r[col] <= hi


def test_lift_significance_matches_hand_computation(spark, sf001):
    (r,) = jobs.ab_lift_significance_job(spark, sf001).collect()
    _, rows = duck(
        sf001,
        "SELECT test_group, count(*), sum(coalesce(deposit_converted, 0)) FROM ab_test_assignments "
        "WHERE test_group IN ('Control', 'Variant') GROUP BY test_group",
    )
    counts = {v: (n, float(x)) for v, n, x in rows}
    nc, xc = counts["Control"]
    nv, xv = counts["Variant"]
    pc, pv = xc / nc, xv / nv
    pooled = (xc + xv) / (nc + nv)
    z = (pv - pc) / math.sqrt(pooled * (1 - pooled) * (1 / nc + 1 / nv))
    p = math.erfc(abs(z) / math.sqrt(2))
    # 1.959964 is the two-sided 95% normal quantile the reports use.
    half = 1.959964 * math.sqrt(pc * (1 - pc) / nc + pv * (1 - pv) / nv)
    assert (r["control_n"], r["variant_n"]) == (nc, nv)
    assert math.isclose(r["z"], z, rel_tol=1e-9)
    assert math.isclose(r["p_value"], p, rel_tol=1e-6, abs_tol=1e-12)
    assert math.isclose(r["ci_low"], pv - pc - half, rel_tol=1e-9)
    assert math.isclose(r["ci_high"], pv - pc + half, rel_tol=1e-9)
