"""The whole analysis end to end, and the cross-report consistency checks."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse import config as C
from playerpulse.config import Q1_2026, ReportWindow
from playerpulse.functions.rules import in_window, money
from playerpulse.operators import campaigns, experiments, kpis, quality, retention
from playerpulse.session import run_dir
from playerpulse.sources.store import write_table
from playerpulse.sources.tables import Tables

CHECKS = (
    "dq_duplicate_transaction_ids",
    "dq_missing_transaction_player",
    "dq_negative_transactions",
    "dq_out_of_window_transactions",
    "dq_orphan_sessions",
    "dq_orphan_bonuses",
)
REPORTS = (
    "player_kpis",
    "retention_by_segment",
    "cohort_retention",
    "top_churn_risk",
    "top_churn_risk_corrected",
    "campaign_abuse",
    "ab_summary",
    "ab_lift",
    "monthly_kpis",
)


def check_frames(t: Tables, w: ReportWindow = Q1_2026) -> dict[str, DataFrame]:
    """The six source checks, by output name."""
    return {
        "dq_duplicate_transaction_ids": quality.duplicate_keys(t.payments, "transaction_id"),
        "dq_missing_transaction_player": quality.missing_values(t.payments, "player_id"),
        "dq_negative_transactions": quality.negative_values(t.payments, "amount"),
        "dq_out_of_window_transactions": quality.out_of_window(t.payments, w, "transaction_date"),
        "dq_orphan_sessions": quality.dq_orphan_sessions(t.sessions, t.players),
        "dq_orphan_bonuses": quality.dq_orphan_bonuses(t.bonuses, t.campaigns),
    }


def report_frames(t: Tables, w: ReportWindow = Q1_2026) -> dict[str, DataFrame]:
    """Every report, by output name, over the same inputs."""
    return {
        "player_kpis": kpis.player_kpis(t.players, t.sessions, t.payments, t.bonuses, w),
        "retention_by_segment": retention.retention_by_segment(t.players, t.sessions, w),
        "cohort_retention": retention.cohort_retention(t.players, t.sessions, w),
        "top_churn_risk": retention.top_churn_risk(t.players, t.sessions, t.bonuses, w),
        "top_churn_risk_corrected": retention.top_churn_risk_corrected(t.players, t.sessions, t.bonuses, w),
        "campaign_abuse": campaigns.campaign_abuse(t.bonuses, t.campaigns, t.sessions, t.payments, w),
        "ab_summary": experiments.ab_summary(t.assignments),
        "ab_lift": experiments.ab_lift(t.assignments),
        "monthly_kpis": kpis.monthly_kpis(t.sessions, t.payments, t.bonuses, w),
    }


def run_analysis(t: Tables, folder: str, w: ReportWindow = Q1_2026) -> DataFrame:
    """Run the checks, then every report, writing each result to its own table
    below ``folder`` (a rerun replaces the earlier outputs).  Checks only report:
    the reports read the same unfiltered inputs.  Results within a group do not
    depend on each other and are written together.  Returns rows per output."""
    outputs = {**check_frames(t, w), **report_frames(t, w)}
    for group in (CHECKS, REPORTS):
        with ThreadPoolExecutor(max_workers=4) as pool:
            list(pool.map(lambda name: write_table(outputs[name], f"{folder}/{name}"), group))
    spark = t.players.sparkSession
    counts = [
        spark.read.parquet(f"{folder}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output_name"), "rows")
        for name in CHECKS + REPORTS
    ]
    return reduce(DataFrame.unionByName, counts)


def _holds(df: DataFrame, name: str) -> DataFrame:
    """One row: ``name`` and whether every row of boolean ``ok`` is true."""
    return df.agg(F.coalesce(F.bool_and("ok"), F.lit(True)).alias("passed")).select(
        F.lit(name).alias("invariant"), "passed"
    )


def _side_by_side(*frames: DataFrame) -> DataFrame:
    """One row holding the columns of several one-row frames.

    Each frame is turned into (name, value) rows, the rows are unioned and
    pivoted back, so no join between the frames is needed.
    """
    longs, names = [], []
    for df in frames:
        for c in df.columns:
            names.append(c)
            longs.append(df.select(F.lit(c).alias("k"), F.col(c).cast("decimal(38,2)").alias("v")))
    long = reduce(DataFrame.unionByName, longs)
    return long.agg(*[F.max(F.when(F.col("k") == n, F.col("v"))).alias(n) for n in names])


def consistency_checks(t: Tables, w: ReportWindow = Q1_2026) -> DataFrame:
    """One row per invariant that the reports must satisfy together.

    Three of them need the player KPI table, which is computed once and stored.
    """
    path = run_dir(t.players.sparkSession, "kpi-checks")
    kpis.player_kpis(t.players, t.sessions, t.payments, t.bonuses, w).write.parquet(path)
    k = t.players.sparkSession.read.parquet(path)
    rbs = retention.retention_by_segment(t.players, t.sessions, w)
    no_act = f"no_{w.period_label.lower()}_activity_players"
    status_sum = rbs.select(
        (
            F.col(no_act) + F.col("churn_risk_players") + F.col("at_risk_players") + F.col("active_players")
            == F.col("total_players")
        ).alias("ok")
    )
    st = F.col("retention_status")
    from_kpis = k.groupBy("initial_segment").agg(
        F.count(F.when(st == w.no_activity_label, 1)).alias("k_no"),
        F.count(F.when(st == C.CHURN_RISK, 1)).alias("k_churn"),
        F.count(F.when(st == C.AT_RISK, 1)).alias("k_at"),
        F.count(F.when(st == C.ACTIVE, 1)).alias("k_active"),
    )
    joined = rbs.join(from_kpis, rbs["initial_segment"].eqNullSafe(from_kpis["initial_segment"]), "full_outer")
    seg_match = joined.select(
        F.coalesce(
            (F.col(no_act) == F.col("k_no"))
            & (F.col("churn_risk_players") == F.col("k_churn"))
            & (F.col("at_risk_players") == F.col("k_at"))
            & (F.col("active_players") == F.col("k_active")),
            F.lit(False),
        ).alias("ok")
    )
    cohorts = retention.cohort_retention(t.players, t.sessions, w).agg(F.sum("cohort_size").alias("n"))
    players_n = t.players.agg(F.count(F.lit(1)).alias("m"))
    cover = _side_by_side(cohorts, players_n).select((F.coalesce(F.col("n"), F.lit(0)) == F.col("m")).alias("ok"))
    top = retention.top_churn_risk_corrected(t.players, t.sessions, t.bonuses, w).select(
        "player_id", F.col("estimated_ngr").alias("ngr")
    )
    top_k = (
        k.where(st == C.CHURN_RISK)
        .orderBy(F.col("ngr").desc(), F.col("player_id").asc())
        .limit(25)
        .select("player_id", "ngr")
    )
    diff = top.exceptAll(top_k).unionByName(top_k.exceptAll(top))
    top_ok = diff.agg((F.count(F.lit(1)) == 0).alias("ok"))
    lift = experiments.ab_lift(t.assignments)
    summ = experiments.ab_summary(t.assignments)
    arms = summ.agg(
        F.max(F.when(F.col("test_group") == C.CONTROL, F.col("assigned_players"))).alias("s_cn"),
        F.max(F.when(F.col("test_group") == C.CONTROL, F.col("deposit_conversions"))).alias("s_cc"),
        F.max(F.when(F.col("test_group") == C.VARIANT, F.col("assigned_players"))).alias("s_vn"),
        F.max(F.when(F.col("test_group") == C.VARIANT, F.col("deposit_conversions"))).alias("s_vc"),
    )
    lift_ok = _side_by_side(
        lift.select("control_users", "control_converted", "variant_users", "variant_converted"), arms
    ).select(
        (
            F.col("control_users").eqNullSafe(F.col("s_cn"))
            & F.col("control_converted").eqNullSafe(F.col("s_cc"))
            & F.col("variant_users").eqNullSafe(F.col("s_vn"))
            & F.col("variant_converted").eqNullSafe(F.col("s_vc"))
        ).alias("ok")
    )
    monthly = kpis.monthly_kpis(t.sessions, t.payments, t.bonuses, w).agg(money(F.sum("ggr")).alias("a"))
    kpi_ggr = k.agg(money(F.sum("ggr")).alias("b"))
    orphan_ggr = (
        quality.dq_orphan_sessions(t.sessions, t.players)
        .where(in_window("activity_date", w))
        .agg(money(F.sum(F.col("stake_amount") - F.col("win_amount"))).alias("c"))
    )
    zero = F.lit(0).cast("decimal(38,2)")
    ggr_ok = _side_by_side(monthly, kpi_ggr, orphan_ggr).select(
        (
            F.coalesce(F.col("a"), zero) == F.coalesce(F.col("b"), zero) + F.coalesce(F.col("c"), zero)
        ).alias("ok")
    )
    return reduce(
        DataFrame.unionByName,
        [
            _holds(status_sum, "status_counts_sum"),
            _holds(seg_match, "segments_match_kpis"),
            _holds(cover, "cohorts_cover_players"),
            _holds(top_ok, "corrected_top_matches_kpis"),
            _holds(lift_ok, "lift_matches_summary"),
            _holds(ggr_ok, "monthly_ggr_reconciles"),
        ],
    )
