"""Report jobs over a folder of the six source tables.

Each job takes a session and the folder holding the tables, and returns the
report as a lazy DataFrame.  Jobs whose purpose is a stored table write it to
the shared folder (see ``playerpulse.session.shared_dir``) and return what was
stored.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from playerpulse.config import Q1_2026, Q4_2025
from playerpulse.operators import activity, approx, campaigns, experiments, kpis, payments, promotions, quality, retention, rollups
from playerpulse.session import run_dir, shared_dir
from playerpulse.sources.store import write_table
from playerpulse.sources.tables import read_tables
from playerpulse.sources.tables import table_path as source_path


def table_path(spark: SparkSession, job: str, table: str) -> str:
    """Where ``job`` stores ``table``; running the job again replaces it."""
    return f"{shared_dir(spark)}/playerpulse/tables/{job}/{table}"


def _stored(df: DataFrame, job: str, table: str) -> DataFrame:
    path = table_path(df.sparkSession, job, table)
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


# -- player tables -----------------------------------------------------------
def player_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the Q1 2026 player KPI table and return it."""
    t = read_tables(spark, folder)
    return _stored(kpis.player_kpis(t.players, t.sessions, t.payments, t.bonuses, Q1_2026), "player_kpis", "player_kpis")


def player_kpis_q4_2025_job(spark: SparkSession, folder: str) -> DataFrame:
    """The player KPI table for Q4 2025, measured at 2026-01-01."""
    t = read_tables(spark, folder)
    return kpis.player_kpis(t.players, t.sessions, t.payments, t.bonuses, Q4_2025)


def session_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.session_rollup(read_tables(spark, folder).sessions)


def cashflow_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.cashflow_rollup(read_tables(spark, folder).payments)


def bonus_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.bonus_rollup(read_tables(spark, folder).bonuses)


def last_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return rollups.last_activity(t.players, t.sessions)


def monthly_player_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.monthly_player_activity(read_tables(spark, folder).sessions)


def player_campaign_cost_job(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return rollups.player_campaign_cost(t.bonuses, t.campaigns)


# -- calendar KPIs -----------------------------------------------------------
def monthly_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return kpis.monthly_kpis(t.sessions, t.payments, t.bonuses)


def daily_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return kpis.daily_kpis(t.sessions, t.payments, t.bonuses)


def game_type_monthly_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.game_type_monthly_kpis(read_tables(spark, folder).sessions)


def country_monthly_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return kpis.country_monthly_kpis(t.players, t.sessions, t.payments, t.bonuses)


def top_players_by_ngr_per_segment_job(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return kpis.top_players_by_ngr_per_segment(t.players, t.sessions, t.bonuses)


def segment_value_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return kpis.segment_value_summary(kpis.player_kpis(t.players, t.sessions, t.payments, t.bonuses))


def rolling_active_players_job(spark: SparkSession, folder: str) -> DataFrame:
    return activity.rolling_active_players(read_tables(spark, folder).sessions)


def daily_kpi_anomalies_job(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return activity.daily_kpi_anomalies(t.sessions, t.payments)


# -- retention ---------------------------------------------------------------
def retention_by_segment_job(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return retention.retention_by_segment(t.players, t.sessions)


def retention_by_country_job(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return retention.retention_by_country(t.players, t.sessions)


def retention_by_channel_job(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return retention.retention_by_channel(t.players, t.sessions)


def retention_by_clean_segment_job(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return retention.retention_by_clean_segment(t.players, t.sessions)


def cohort_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return retention.cohort_retention(t.players, t.sessions)


def cohort_retention_by_tenure_job(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return retention.cohort_retention_by_tenure(t.players, t.sessions)


def cohort_ngr_curve_job(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return retention.cohort_ngr_curve(t.players, t.sessions, t.bonuses)


def retention_status_migration_job(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return retention.retention_status_migration(t.players, t.sessions)


def top_churn_risk_job(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return retention.top_churn_risk(t.players, t.sessions, t.bonuses)


def top_churn_risk_corrected_job(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return retention.top_churn_risk_corrected(t.players, t.sessions, t.bonuses)


def churn_risk_players_all_job(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return retention.churn_risk_players_all(t.players, t.sessions, t.bonuses)


def churn_survival_curve_job(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return activity.churn_survival_curve(t.players, t.sessions)


# -- campaigns ---------------------------------------------------------------
def campaign_abuse_job(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return campaigns.campaign_abuse(t.bonuses, t.campaigns, t.sessions, t.payments)


def campaign_player_abuse_job(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return campaigns.campaign_player_abuse(t.bonuses, t.campaigns, t.sessions, t.payments)


def bonus_cost_by_campaign_month_job(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return campaigns.bonus_cost_by_campaign_month(t.bonuses, t.campaigns)


def campaign_player_payback_job(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return campaigns.campaign_player_payback(t.bonuses, t.campaigns, t.sessions, t.payments)


def campaign_incrementality_job(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return campaigns.campaign_incrementality(t.players, t.bonuses, t.campaigns, t.sessions)


def winback_by_campaign_job(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return promotions.winback_by_campaign(t.bonuses, t.campaigns, t.sessions)


def bonus_response_by_segment_job(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return promotions.bonus_response_by_segment(t.players, t.bonuses, t.payments)


# -- payments ----------------------------------------------------------------
def payment_method_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    return payments.payment_method_mix(read_tables(spark, folder).payments)


def load_transactions_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid payments to a clean table and rejected rows, with their
    reason, to a quarantine table; return the quarantine table."""
    t = read_tables(spark, folder)
    valid, rejected = payments.split_payments(t.payments)
    _stored(valid, "load_transactions_quarantine", "payment_txns_clean")
    return _stored(rejected, "load_transactions_quarantine", "payment_txns_quarantine")


def dedupe_transactions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the de-duplicated payments table and return it."""
    t = read_tables(spark, folder)
    return _stored(payments.dedupe_transactions(t.payments), "dedupe_transactions", "payment_txns_dedup")


# -- experiments -------------------------------------------------------------
def ab_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.ab_summary(read_tables(spark, folder).assignments)


def arm_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.arm_stats(read_tables(spark, folder).assignments)


def ab_lift_job(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.ab_lift(read_tables(spark, folder).assignments)


def ab_lift_significance_job(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.ab_lift_significance(read_tables(spark, folder).assignments)


def ab_revenue_lift_interval_job(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.ab_revenue_lift_interval(read_tables(spark, folder).assignments)


def ab_balance_check_job(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return experiments.ab_balance_check(t.assignments, t.players)


# -- approximate dashboards --------------------------------------------------
def monthly_active_players_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx.monthly_active_players_approx(read_tables(spark, folder).sessions)


def stake_quantiles_by_game_type_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx.stake_quantiles_by_game_type(read_tables(spark, folder).sessions)


# -- data quality ------------------------------------------------------------
def dq_duplicate_transaction_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_keys(read_tables(spark, folder).payments, "transaction_id")


def dq_missing_transaction_player_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.missing_values(read_tables(spark, folder).payments, "player_id")


def dq_negative_transactions_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.negative_values(read_tables(spark, folder).payments, "amount")


def dq_out_of_window_transactions_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.out_of_window(read_tables(spark, folder).payments, Q1_2026, "transaction_date")


def dq_orphan_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return quality.dq_orphan_sessions(t.sessions, t.players)


def dq_orphan_bonuses_job(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return quality.dq_orphan_bonuses(t.bonuses, t.campaigns)


def dq_orphan_transactions_job(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return quality.dq_orphan_transactions(t.payments, t.players)


def dq_bonus_outside_campaign_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return quality.dq_bonus_outside_campaign_dates(t.bonuses, t.campaigns)


def dq_sessions_before_registration_job(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return quality.dq_sessions_before_registration(t.sessions, t.players)


def dq_duplicate_primary_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_duplicate_primary_keys(read_tables(spark, folder).by_name())


def dq_unknown_categories_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_unknown_categories(read_tables(spark, folder).by_name())


def dq_oversized_text_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_oversized_text(read_tables(spark, folder).by_name())


def dq_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write each source check's offending rows to its own table, then report
    one offender count per check from the stored tables."""
    t = read_tables(spark, folder)
    offenders = quality.source_check_offenders(t.payments, t.sessions, t.players, t.bonuses, t.campaigns)
    # The six writes are independent Spark jobs; submitting them together lets
    # the scheduler fill the cluster while the small ones finish.
    with ThreadPoolExecutor(max_workers=len(offenders)) as pool:
        stored = dict(zip(offenders, pool.map(lambda name: _stored(offenders[name], "dq_summary", f"dq_{name}"), offenders)))
    return quality.dq_summary(stored)


# -- stored tables and end-to-end runs ---------------------------------------
def partitioned_fact_store_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write sessions, payments and bonuses partitioned by business month and
    report the rows of every partition."""
    from playerpulse.plans.fact_store import partition_counts, write_fact_tables

    t = read_tables(spark, folder)
    folder = table_path(spark, "partitioned_fact_store", "facts")
    facts = {"play_sessions": t.sessions, "payment_txns": t.payments, "bonuses": t.bonuses}
    write_fact_tables(folder, facts)
    return partition_counts(spark, folder, list(facts))


def analysis_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run checks and then every report, each written to its own table."""
    from playerpulse.plans.analysis import run_analysis

    return run_analysis(read_tables(spark, folder), table_path(spark, "analysis_run", "outputs"))


def kpi_consistency_checks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Invariants that must hold between the reports before publishing."""
    from playerpulse.plans.analysis import consistency_checks

    return consistency_checks(read_tables(spark, folder))


# -- learned models ----------------------------------------------------------
def _model_features(spark: SparkSession, folder: str, with_cash: bool = True):
    from playerpulse.operators import models

    t = read_tables(spark, folder)
    if with_cash:
        feats = models.pre_start_features(t.assignments, t.players, t.sessions, t.payments, t.bonuses)
    else:
        feats = models.pre_start_features(t.assignments, t.players, t.sessions)
    return models, t, feats


def deposit_conversion_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train a deposit-conversion classifier on players outside the hold-out,
    save it, and score the held-out players with the saved model."""
    models, t, feats = _model_features(spark, folder)
    return models.train_and_score_holdout(
        feats, t.assignments, "deposit_converted", run_dir(spark, "deposit_conversion_model")
    )


def retention_14d_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """As ``deposit_conversion_model_job`` for 14-day retention."""
    models, t, feats = _model_features(spark, folder)
    return models.train_and_score_holdout(
        feats, t.assignments, "retained_14d", run_dir(spark, "retention_14d_model")
    )


def ab_uplift_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per assigned player, the estimated change in deposit-conversion
    probability from the Variant treatment (two-model learner over profile
    and pre-start play)."""
    models, t, feats = _model_features(spark, folder, with_cash=False)
    return models.uplift_scores(feats, t.assignments, run_dir(spark, "ab_uplift_model"))


def churn_risk_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score this quarter's players for churn risk four weeks ahead."""
    from playerpulse.operators import models

    t = read_tables(spark, folder)
    root = run_dir(spark, "churn_risk_forecast")
    return models.churn_risk_forecast(t.players, t.sessions, t.payments, t.bonuses, root)


def player_value_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Expected net revenue of each player in Q3 2025, from the quarters before."""
    from playerpulse.operators import forecasts

    past = [spark.read.parquet(source_path(folder, t)) for t in ("past_sessions", "past_bonuses")]
    return forecasts.player_value_forecast(read_tables(spark, folder).players, *past, dt.date(2025, 7, 1))


def player_behaviour_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Players of Q1 2026 in five groups of similar behaviour."""
    from playerpulse.operators import forecasts

    t = read_tables(spark, folder)
    table = run_dir(spark, "player_behaviour_clusters")
    kpis.player_kpis(t.players, t.sessions, t.payments, t.bonuses).write.parquet(table)
    return forecasts.player_behaviour_clusters(spark.read.parquet(table))
