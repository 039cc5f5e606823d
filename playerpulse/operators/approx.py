"""Approximate aggregates for dashboards over very large session tables.

Both use Spark's mergeable sketches (HyperLogLog++ and the Greenwald-Khanna
quantile summary), so partial results combine across tasks before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.config import Q1_2026, ReportWindow
from playerpulse.functions.rules import month_of
from playerpulse.operators.rollups import sessions_in_window

# Relative standard deviation of the distinct-count sketch.  At 1% the chance
# of an estimate falling outside 5% of the exact count is negligible.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error is at most n / accuracy.
QUANTILE_ACCURACY = 100_000


def monthly_active_players_approx(sessions: DataFrame, w: ReportWindow = Q1_2026) -> DataFrame:
    """Per month: estimated distinct non-null players and the exact row count."""
    return (
        sessions_in_window(sessions, w)
        .groupBy(month_of("activity_date").alias("month"))
        .agg(
            F.approx_count_distinct("player_id", rsd=DISTINCT_RSD).cast("double").alias("active_players_approx"),
            F.count(F.lit(1)).alias("sessions"),
        )
        .orderBy("month")
    )


def stake_quantiles_by_game_type(sessions: DataFrame, w: ReportWindow = Q1_2026) -> DataFrame:
    """Per game type as stored: rows with a stake, and estimated median, 90th
    and 99th percentile stake."""
    q = F.percentile_approx(F.col("stake_amount").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        sessions_in_window(sessions, w)
        .where(F.col("stake_amount").isNotNull())
        .groupBy("game_type")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "game_type",
            "n",
            F.col("_q")[0].alias("p50_stake"),
            F.col("_q")[1].alias("p90_stake"),
            F.col("_q")[2].alias("p99_stake"),
        )
        .orderBy(F.col("game_type").asc_nulls_last())
    )
