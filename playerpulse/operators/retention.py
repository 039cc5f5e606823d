"""Retention status counts, cohort retention and churn-risk rankings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerpulse import config as C
from playerpulse.config import Q1_2026, ReportWindow
from playerpulse.functions.rules import (
    zero_money,
    clean_label,
    retention_status,
    days_idle,
    money,
    month_of,
    pct2,
    ratio2,
)
from playerpulse.operators.rollups import bonuses_in_window, player_ggr, redeemed_cost, sessions_in_window


def retention_by(
    players: DataFrame,
    sessions: DataFrame,
    w: ReportWindow = Q1_2026,
    by: str | Column = "initial_segment",
    name: str | None = None,
) -> DataFrame:
    """Players per group in each retention status, and the group's churn-risk
    rate.  ``by`` is a players column or an expression over players columns;
    every player counts, with or without sessions."""
    key = F.col(by) if isinstance(by, str) else by
    name = name or (by if isinstance(by, str) else "group")
    status = F.col("retention_status")
    last = (
        sessions_in_window(sessions, w)
        .where(F.col("player_id").isNotNull())
        .groupBy("player_id")
        .agg(F.max("activity_date").alias("last_activity_date"))
    )
    per_player = (
        players.select("player_id", key.alias("_key"))
        .join(last, "player_id", "left")
        .select("_key", retention_status(F.col("last_activity_date"), w).alias("retention_status"))
    )
    churn = F.count(F.when(status == C.CHURN_RISK, 1))
    out = per_player.groupBy(F.col("_key").alias(name)).agg(
        F.count(F.lit(1)).alias("total_players"),
        F.count(F.when(status == w.no_activity_label, 1)).alias(f"no_{w.period_label.lower()}_activity_players"),
        churn.alias("churn_risk_players"),
        F.count(F.when(status == C.AT_RISK, 1)).alias("at_risk_players"),
        F.count(F.when(status == C.ACTIVE, 1)).alias("active_players"),
    )
    rate = pct2(F.col("churn_risk_players"), F.col("total_players"))
    return out.withColumn("churn_risk_rate_pct", rate).orderBy(
        F.col("churn_risk_rate_pct").desc_nulls_last(), F.col(name).asc_nulls_last()
    )


def retention_by_segment(players: DataFrame, sessions: DataFrame, w: ReportWindow = Q1_2026) -> DataFrame:
    """Retention status counts per initial segment, as stored."""
    return retention_by(players, sessions, w, "initial_segment")


def retention_by_country(players: DataFrame, sessions: DataFrame, w: ReportWindow = Q1_2026) -> DataFrame:
    """Retention status counts per country, as stored."""
    return retention_by(players, sessions, w, "country")


def retention_by_channel(players: DataFrame, sessions: DataFrame, w: ReportWindow = Q1_2026) -> DataFrame:
    """Retention status counts per acquisition channel, as stored."""
    return retention_by(players, sessions, w, "acquisition_channel")


def retention_by_clean_segment(players: DataFrame, sessions: DataFrame, w: ReportWindow = Q1_2026) -> DataFrame:
    """Retention status counts per initial segment after normalising spelling:
    trimmed, inner blanks collapsed, lower case, empty as null."""
    return retention_by(players, sessions, w, clean_label(F.col("initial_segment")), "segment")


def cohort_retention(players: DataFrame, sessions: DataFrame, w: ReportWindow = Q1_2026) -> DataFrame:
    """Registration-month cohorts against the calendar months of the window:
    active players per month and their share of the cohort.

    Activity is first reduced to one flag per player and month, then summed per
    cohort, instead of one distinct count per month over the joined rows.
    """
    months = w.months()
    tags = w.month_tags()
    flags = (
        sessions_in_window(sessions, w)
        .where(F.col("player_id").isNotNull())
        .select("player_id", month_of("activity_date").alias("m"))
        .groupBy("player_id")
        .agg(*[F.max(F.when(F.col("m") == F.lit(m), 1).otherwise(0)).alias(f"f_{t}") for m, t in zip(months, tags)])
    )
    per_player = players.select("player_id", month_of("registration_date").alias("registration_month")).join(
        flags, "player_id", "left"
    )
    out = per_player.groupBy("registration_month").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        *[F.coalesce(F.sum(f"f_{t}"), F.lit(0)).cast("bigint").alias(f"active_{t}_players") for t in tags],
    )
    return out.select(
        "registration_month",
        "cohort_size",
        *[f"active_{t}_players" for t in tags],
        *[pct2(F.col(f"active_{t}_players"), F.col("cohort_size")).alias(f"{t}_retention_pct") for t in tags],
    ).orderBy(F.col("registration_month").asc_nulls_last())


def cohort_retention_by_tenure(players: DataFrame, sessions: DataFrame, max_tenure: int = 6) -> DataFrame:
    """Active share of each registration-month cohort by months since
    registration (0 to ``max_tenure``), over all session dates."""
    cohorts = players.where(F.col("registration_date").isNotNull()).select(
        "player_id", month_of("registration_date").alias("registration_month")
    )
    sizes = cohorts.groupBy("registration_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    act = sessions.where(F.col("player_id").isNotNull() & F.col("activity_date").isNotNull()).select(
        "player_id", month_of("activity_date").alias("m")
    ).distinct()
    tenure = (
        (F.year("m") - F.year("registration_month")) * 12 + (F.month("m") - F.month("registration_month"))
    ).cast("int")
    active = (
        act.join(cohorts, "player_id", "inner")
        .select("player_id", "registration_month", tenure.alias("tenure_month"))
        .where((F.col("tenure_month") >= 0) & (F.col("tenure_month") <= max_tenure))
        .groupBy("registration_month", "tenure_month")
        .agg(F.countDistinct("player_id").alias("active_players"))
    )
    return (
        active.join(sizes, "registration_month", "inner")
        .select(
            "registration_month",
            "tenure_month",
            "cohort_size",
            "active_players",
            pct2(F.col("active_players"), F.col("cohort_size")).alias("retention_pct"),
        )
        .orderBy("registration_month", "tenure_month")
    )


def cohort_ngr_curve(
    players: DataFrame, sessions: DataFrame, bonuses: DataFrame, w: ReportWindow = Q1_2026
) -> DataFrame:
    """Cumulative net revenue of each registration-month cohort by months since
    registration, up to the last month before the reference date.

    Months without activity have a row; activity before the registration month
    never counts.  Sessions and bonuses are summed by player and month before
    they meet their cohort.
    """
    last = F.trunc(F.date_sub(F.lit(w.as_of), 1), "month")
    cohorts = players.select("player_id", month_of("registration_date").alias("registration_month")).where(
        F.col("registration_month") <= last
    )
    ggr = sessions.select("player_id", month_of("activity_date").alias("month"), (F.col("stake_amount") - F.col("win_amount")).alias("amount"))
    redeemed = bonuses.where(F.col("bonus_status") == C.REDEEMED)
    cost = redeemed.select("player_id", month_of("bonus_date").alias("month"), (-F.col("bonus_amount")).alias("amount"))
    monthly = (
        ggr.unionByName(cost)
        .where(F.col("player_id").isNotNull() & F.col("month").isNotNull())
        .groupBy("player_id", "month")
        .agg(money(F.sum("amount")).alias("amount"))
        .join(cohorts, "player_id")
        .groupBy("registration_month", "month")
        .agg(money(F.sum("amount")).alias("ngr"))
    )
    tenure = F.months_between("month", "registration_month").cast("int")
    months = F.explode(F.expr("sequence(registration_month, _last, interval 1 month)"))
    grid = (
        cohorts.groupBy("registration_month")
        .agg(F.count(F.lit(1)).alias("cohort_size"))
        .withColumn("_last", last)
        .select("registration_month", "cohort_size", months.alias("month"))
    )
    so_far = Window.partitionBy("registration_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (
        grid.join(monthly, ["registration_month", "month"], "left")
        .withColumn("ngr", F.coalesce("ngr", money(zero_money())))
        .withColumn("cumulative_ngr", money(F.sum("ngr").over(so_far)))
        .select(
            "registration_month",
            tenure.alias("tenure_month"),
            "cohort_size",
            "ngr",
            "cumulative_ngr",
            ratio2(F.col("cumulative_ngr"), F.col("cohort_size")).alias("cumulative_ngr_per_player"),
        )
        .orderBy("registration_month", "tenure_month")
    )


def retention_status_migration(players: DataFrame, sessions: DataFrame, w: ReportWindow = Q1_2026) -> DataFrame:
    """Players by retention status on the first day of each month of the window
    and on the first day of the next month.

    A status looks back three calendar months.  One pass over the sessions finds
    each player's latest activity before every one of these days.
    """
    days = [*w.months(), (w.months()[-1] + dt.timedelta(days=31)).replace(day=1)]
    date = F.col("activity_date")
    latest = [F.max(F.when((date >= F.add_months(F.lit(d), -3)) & (date < F.lit(d)), date)).alias(f"_{i}") for i, d in enumerate(days)]
    looked_at = sessions.where((date >= F.add_months(F.lit(days[0]), -3)) & (date < F.lit(days[-1])))
    last = looked_at.where(F.col("player_id").isNotNull()).groupBy("player_id").agg(*latest)

    def status(i: int) -> Column:
        seen = F.col(f"_{i}")
        return F.when(seen.isNull(), F.lit("No Activity")).otherwise(retention_status(seen, w.with_(as_of=days[i])))

    moves = F.array(
        *[F.struct(F.lit(d).alias("month"), status(i).alias("from_status"), status(i + 1).alias("to_status")) for i, d in enumerate(days[:-1])]
    )
    counts = (
        players.select("player_id")
        .join(last, "player_id", "left")
        .select(F.inline(moves))
        .groupBy("month", "from_status", "to_status")
        .agg(F.count(F.lit(1)).alias("players"))
    )
    before = F.sum("players").over(Window.partitionBy("month", "from_status"))
    return counts.withColumn("share_pct", pct2(F.col("players"), before)).orderBy("month", "from_status", "to_status")


CHURN_COLUMNS = [
    "player_id",
    "country",
    "initial_segment",
    "last_activity_date",
    "days_since_last_activity",
    "total_sessions",
    "ggr",
    "bonus_cost",
    "estimated_ngr",
]


def _churn_candidates(
    players: DataFrame, sessions: DataFrame, bonuses: DataFrame, w: ReportWindow, fan_out: bool
) -> DataFrame:
    """Players idle ``churn_days`` or more after activity in the window, with
    GGR, redeemed bonus cost and their difference.

    With ``fan_out`` the sums repeat the double counting of joining raw
    sessions to raw bonuses: GGR is multiplied by the player's bonus rows and
    bonus cost by their session rows (each at least 1).  The result is computed
    from the two per-player rollups, never from the joined rows.
    """
    s = player_ggr(sessions, w).where(F.col("player_id").isNotNull())
    b = (
        bonuses_in_window(bonuses, w)
        .where(F.col("player_id").isNotNull())
        .groupBy("player_id")
        .agg(redeemed_cost().alias("cost"), F.count(F.lit(1)).alias("bonus_rows"))
    )
    zero = money(zero_money())
    idle = days_idle(F.col("last_activity_date"), w)
    cand = (
        players.select("player_id", "country", "initial_segment")
        .join(s.where(days_idle(F.col("last_activity_date"), w) >= w.churn_days), "player_id", "inner")
        .join(b, "player_id", "left")
    )
    ggr = F.coalesce(F.col("ggr"), zero)
    cost = F.coalesce(F.col("cost"), zero)
    if fan_out:
        ggr = money(ggr * F.greatest(F.coalesce(F.col("bonus_rows"), F.lit(0)), F.lit(1)))
        cost = money(cost * F.greatest(F.col("session_rows"), F.lit(1)))
    return cand.select(
        "player_id",
        "country",
        "initial_segment",
        "last_activity_date",
        idle.alias("days_since_last_activity"),
        "total_sessions",
        ggr.alias("ggr"),
        cost.alias("bonus_cost"),
        money(ggr - cost).alias("estimated_ngr"),
    )


def churn_risk_players_all(
    players: DataFrame, sessions: DataFrame, bonuses: DataFrame, w: ReportWindow = Q1_2026
) -> DataFrame:
    """Every churn-risk player with counted-once GGR, bonus cost and NGR."""
    return _churn_candidates(players, sessions, bonuses, w, fan_out=False)


def top_churn_risk_corrected(
    players: DataFrame, sessions: DataFrame, bonuses: DataFrame, w: ReportWindow = Q1_2026, k: int = 25
) -> DataFrame:
    """The ``k`` highest-NGR churn-risk players, ties by player id, with each
    sum counted once; these agree with the player KPI table."""
    return (
        _churn_candidates(players, sessions, bonuses, w, fan_out=False)
        .orderBy(F.col("estimated_ngr").desc(), F.col("player_id").asc())
        .limit(k)
    )


def top_churn_risk(
    players: DataFrame, sessions: DataFrame, bonuses: DataFrame, w: ReportWindow = Q1_2026, k: int = 25
) -> DataFrame:
    """The ``k`` most valuable churn-risk players as the original report ranks
    them, including the sums its session-to-bonus join inflates."""
    return (
        _churn_candidates(players, sessions, bonuses, w, fan_out=True)
        .orderBy(F.col("estimated_ngr").desc(), F.col("player_id").asc())
        .limit(k)
    )


# Reference SQL (DuckDB) stating what the retention reports return.
def _retention_sql(key: str, name: str) -> str:
    from playerpulse.functions.rules import sql_round2

    idle = "date_diff('day', la, DATE '2026-04-01')"
    churn = f"COUNT(CASE WHEN {idle} >= 30 THEN 1 END)"
    return f"""
WITH last AS (
    SELECT player_id, MAX(activity_date) AS la FROM play_sessions
    WHERE activity_date >= DATE '2026-01-01' AND activity_date < DATE '2026-04-01'
    GROUP BY player_id
), pp AS (
    SELECT {key} AS k, l.la FROM players p LEFT JOIN last l ON p.player_id = l.player_id
)
SELECT k AS {name}, COUNT(*)::BIGINT AS total_players,
       COUNT(CASE WHEN la IS NULL THEN 1 END)::BIGINT AS no_q1_activity_players,
       {churn}::BIGINT AS churn_risk_players,
       COUNT(CASE WHEN {idle} BETWEEN 14 AND 29 THEN 1 END)::BIGINT AS at_risk_players,
       COUNT(CASE WHEN {idle} < 14 THEN 1 END)::BIGINT AS active_players,
       {sql_round2('100 * ' + churn, 'COUNT(*)')} AS churn_risk_rate_pct
FROM pp GROUP BY k
"""


_CLEAN_SEGMENT = (
    "CASE WHEN lower(trim(regexp_replace(p.initial_segment, '\\s+', ' ', 'g'))) = '' THEN NULL "
    "ELSE lower(trim(regexp_replace(p.initial_segment, '\\s+', ' ', 'g'))) END"
)

RETENTION_BY_SEGMENT_SQL = _retention_sql("p.initial_segment", "initial_segment")
RETENTION_BY_COUNTRY_SQL = _retention_sql("p.country", "country")
RETENTION_BY_CHANNEL_SQL = _retention_sql("p.acquisition_channel", "acquisition_channel")
RETENTION_BY_CLEAN_SEGMENT_SQL = _retention_sql(_CLEAN_SEGMENT, "segment")


def _tenure_sql() -> str:
    from playerpulse.functions.rules import sql_round2

    return f"""
WITH c AS (
    SELECT player_id, CAST(date_trunc('month', registration_date) AS DATE) AS rm
    FROM players WHERE registration_date IS NOT NULL
), sz AS (SELECT rm, COUNT(*) AS n FROM c GROUP BY rm),
a AS (
    SELECT c.rm, s.player_id,
           (year(s.activity_date) - year(c.rm)) * 12 + month(s.activity_date) - month(c.rm) AS t
    FROM play_sessions s JOIN c ON s.player_id = c.player_id
    WHERE s.activity_date IS NOT NULL
)
SELECT a.rm AS registration_month, CAST(a.t AS INTEGER) AS tenure_month, sz.n::BIGINT AS cohort_size,
       COUNT(DISTINCT a.player_id)::BIGINT AS active_players,
       {sql_round2('100 * COUNT(DISTINCT a.player_id)', 'sz.n')} AS retention_pct
FROM a JOIN sz ON a.rm = sz.rm
WHERE a.t BETWEEN 0 AND 6
GROUP BY a.rm, a.t, sz.n
"""


COHORT_RETENTION_BY_TENURE_SQL = _tenure_sql()
