"""How many players are active, for how long, and which days look wrong."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerpulse import config as C
from playerpulse.config import Q1_2026, ReportWindow
from playerpulse.functions.rules import days_idle, money, pct2, sql_round2, zero_money

SPANS = (1, 7, 28)
WEEKS_BEFORE = 8
# Median deviations of normal values, times this, are their standard deviation.
MEDIAN_TO_SIGMA = 1.4826
FAR_OFF = 3.5


def _days(df: DataFrame, first: dt.date, end: dt.date) -> DataFrame:
    """One row per calendar day from ``first`` up to ``end``."""
    last = end - dt.timedelta(days=1)
    return df.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))


def rolling_active_players(sessions: DataFrame, w: ReportWindow = Q1_2026) -> DataFrame:
    """Distinct players active in the 1, 7 and 28 days up to each day of the window,
    and what share of the last 28 days' players played on the day.

    A player counts from a day played until the span is over or they play again,
    whichever comes first.  So each player and day adds one at its start and takes
    one off at its end, and running sums over the calendar give distinct counts
    without comparing players across days.
    """
    first = w.start - dt.timedelta(days=max(SPANS) - 1)
    played = sessions.where((F.col("activity_date") >= F.lit(first)) & (F.col("activity_date") < F.lit(w.end)))
    played = played.where(F.col("player_id").isNotNull()).select("player_id", F.col("activity_date").alias("day")).distinct()
    again = F.lead("day").over(Window.partitionBy("player_id").orderBy("day"))
    spans = [F.struct(F.lit(n).alias("span"), F.least(F.date_add("day", n), F.col("again")).alias("over")) for n in SPANS]
    changes = played.withColumn("again", again).select("day", F.explode(F.array(*spans)).alias("s"))
    events = F.explode(F.array(F.struct("day", F.lit(1).alias("n")), F.struct(F.col("s.over").alias("day"), F.lit(-1).alias("n"))))
    daily = changes.select("s.span", events.alias("e")).groupBy("e.day").pivot("span", list(SPANS)).agg(F.sum("e.n"))
    # At most one row per calendar day from here on.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    active = [F.coalesce(F.sum(str(n)).over(so_far), F.lit(0)).cast("bigint").alias(f"active_{n}d") for n in SPANS]
    counts = _days(sessions, first, w.end).join(daily, "day", "left").select("day", *active)
    share = pct2(F.col("active_1d"), F.col("active_28d")).alias("stickiness_pct")
    return counts.where(F.col("day") >= F.lit(w.start)).select("*", share).orderBy("day")


def churn_survival_curve(players: DataFrame, sessions: DataFrame, w: ReportWindow = Q1_2026) -> DataFrame:
    """Share of each segment's players still playing so many days after their first
    session, as a Kaplan-Meier estimate.

    Players who were idle too long at the reference date have churned after their
    last session.  The others count as long as they were seen, no longer.
    """
    seen = sessions.where(F.col("activity_date") < F.lit(w.as_of)).groupBy("player_id")
    seen = seen.agg(F.min("activity_date").alias("first"), F.max("activity_date").alias("last"))
    ended = (days_idle(F.col("last"), w) >= w.churn_days).cast("int")
    lives = players.select("player_id", "initial_segment").join(seen, "player_id")
    by_day = lives.groupBy("initial_segment", F.datediff("last", "first").alias("day")).agg(
        F.count("*").alias("players"), F.sum(ended).cast("bigint").alias("churned")
    )
    # One row per segment and length of life.
    order = Window.partitionBy("initial_segment").orderBy("day")
    at_risk = F.sum("players").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    steps = by_day.withColumn("at_risk", at_risk).where("churned > 0")
    survival = F.product(1 - F.col("churned") / F.col("at_risk")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return steps.select("initial_segment", "day", "at_risk", "churned", survival.alias("survival"))


def _median(values: str) -> F.Column:
    """Mean of the middle two of an even number of decimals, exact."""
    ordered, half = F.sort_array(values), WEEKS_BEFORE // 2
    return (F.element_at(ordered, half) + F.element_at(ordered, half + 1)) * F.lit(0.5).cast("decimal(2,1)")


def daily_kpi_anomalies(sessions: DataFrame, payments: DataFrame, w: ReportWindow = Q1_2026) -> DataFrame:
    """Sessions, gross revenue and deposits of each day, next to what is usual for the
    weekday: the median of the eight weeks before.

    A day is an anomaly if it is far off compared with how much those weeks differ
    among themselves, measured by their median deviation, so that a single
    fault in the past doesn't hide the next one.
    """
    first = w.start - dt.timedelta(weeks=WEEKS_BEFORE)

    def daily(df: DataFrame, date: str, metric: str, value: F.Column) -> DataFrame:
        dated = df.where((F.col(date) >= F.lit(first)) & (F.col(date) < F.lit(w.end)))
        return dated.groupBy(F.col(date).alias("day")).agg(value.cast("decimal(24,2)").alias("value")).withColumn("metric", F.lit(metric))

    deposits = payments.where(F.col("player_id").isNotNull() & (F.col("amount") >= 0) & (F.col("transaction_type") == C.DEPOSIT))
    figures = [
        daily(sessions, "activity_date", "sessions", F.countDistinct("session_id")),
        daily(sessions, "activity_date", "ggr", F.sum(F.col("stake_amount") - F.col("win_amount"))),
        daily(deposits, "transaction_date", "deposits", F.sum("amount")),
    ]
    names = F.explode(F.array(*(F.lit(m) for m in ("sessions", "ggr", "deposits")))).alias("metric")
    all_days = _days(sessions, first, w.end).select("day", names)
    values = all_days.join(reduce(DataFrame.unionByName, figures), ["day", "metric"], "left")
    values = values.withColumn("value", F.coalesce("value", zero_money().cast("decimal(24,2)")))
    # At most one row per metric and calendar day from here on.
    weeks = Window.partitionBy("metric", F.dayofweek("day")).orderBy("day").rowsBetween(-WEEKS_BEFORE, -1)
    known = values.withColumn("before", F.collect_list("value").over(weeks)).where(F.col("day") >= F.lit(w.start))
    known = known.withColumn("usual", _median("before"))
    known = known.withColumn("apart", F.transform("before", lambda v: F.abs(v - F.col("usual")))).withColumn("spread", _median("apart"))
    off = F.col("value") - F.col("usual")
    score = F.when(F.col("spread") > 0, off.cast("double") / (MEDIAN_TO_SIGMA * F.col("spread").cast("double")))
    return known.select(
        "day",
        "metric",
        money(F.col("value")).alias("value"),
        F.col("usual").cast("double").alias("usual"),
        score.alias("score"),
        F.coalesce(F.abs(score) > FAR_OFF, off != 0).alias("is_anomaly"),
    ).orderBy("day", "metric")


# Reference SQL (DuckDB) stating what the reports return.
ROLLING_ACTIVE_PLAYERS_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-01-01', DATE '2026-04-01', INTERVAL 1 DAY) r(d)),
counts AS (
    SELECT day,
           count(DISTINCT CASE WHEN s.activity_date = day THEN player_id END) AS active_1d,
           count(DISTINCT CASE WHEN s.activity_date > day - 7 THEN player_id END) AS active_7d,
           count(DISTINCT player_id) AS active_28d
    FROM days LEFT JOIN play_sessions s ON s.activity_date <= day AND s.activity_date > day - 28
    GROUP BY day
)
SELECT *, {sql_round2('100 * active_1d', 'active_28d')} AS stickiness_pct FROM counts
"""

CHURN_SURVIVAL_CURVE_SQL = """
WITH lives AS (
    SELECT p.player_id, any_value(initial_segment) AS segment, max(activity_date) - min(activity_date) AS day,
           DATE '2026-04-01' - max(activity_date) >= 30 AS ended
    FROM players p JOIN play_sessions s ON s.player_id = p.player_id AND activity_date < DATE '2026-04-01'
    GROUP BY p.player_id
), steps AS (
    SELECT a.segment, a.day, (SELECT count(*) FROM lives b WHERE b.segment IS NOT DISTINCT FROM a.segment AND b.day >= a.day) AS at_risk,
           count(*) AS churned
    FROM lives a WHERE ended GROUP BY ALL
)
SELECT a.segment AS initial_segment, CAST(a.day AS INTEGER) AS day, a.at_risk, a.churned,
       product(1 - b.churned / b.at_risk) AS survival
FROM steps a JOIN steps b ON b.segment IS NOT DISTINCT FROM a.segment AND b.day <= a.day
GROUP BY ALL
"""

DAILY_KPI_ANOMALIES_SQL = """
WITH figures AS (
    SELECT activity_date AS day, 'sessions' AS metric, CAST(count(DISTINCT session_id) AS DECIMAL(38,2)) AS value FROM play_sessions GROUP BY 1
    UNION ALL SELECT activity_date, 'ggr', sum(stake_amount - win_amount) FROM play_sessions GROUP BY 1
    UNION ALL SELECT transaction_date, 'deposits', sum(amount) FROM payment_txns
    WHERE player_id IS NOT NULL AND amount >= 0 AND transaction_type = 'deposit' GROUP BY 1
), known AS (
    SELECT CAST(d AS DATE) AS day, m AS metric, coalesce(value, 0) AS value
    FROM range(DATE '2025-11-01', DATE '2026-04-01', INTERVAL 1 DAY) r(d) CROSS JOIN unnest(['sessions', 'ggr', 'deposits']) t(m)
    LEFT JOIN figures f ON f.day = d AND f.metric = m
), usual AS (
    SELECT k.day, k.metric, k.value, median(CAST(b.value AS DOUBLE)) AS usual, list(CAST(b.value AS DOUBLE)) AS eight
    FROM known k JOIN known b ON b.metric = k.metric AND k.day - b.day IN (7, 14, 21, 28, 35, 42, 49, 56)
    WHERE k.day >= DATE '2026-01-01' GROUP BY ALL
), spread AS (
    SELECT *, round(list_median(list_transform(eight, lambda v: abs(v - usual))), 6) AS spread FROM usual
)
SELECT day, metric, CAST(value AS DECIMAL(38,2)) AS value, usual,
       CASE WHEN spread > 0 THEN (value - usual) / (1.4826 * spread) END AS score,
       CASE WHEN spread > 0 THEN abs((value - usual) / (1.4826 * spread)) > 3.5 ELSE value <> usual END AS is_anomaly
FROM spread
"""
