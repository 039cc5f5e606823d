"""What players do after a bonus.

Sessions, payments and bonuses are first reduced to one row per player and day, so
that a player with a large share of all rows is no more work than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerpulse import config as C
from playerpulse.config import Q1_2026, ReportWindow
from playerpulse.functions.rules import in_window, money, pct2, ratio2, sql_round2, zero_money
from playerpulse.operators.rollups import redeemed_cost

RETURN_DAYS = 14
RESPONSE_DAYS = 7
# Lower bounds of the bonus sizes that are compared.
SIZES = (0, 5, 10, 20, 50, 100, 200, 500)


def winback_by_campaign(bonuses: DataFrame, campaigns: DataFrame, sessions: DataFrame, w: ReportWindow = Q1_2026) -> DataFrame:
    """Per campaign, bonuses given to lapsed players and how many of those players
    played again within two weeks.

    A player has lapsed if their latest session up to the day of the bonus is as
    old as the window's churn limit or older.
    """
    given = bonuses.where(in_window("bonus_date", w) & F.col("player_id").isNotNull())
    given = given.join(campaigns.select("campaign_id"), "campaign_id", "left_semi")
    given = given.groupBy("player_id", F.col("bonus_date").alias("day"), "campaign_id").agg(F.count("*").alias("bonuses"), redeemed_cost().alias("cost"))
    played = sessions.where(F.col("player_id").isNotNull() & F.col("activity_date").isNotNull())
    played = played.select("player_id", F.col("activity_date").alias("day"), F.col("activity_date").alias("played")).distinct()
    # Sessions of a day come before its bonuses.
    order = Window.partitionBy("player_id").orderBy("day", F.col("played").isNull())
    last = F.last("played", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    following = F.first("played", ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing))
    both = given.unionByName(played, allowMissingColumns=True).withColumn("last", last).withColumn("next", following)
    lapsed = both.where(F.col("bonuses").isNotNull() & (F.datediff("day", "last") >= w.churn_days))
    returned = F.coalesce(F.datediff("next", "day") <= RETURN_DAYS, F.lit(False))
    counts = lapsed.groupBy("campaign_id").agg(
        F.sum("bonuses").alias("lapsed_bonuses"),
        F.countDistinct("player_id").alias("lapsed_players"),
        F.sum(F.when(returned, F.col("bonuses")).otherwise(0)).alias("returned_bonuses"),
        money(F.sum("cost")).alias("bonus_cost"),
    )
    rate = pct2(F.col("returned_bonuses"), F.col("lapsed_bonuses")).alias("return_rate_pct")
    return counts.select("campaign_id", "lapsed_bonuses", "lapsed_players", "returned_bonuses", rate, "bonus_cost").orderBy("campaign_id")


def bonus_response_by_segment(players: DataFrame, bonuses: DataFrame, payments: DataFrame, w: ReportWindow = Q1_2026) -> DataFrame:
    """Deposits in the week after a bonus, by player segment and bonus size."""
    given = bonuses.where(in_window("bonus_date", w) & (F.col("bonus_amount") >= 0))
    size = F.array_max(F.filter(F.array(*map(F.lit, SIZES)), lambda s: s <= F.col("bonus_amount"))).alias("size_from")
    given = given.join(players.select("player_id", "initial_segment"), "player_id").select("player_id", "bonus_date", "initial_segment", size)
    paid = payments.where((F.col("transaction_type") == C.DEPOSIT) & (F.col("amount") >= 0))
    paid = paid.groupBy("player_id", F.col("transaction_date").alias("day")).agg(F.sum("amount").alias("paid"))
    days = F.explode(F.sequence(F.date_add("bonus_date", 1), F.date_add("bonus_date", RESPONSE_DAYS))).alias("day")
    response = given.select("player_id", "bonus_date").distinct().select("player_id", "bonus_date", days).join(paid, ["player_id", "day"])
    response = response.groupBy("player_id", "bonus_date").agg(money(F.sum("paid")).alias("response"))
    totals = given.join(response, ["player_id", "bonus_date"], "left").groupBy("initial_segment", "size_from").agg(
        F.count("*").alias("bonuses"),
        F.count("response").alias("responses"),
        money(F.coalesce(F.sum("response"), zero_money())).alias("deposits"),
        money(F.expr("percentile_disc(0.5) within group (order by response)")).alias("median_deposits"),
    )
    return totals.select(
        "initial_segment",
        "size_from",
        "bonuses",
        "responses",
        pct2(F.col("responses"), F.col("bonuses")).alias("response_rate_pct"),
        "deposits",
        ratio2(F.col("deposits"), F.col("bonuses")).alias("avg_deposits"),
        "median_deposits",
    ).orderBy(F.col("initial_segment").asc_nulls_last(), "size_from")


# Reference SQL (DuckDB) stating what the reports return.
WINBACK_BY_CAMPAIGN_SQL = f"""
WITH given AS (
    SELECT b.*, (SELECT max(activity_date) FROM play_sessions s WHERE s.player_id = b.player_id AND activity_date <= bonus_date) AS last,
           EXISTS (SELECT 1 FROM play_sessions s WHERE s.player_id = b.player_id
                   AND activity_date > bonus_date AND activity_date <= bonus_date + 14) AS returned
    FROM bonuses b
    WHERE bonus_date >= DATE '2026-01-01' AND bonus_date < DATE '2026-04-01' AND campaign_id IN (SELECT campaign_id FROM campaigns)
)
SELECT campaign_id, count(*) AS lapsed_bonuses, count(DISTINCT player_id) AS lapsed_players,
       CAST(count(*) FILTER (WHERE returned) AS BIGINT) AS returned_bonuses,
       {sql_round2('100 * count(*) FILTER (WHERE returned)', 'count(*)')} AS return_rate_pct,
       CAST(coalesce(sum(bonus_amount) FILTER (WHERE bonus_status = 'Redeemed'), 0) AS DECIMAL(38,2)) AS bonus_cost
FROM given WHERE bonus_date - last >= 30 GROUP BY campaign_id
"""

BONUS_RESPONSE_BY_SEGMENT_SQL = f"""
WITH responses AS (
    SELECT bonus_id, initial_segment,
           CAST(list_max(list_filter([0, 5, 10, 20, 50, 100, 200, 500], lambda s: s <= bonus_amount)) AS INTEGER) AS size_from, sum(t.amount) AS response
    FROM bonuses b JOIN players p ON p.player_id = b.player_id
    LEFT JOIN payment_txns t ON t.player_id = b.player_id AND t.transaction_date > bonus_date AND t.transaction_date <= bonus_date + 7
         AND t.transaction_type = 'deposit' AND t.amount >= 0
    WHERE bonus_date >= DATE '2026-01-01' AND bonus_date < DATE '2026-04-01' AND bonus_amount >= 0
    GROUP BY ALL
)
SELECT initial_segment, size_from, count(*) AS bonuses, count(response) AS responses,
       {sql_round2('100 * count(response)', 'count(*)')} AS response_rate_pct,
       CAST(coalesce(sum(response), 0) AS DECIMAL(38,2)) AS deposits,
       {sql_round2('coalesce(sum(response), 0) * 100', '100 * count(*)')} AS avg_deposits,
       CAST(quantile_disc(response, 0.5) AS DECIMAL(38,2)) AS median_deposits
FROM responses GROUP BY ALL
"""
