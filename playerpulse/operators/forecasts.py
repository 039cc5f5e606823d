"""What players will be worth, and which of them behave alike."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerpulse import config as C

# Past quarters that describe a player, and quarters that are learned from.
QUARTERS_BEFORE = 3
QUARTERS_LEARNED = 2
# A few very large wins and losses would otherwise decide the fit.
MOST_NGR = 1000
CLUSTERS = 5


def _quarters_back(date: str, start: dt.date) -> Column:
    """How many quarters before the one that begins at ``start`` a date lies."""
    return F.ceil(F.months_between(F.lit(start), F.trunc(date, "quarter")) / 3).cast("int")


def quarterly_value(sessions: DataFrame, bonuses: DataFrame, start: dt.date) -> DataFrame:
    """Per player and quarter before ``start``: net revenue, stakes, sessions and
    days played.  ``back`` is 1 for the quarter just before."""
    played = sessions.where((F.col("activity_date") < F.lit(start)) & F.col("player_id").isNotNull())
    both = F.col("stake_amount").isNotNull() & F.col("win_amount").isNotNull()
    by_day = played.groupBy("player_id", "activity_date").agg(
        F.sum(F.when(both, F.col("stake_amount") - F.col("win_amount"))).alias("ngr"),
        F.sum("stake_amount").alias("stakes"),
        F.count("*").alias("sessions"),
    )
    by_day = by_day.withColumn("back", _quarters_back("activity_date", start)).withColumn("days", F.lit(1))
    costs = bonuses.where((F.col("bonus_date") < F.lit(start)) & (F.col("bonus_status") == C.REDEEMED) & F.col("player_id").isNotNull())
    costs = costs.select("player_id", _quarters_back("bonus_date", start).alias("back"), (-F.col("bonus_amount")).alias("ngr"))
    rows = by_day.drop("activity_date").unionByName(costs, allowMissingColumns=True)
    return rows.groupBy("player_id", "back").agg(*(F.coalesce(F.sum(c).cast("double"), F.lit(0.0)).alias(c) for c in ("ngr", "stakes", "sessions", "days")))


def _described(players: DataFrame, value: DataFrame, back: int) -> DataFrame:
    """Players by the quarters before the one that lies ``back`` quarters back (0 is
    the one to forecast), with the net revenue they brought in it."""
    lag = F.col("back") - back
    measures = {"ngr": F.greatest(F.least("ngr", F.lit(MOST_NGR)), F.lit(-MOST_NGR)), "stakes": F.sqrt("stakes"), "turnover": F.least("stakes", F.lit(50.0 * MOST_NGR)), "sessions": F.col("sessions"), "days": F.col("days")}
    names = [(f"{m}_{n}", F.max(F.when(lag == n, c))) for m, c in measures.items() for n in range(1, QUARTERS_BEFORE + 1)]
    rows = value.where((lag >= 0) & (lag <= QUARTERS_BEFORE)).groupBy("player_id")
    rows = rows.agg(F.max(F.when(lag == 0, measures["ngr"])).alias("outcome"), *(c.alias(name) for name, c in names))
    return players.select("player_id").join(rows, "player_id", "left").fillna(0.0)


def player_value_forecast(players: DataFrame, sessions: DataFrame, bonuses: DataFrame, start: dt.date) -> DataFrame:
    """Net revenue that each player is expected to bring in the quarter from ``start``.

    A linear model learns how net revenue followed from the three quarters before,
    in the two latest quarters that are over.  Stakes and days played say more
    about a player's next quarter than what they happened to win or lose.  Only
    rows dated before ``start`` are read.  Players without any get what such
    players brought on average.
    """
    value = quarterly_value(sessions, bonuses, start).persist()
    past = [_described(players, value, back) for back in range(1, QUARTERS_LEARNED + 1)]
    learned = past[0]
    for more in past[1:]:
        learned = learned.unionByName(more)
    inputs = [c for c in learned.columns if c not in ("player_id", "outcome")]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    model = LinearRegression(labelCol="outcome", predictionCol="expected_ngr", regParam=1.0, solver="normal").fit(assembler.transform(learned))
    now = assembler.transform(_described(players, value, 0))
    return model.transform(now).select("player_id", "expected_ngr")


def player_behaviour_clusters(player_kpis: DataFrame, clusters: int = CLUSTERS) -> DataFrame:
    """Active players in groups of similar recency, activity, stakes, deposits and
    bonuses, numbered by falling mean number of active days.

    Amounts and days count by their logarithm, and every measure is scaled to mean 0
    and variance 1.
    """
    measures = ("active_days", "total_stakes", "deposit_volume", "redeemed_bonus_cost")
    logs = [F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(f"log_{c}") for c in measures]
    idle = F.col("days_since_last_activity").cast("double").alias("idle")
    active = player_kpis.where("active_days > 0").select("player_id", "active_days", idle, *logs)
    if active.isEmpty():
        return active.select("player_id", F.lit(1).alias("cluster"))
    assembled = VectorAssembler(inputCols=active.columns[2:], outputCol="measures").transform(active)
    scaled = StandardScaler(inputCol="measures", outputCol="features", withMean=True, withStd=True).fit(assembled).transform(assembled)
    model = KMeans(k=clusters, seed=7, maxIter=200, tol=1e-6, initSteps=5).fit(scaled)
    grouped = model.transform(scaled).select("player_id", "active_days", "prediction")
    # One row per cluster.
    means = grouped.groupBy("prediction").agg(F.avg("active_days").alias("mean"))
    order = means.withColumn("cluster", F.row_number().over(Window.orderBy(F.desc("mean"), "prediction")).cast("int"))
    return grouped.join(F.broadcast(order), "prediction").select("player_id", "cluster")
