"""Learned models over experiment assignments, and a churn forecast.

For experiments, features describe a player as they were when their experiment started: the
player's profile, their arm, and their sessions, payments and bonuses dated
before the assignment's start date.  Nothing dated on or after the start, and
no other outcome column, reaches a model.

Fact tables are first reduced to one row per player and day, so the join with
assignment start dates moves daily totals rather than raw events; models are
Spark ML pipelines (categorical indexing, one-hot encoding, scaling, logistic
regression), trained and applied on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerpulse import config as C
from playerpulse.config import Q1_2026, ReportWindow

PROFILE_COLUMNS = ["country", "acquisition_channel", "initial_segment", "age_band", "account_status"]
NUMERIC_FEATURES = [
    "is_variant",
    "tenure_days",
    "sessions",
    "active_days",
    "minutes",
    "log_stakes",
    "log_winnings",
    "days_since_last_session",
    "never_played",
    "deposits",
    "log_deposit_volume",
    "withdrawals",
    "log_withdrawal_volume",
    "days_since_last_deposit",
    "never_deposited",
    "redeemed_bonuses",
    "log_bonus_cost",
]
# Gap used for "days since" features when there was no such event before the
# start; a separate indicator carries the absence itself.
NO_EVENT_DAYS = 3650


def _days_before(c):
    return F.datediff(F.col("test_start_date"), c)


def _zero(c: str):
    return F.coalesce(F.col(c).cast("double"), F.lit(0.0))


def _log_money(c: str):
    return F.log1p(F.greatest(_zero(c), F.lit(0.0)))


def _gap(c: str):
    """Days from the event ``c`` to the start, or ``NO_EVENT_DAYS``."""
    return F.coalesce(_days_before(F.col(c)).cast("double"), F.lit(float(NO_EVENT_DAYS)))


def holdout(player_id: str = "player_id"):
    """Players kept out of training: ids divisible by 5."""
    return F.pmod(F.col(player_id), F.lit(5)) == 0


def assignment_starts(assignments: DataFrame) -> DataFrame:
    """Distinct (player, start date, arm) of assignments with a player."""
    return (
        assignments.where(F.col("player_id").isNotNull())
        .select("player_id", "test_start_date", "test_group")
        .distinct()
    )


def _daily(df: DataFrame, date_col: str, aggs: list) -> DataFrame:
    return df.where(F.col("player_id").isNotNull() & F.col(date_col).isNotNull()).groupBy(
        "player_id", F.col(date_col).alias("day")
    ).agg(*aggs)


def _before_start(daily: DataFrame, starts: DataFrame) -> DataFrame:
    """Daily rows of each assignment's player dated before its start."""
    keys = starts.select("player_id", "test_start_date").distinct()
    return daily.join(keys, "player_id").where(F.col("day") < F.col("test_start_date"))


def pre_start_features(
    assignments: DataFrame,
    players: DataFrame,
    sessions: DataFrame,
    payments: DataFrame | None = None,
    bonuses: DataFrame | None = None,
) -> DataFrame:
    """One row per distinct (player, start date, arm) with profile and
    pre-start activity features; payments and bonuses are optional."""
    starts = assignment_starts(assignments)
    key = ["player_id", "test_start_date"]

    s_daily = _daily(
        sessions,
        "activity_date",
        [
            F.countDistinct("session_id").alias("n"),
            F.sum("session_minutes").alias("minutes"),
            F.sum("stake_amount").alias("stakes"),
            F.sum("win_amount").alias("winnings"),
        ],
    )
    s = _before_start(s_daily, starts).groupBy(*key).agg(
        F.sum("n").alias("sessions"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("minutes").alias("minutes"),
        F.sum("stakes").alias("stakes"),
        F.sum("winnings").alias("winnings"),
        F.max("day").alias("last_session"),
    )
    out = starts.join(s, key, "left")

    if payments is not None:
        valid = payments.where(F.col("amount") >= 0)
        is_dep = F.col("transaction_type") == F.lit(C.DEPOSIT)
        is_wd = F.col("transaction_type") == F.lit(C.WITHDRAWAL)
        p_daily = _daily(
            valid,
            "transaction_date",
            [
                F.count(F.when(is_dep, F.lit(1))).alias("dn"),
                F.sum(F.when(is_dep, F.col("amount"))).alias("dv"),
                F.count(F.when(is_wd, F.lit(1))).alias("wn"),
                F.sum(F.when(is_wd, F.col("amount"))).alias("wv"),
            ],
        )
        p = _before_start(p_daily, starts).groupBy(*key).agg(
            F.sum("dn").alias("deposits"),
            F.sum("dv").alias("deposit_volume"),
            F.sum("wn").alias("withdrawals"),
            F.sum("wv").alias("withdrawal_volume"),
            F.max(F.when(F.col("dn") > 0, F.col("day"))).alias("last_deposit"),
        )
        out = out.join(p, key, "left")
    else:
        out = out.select(
            "*",
            *[F.lit(None).cast("double").alias(c) for c in ("deposits", "deposit_volume", "withdrawals")],
            F.lit(None).cast("double").alias("withdrawal_volume"),
            F.lit(None).cast("date").alias("last_deposit"),
        )

    if bonuses is not None:
        redeemed = bonuses.where(F.col("bonus_status") == F.lit(C.REDEEMED))
        b_daily = _daily(
            redeemed, "bonus_date", [F.count(F.lit(1)).alias("bn"), F.sum("bonus_amount").alias("bc")]
        )
        b = _before_start(b_daily, starts).groupBy(*key).agg(
            F.sum("bn").alias("redeemed_bonuses"), F.sum("bc").alias("bonus_cost")
        )
        out = out.join(b, key, "left")
    else:
        out = out.select(
            "*", F.lit(None).cast("double").alias("redeemed_bonuses"), F.lit(None).cast("double").alias("bonus_cost")
        )

    profile = players.where(F.col("player_id").isNotNull()).groupBy("player_id").agg(
        F.min("registration_date").alias("registration_date"),
        *[F.min(c).alias(c) for c in PROFILE_COLUMNS],
    )
    out = out.join(profile, "player_id", "left")

    return out.select(
        "player_id",
        "test_start_date",
        "test_group",
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in PROFILE_COLUMNS],
        F.coalesce((F.col("test_group") == F.lit(C.VARIANT)).cast("double"), F.lit(0.0)).alias("is_variant"),
        F.coalesce(_days_before(F.col("registration_date")).cast("double"), F.lit(0.0)).alias("tenure_days"),
        _zero("sessions").alias("sessions"),
        _zero("active_days").alias("active_days"),
        _zero("minutes").alias("minutes"),
        _log_money("stakes").alias("log_stakes"),
        _log_money("winnings").alias("log_winnings"),
        _gap("last_session").alias("days_since_last_session"),
        F.col("last_session").isNull().cast("double").alias("never_played"),
        _zero("deposits").alias("deposits"),
        _log_money("deposit_volume").alias("log_deposit_volume"),
        _zero("withdrawals").alias("withdrawals"),
        _log_money("withdrawal_volume").alias("log_withdrawal_volume"),
        _gap("last_deposit").alias("days_since_last_deposit"),
        F.col("last_deposit").isNull().cast("double").alias("never_deposited"),
        _zero("redeemed_bonuses").alias("redeemed_bonuses"),
        _log_money("bonus_cost").alias("log_bonus_cost"),
    )


def labelled(features: DataFrame, assignments: DataFrame, label: str) -> DataFrame:
    """Features joined to the assignment's label (as 0/1 double); rows with a
    null label are dropped and repeated assignment rows count once."""
    labels = (
        assignments.where(F.col(label).isNotNull())
        .select("player_id", "test_start_date", "test_group", F.col(label).cast("double").alias("label"))
        .distinct()
    )
    keys = ["player_id", "test_start_date", "test_group"]
    same = [features[k].eqNullSafe(labels[k]) for k in keys]
    return features.join(labels, same[0] & same[1] & same[2]).select(features["*"], labels["label"])


def classifier(numeric: list[str] = NUMERIC_FEATURES, learner: Estimator | None = None) -> Pipeline:
    """Profile categories one-hot encoded (unseen values get their own slot),
    numeric features standardised, then ``learner``, by default a regularised
    logistic regression."""
    idx = [f"{c}_idx" for c in PROFILE_COLUMNS]
    vec = [f"{c}_vec" for c in PROFILE_COLUMNS]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=PROFILE_COLUMNS, outputCols=idx, handleInvalid="keep"),
            OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"),
            VectorAssembler(inputCols=numeric, outputCol="numeric"),
            StandardScaler(inputCol="numeric", outputCol="numeric_scaled", withMean=True, withStd=True),
            VectorAssembler(inputCols=["numeric_scaled", *vec], outputCol="features"),
            learner or LogisticRegression(regParam=0.01, maxIter=100),
        ]
    )


def positive_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``score``, the model's probability of label 1."""
    scored = model.transform(rows)
    return scored.withColumn("score", vector_to_array("probability")[1])


def written_once(df: DataFrame, path: str) -> DataFrame:
    """``df`` stored at ``path`` and read back, so that fitting and scoring,
    which read it many times, do not compute it again."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def train_and_score_holdout(features: DataFrame, assignments: DataFrame, label: str, root: str) -> DataFrame:
    """Fit on players outside the hold-out, save the fitted pipeline below
    ``root``, load it back and score every held-out player with a label: one
    row per player (the mean score over their assignments)."""
    rows = written_once(labelled(features, assignments, label), f"{root}/rows")
    classifier().fit(rows.where(~holdout())).save(f"{root}/model")
    model = PipelineModel.load(f"{root}/model")
    return (
        positive_probability(model, rows.where(holdout()))
        .groupBy("player_id")
        .agg(F.avg("score").alias("score"))
    )


def uplift_scores(features: DataFrame, assignments: DataFrame, root: str, label: str = "deposit_converted") -> DataFrame:
    """Two-model uplift: one conversion model per arm, each saved below
    ``root``; a player's uplift is the Variant model's probability minus the
    Control model's, both computed on the player's own features with the arm
    indicator left out.

    The models learn from players outside the hold-out only.  One row per
    assigned player; ``held_out`` tells those whose uplift can be compared with
    what they did.
    """
    numeric = [c for c in NUMERIC_FEATURES if c != "is_variant"]
    features = written_once(features, f"{root}/features")
    rows = written_once(labelled(features, assignments, label).where(~holdout()), f"{root}/rows")
    scored = features
    for arm in (C.CONTROL, C.VARIANT):
        path = f"{root}/{arm.lower()}"
        classifier(numeric, LogisticRegression(regParam=0.1, maxIter=100)).fit(rows.where(F.col("test_group") == arm)).save(path)
        scored = positive_probability(PipelineModel.load(path), scored).select(
            *features.columns, *[c for c in (C.CONTROL,) if c in scored.columns], F.col("score").alias(arm)
        )
    return scored.groupBy("player_id").agg(
        F.max("test_group").alias("test_group"),
        F.avg(C.CONTROL).alias("p_convert_control"),
        F.avg(C.VARIANT).alias("p_convert_variant"),
        F.avg(F.col(C.VARIANT) - F.col(C.CONTROL)).alias("uplift"),
        F.first(holdout()).alias("held_out"),
    )


# Facts that one task sums up by player and day, a few hundred bytes each.
FACTS_PER_TASK = 250_000
FORECAST_FEATURES = [
    "days_since_last_session",
    "active_days_7",
    "active_days_14",
    "active_days_30",
    "active_days",
    "sessions",
    "log_stakes",
    "log_winnings",
    "deposits",
    "log_deposit_volume",
    "redeemed_bonuses",
    "tenure_days",
]


def activity_snapshots(
    players: DataFrame, sessions: DataFrame, payments: DataFrame, bonuses: DataFrame, days: list[dt.date], back: int, ahead: int
) -> DataFrame:
    """Players as they were at the start of each of ``days``: one row per day
    and player with a session in the ``back`` days before it.

    Features come from these ``back`` days.  ``label`` is 1 if no session
    followed within ``ahead`` days, so it is known only where the facts reach
    that far.  Facts are summed by player and day before they meet the days.
    They are dealt out by player once, to more tasks the more there are, so that
    the sums a task holds do not grow with the tables.
    """
    played = F.col("activity_date").alias("date")
    facts = {
        "sessions": sessions.select("player_id", played, "stake_amount", "win_amount"),
        "deposits": payments.where((F.col("transaction_type") == C.DEPOSIT) & (F.col("amount") >= 0)).select(
            "player_id", F.col("transaction_date").alias("date"), F.col("amount").alias("deposit")
        ),
        "bonuses": bonuses.where(F.col("bonus_status") == C.REDEEMED).select("player_id", F.col("bonus_date").alias("date")),
    }
    rows = None
    for kind, df in facts.items():
        df = df.withColumn("kind", F.lit(kind))
        rows = df if rows is None else rows.unionByName(df, allowMissingColumns=True)

    def of(kind: str) -> Column:
        return F.count(F.when(F.col("kind") == kind, 1))

    rows = rows.where(F.col("player_id").isNotNull() & F.col("date").isNotNull())
    daily = (
        rows.repartition(rows.count() // FACTS_PER_TASK + 1, "player_id")
        .groupBy("player_id", "date")
        .agg(
            *[of(kind).alias(kind) for kind in facts],
            *[F.sum(c).alias(c) for c in ("stake_amount", "win_amount", "deposit")],
        )
    )
    gap = F.datediff("day", "date")
    known = daily.withColumn("day", F.explode(F.array(*[F.lit(d) for d in days]))).withColumn("gap", gap)
    past, active = F.col("gap").between(1, back), F.col("sessions") > 0

    def total(c: str) -> Column:
        return F.coalesce(F.sum(F.when(past, F.col(c))).cast("double"), F.lit(0.0))

    def active_days(within: int) -> Column:
        return F.count(F.when(active & F.col("gap").between(1, within), 1)).cast("double")

    snapshots = (
        known.where(F.col("gap").between(1 - ahead, back))
        .groupBy("player_id", "day")
        .agg(
            F.min(F.when(past & active, F.col("gap"))).cast("double").alias("days_since_last_session"),
            *[active_days(n).alias(f"active_days_{n}") for n in (7, 14, 30)],
            active_days(back).alias("active_days"),
            total("sessions").alias("sessions"),
            F.log1p(total("stake_amount")).alias("log_stakes"),
            F.log1p(total("win_amount")).alias("log_winnings"),
            total("deposits").alias("deposits"),
            F.log1p(total("deposit")).alias("log_deposit_volume"),
            total("bonuses").alias("redeemed_bonuses"),
            (F.count(F.when(active & (F.col("gap") <= 0), 1)) == 0).cast("double").alias("label"),
        )
        .where(F.col("days_since_last_session").isNotNull())
    )
    profile = players.select("player_id", "registration_date", *[F.coalesce(c, F.lit("unknown")).alias(c) for c in PROFILE_COLUMNS])
    tenure = F.greatest(F.datediff("day", "registration_date"), F.lit(0)).cast("double")
    return snapshots.join(profile, "player_id").withColumn("tenure_days", F.coalesce(tenure, F.lit(0.0))).drop("registration_date")


def churn_risk_forecast(
    players: DataFrame,
    sessions: DataFrame,
    payments: DataFrame,
    bonuses: DataFrame,
    root: str,
    w: ReportWindow = Q1_2026,
    periods: int = 3,
) -> DataFrame:
    """How likely each player active this quarter is to be at churn risk at the
    reference date, forecast ``churn_days`` - 1 days before it.

    The model learns from ``periods`` earlier days, each followed by as many
    known days as are forecast.  Nothing dated on or after the day of the
    forecast is read.  Where the past has no player of either kind, all scores
    are one half.
    """
    ahead = w.churn_days - 1
    today = w.as_of - dt.timedelta(days=ahead)
    back = (today - w.start).days
    days = [today - dt.timedelta(days=ahead * n) for n in range(periods + 1)]

    def past(df: DataFrame, date: str) -> DataFrame:
        return df.where((F.col(date) >= F.lit(days[-1] - dt.timedelta(days=back))) & (F.col(date) < F.lit(today)))

    facts = past(sessions, "activity_date"), past(payments, "transaction_date"), past(bonuses, "bonus_date")
    rows = written_once(activity_snapshots(players, *facts, days, back, ahead), f"{root}/rows")
    learned, now = rows.where(F.col("day") < F.lit(today)), rows.where(F.col("day") == F.lit(today))
    if learned.select("label").distinct().count() < 2:
        return now.select("player_id", F.lit(0.5).alias("score"))
    forest = RandomForestClassifier(numTrees=60, maxDepth=6, minInstancesPerNode=20, seed=1)
    classifier(FORECAST_FEATURES, forest).fit(learned).save(f"{root}/model")
    return positive_probability(PipelineModel.load(f"{root}/model"), now).select("player_id", "score")
