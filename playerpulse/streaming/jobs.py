"""Stream jobs over arriving sessions and payments.

Each job reads its feeds with Structured Streaming, keeps its progress and state
in a checkpoint folder, and writes plain tables below ``folder``.  A micro-batch
repeated after a stop writes the same rows in the same place.  Running a job again
with the same checkpoint continues where the last run stopped.

State holds totals for each player, month, day or hour, and the keys that must
count once.  Batches add to it, so their cost doesn't grow with history, and no
row is dropped for being late.

All of them run with ``availableNow`` triggers (consume what has arrived, then
stop), which is how a scheduled streaming job runs; the same writers work
unchanged with a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from playerpulse import config as C
from playerpulse.config import NORMAL, Q1_2026, ReportWindow
from playerpulse.functions.rules import in_window, money, month_of, outside_window, ratio2, utc_midnight_micros, zero_money
from playerpulse.operators import kpis
from playerpulse.operators.payments import RECORD_COLUMNS
from playerpulse.operators.rollups import bonus_rollup, bonuses_in_window, redeemed_cost, valid_payments
from playerpulse.sources.store import read_if_written, replace_partitions, write_table
from playerpulse.streaming.feeds import ChangeLog, cached, read_feed, run_available

# Arrival files per micro-batch.  Bigger batches amortise the fixed cost of a
# batch (commit files, small joins); on a cluster this is sized so a batch is
# a few waves of executor tasks.
FILES_PER_TRIGGER = 32
# Days after the start of its activity date within which a session row must
# arrive to count in daily GGR.
GGR_LATENESS_DAYS = 3
# Hours after the start of its business date after which the feed monitor
# calls a row late.
FEED_LATE_HOURS = 48


# -- KPI tables kept current from both feeds ---------------------------------
def _side_by_side(parts: list[tuple[DataFrame, dict[str, Column]]], key: str, totals: dict[str, Callable]) -> DataFrame:
    """Rows of several streams added up by ``key``.  Each part names the totals it
    adds to; it leaves the others alone."""
    rows = [df.select(key, *(given.get(name, F.lit(None)).alias(name) for name in totals)) for df, given in parts]
    return reduce(DataFrame.unionByName, rows).groupBy(key).agg(*(add(name).alias(name) for name, add in totals.items()))


def _count(name: str) -> Column:
    return F.sum(name).cast("bigint")


def _money(name: str) -> Column:
    return money(F.sum(name))


def player_totals(sessions: DataFrame, payments: DataFrame, w: ReportWindow) -> DataFrame:
    """The session and cash-flow columns of the player KPI table, for players who
    have any.  Works on streams and tables."""
    played = sessions.where(in_window("activity_date", w) & F.col("player_id").isNotNull())
    paid, one = valid_payments(payments, w), F.lit(1)
    is_deposit, is_withdrawal = (F.col("transaction_type") == kind for kind in (C.DEPOSIT, C.WITHDRAWAL))
    amounts = {
        "first_activity_date": F.col("activity_date"),
        "last_activity_date": F.col("activity_date"),
        "total_session_minutes": F.col("session_minutes"),
        "total_stakes": F.col("stake_amount"),
        "total_winnings": F.col("win_amount"),
        "ggr": F.col("stake_amount") - F.col("win_amount"),
    }
    cash = {
        "deposit_volume": F.when(is_deposit, F.col("amount")),
        "withdrawal_volume": F.when(is_withdrawal, F.col("amount")),
        "deposit_count": F.when(is_deposit, one),
        "withdrawal_count": F.when(is_withdrawal, one),
    }
    parts = [
        (played.dropDuplicates(["player_id", "session_id"]), {"total_sessions": one}),
        (played.dropDuplicates(["player_id", "activity_date"]), {"active_days": one}),
        (played, amounts),
        (paid, cash),
    ]
    totals = {"total_sessions": _count, "active_days": _count, "first_activity_date": F.min, "last_activity_date": F.max}
    totals |= {"total_session_minutes": _count, "total_stakes": _money, "total_winnings": _money, "ggr": _money}
    totals |= {"deposit_volume": _money, "withdrawal_volume": _money, "deposit_count": _count, "withdrawal_count": _count}
    return _side_by_side(parts, "player_id", totals)


def stream_player_kpis(
    spark: SparkSession,
    feeds: dict[str, str],
    players: DataFrame,
    bonuses: DataFrame,
    folder: str,
    checkpoint: str,
    w: ReportWindow = Q1_2026,
    files_per_trigger: int = FILES_PER_TRIGGER,
    on_change: Callable[[DataFrame, int], None] | None = None,
) -> DataFrame:
    """Keep the per-player KPI table current as sessions and payments arrive.

    The checkpoint holds totals for each player.  A micro-batch writes the new KPI
    rows of the players it has rows of; ``on_change`` gets them as stored, with the
    number of the batch.  The table starts with all players, from batch -1.
    Players and their bonus costs are worked out once a run and kept on disk for it.
    """
    table = ChangeLog(f"{folder}/player_kpis", ["player_id"])
    costs = bonus_rollup(bonuses, w).where(F.col("player_id").isNotNull())
    known = players.select(*kpis.PLAYER_COLUMNS).join(costs, "player_id", "left").persist(StorageLevel.DISK_ONLY)
    sessions, payments = (read_feed(spark, feeds[t], t, files_per_trigger) for t in ("play_sessions", "payment_txns"))
    totals = player_totals(sessions, payments, w)

    def upsert(batch: DataFrame, number: int) -> None:
        changed = kpis.finish_player_kpis(known.join(batch, "player_id"), w)
        table.add(changed, number)
        if on_change:
            stored = table.added(spark, number)
            on_change(changed.limit(0) if stored is None else stored, number)

    try:
        if table.added(spark, -1) is None:
            nothing = spark.createDataFrame([], totals.schema)
            table.add(kpis.finish_player_kpis(known.join(nothing, "player_id", "left"), w), -1)
        run_available(totals.writeStream.outputMode("update").foreachBatch(cached(upsert)), checkpoint)
    finally:
        known.unpersist()
    return table.latest(spark)


def stream_abuse_alerts(
    spark: SparkSession,
    feeds: dict[str, str],
    players: DataFrame,
    bonuses: DataFrame,
    folder: str,
    checkpoint: str,
    w: ReportWindow = Q1_2026,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Track bonus-abuse flags as data arrives.

    The player KPI table is kept current as in ``stream_player_kpis``.  Each
    micro-batch stores the players flagged after it in ``flagged``, starting from
    those of the batch before, and a record for every changed flag in
    ``abuse_flag_changes``.  Returns the players whose current flag is not normal.
    """
    flagged, changes, batch = f"{folder}/flagged", f"{folder}/abuse_flag_changes", ChangeLog.BATCH
    schema = "player_id long, bonus_abuse_flag string"

    def before(number: int) -> DataFrame:
        """Players flagged before a batch; at first those whom bonuses alone flag."""
        if number:
            return spark.read.schema(schema).parquet(f"{flagged}/{batch}={number - 1}")
        first = spark.read.parquet(f"{folder}/player_kpis/{batch}=-1")
        return first.where(F.col("bonus_abuse_flag") != NORMAL).select("player_id", "bonus_abuse_flag")

    def store(flags: DataFrame, number: int) -> None:
        write_table(flags.where(F.col("bonus_abuse_flag") != NORMAL).drop("previous_flag"), f"{flagged}/{batch}={number}")
        new = flags.where(F.col("bonus_abuse_flag") != F.col("previous_flag"))
        replace_partitions(new.withColumn(batch, F.lit(number)), changes, batch)

    def compare(changed: DataFrame, number: int) -> None:
        was = before(number)
        now = changed.select("player_id", F.col("bonus_abuse_flag").alias("flag"))
        flag = F.coalesce("flag", "bonus_abuse_flag")
        previous = F.coalesce("bonus_abuse_flag", F.lit(NORMAL))
        either = was.join(now, "player_id", "full_outer").where((flag != NORMAL) | (previous != NORMAL))
        cached(store)(either.select("player_id", flag.alias("bonus_abuse_flag"), previous.alias("previous_flag")), number)

    stream_player_kpis(spark, feeds, players, bonuses, folder, checkpoint, w, files_per_trigger, compare)
    latest = ChangeLog(f"{folder}/player_kpis", ["player_id"]).latest(spark, "player_id", "bonus_abuse_flag")
    return latest.where(F.col("bonus_abuse_flag") != NORMAL)


def month_totals(sessions: DataFrame, payments: DataFrame, w: ReportWindow) -> DataFrame:
    """The session and cash-flow columns of the monthly KPI table, and the number
    of session rows.  Works on streams and tables."""
    played = sessions.where(in_window("activity_date", w)).withColumn("month", month_of("activity_date"))
    paid, one = valid_payments(payments, w).withColumn("month", month_of("transaction_date")), F.lit(1)
    amounts = {"rows": one, "stakes": F.col("stake_amount"), "winnings": F.col("win_amount"), "ggr": F.col("stake_amount") - F.col("win_amount")}
    cash = {name: F.when(F.col("transaction_type") == kind, F.col("amount")) for name, kind in (("deposits", C.DEPOSIT), ("withdrawals", C.WITHDRAWAL))}
    parts = [
        (played.where(F.col("player_id").isNotNull()).dropDuplicates(["month", "player_id"]), {"active_players": one}),
        (played.dropDuplicates(["month", "session_id"]), {"sessions": one}),
        (played, amounts),
        (paid, cash),
    ]
    totals = {"rows": _count, "active_players": _count, "sessions": _count, "stakes": _money, "winnings": _money}
    return _side_by_side(parts, "month", totals | {"ggr": _money, "deposits": _money, "withdrawals": _money})


def stream_monthly_kpis(
    spark: SparkSession,
    feeds: dict[str, str],
    bonuses: DataFrame,
    folder: str,
    checkpoint: str,
    w: ReportWindow = Q1_2026,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Keep the monthly KPI table current; a late row updates the month of its own
    business date, however late it is, and only the months a batch has rows of
    are written.  The bonus costs of the months are added up once a run."""
    path, zero = f"{folder}/monthly_kpis", money(zero_money())
    costs = bonuses_in_window(bonuses, w).groupBy(month_of("bonus_date").alias("month")).agg(redeemed_cost().alias("bonus_cost")).persist()

    def upsert(batch: DataFrame, number: int) -> None:
        cost = F.coalesce("bonus_cost", zero)
        rows = batch.where("rows > 0").join(costs, "month", "left").select(
            F.date_format("month", "yyyy-MM").alias("stored_month"),
            "month",
            F.coalesce("active_players", F.lit(0)).alias("active_players"),
            *("sessions", "stakes", "winnings", "ggr"),
            cost.alias("bonus_cost"),
            money(F.col("ggr") - cost).alias("ngr"),
            *(F.coalesce(c, zero).alias(c) for c in ("deposits", "withdrawals")),
        )
        replace_partitions(rows, path, "stored_month")

    sessions, payments = (read_feed(spark, feeds[t], t, files_per_trigger) for t in ("play_sessions", "payment_txns"))
    totals = month_totals(sessions, payments, w)
    try:
        run_available(totals.writeStream.outputMode("update").foreachBatch(cached(upsert)), checkpoint)
    finally:
        costs.unpersist()
    return spark.read.parquet(path).drop("stored_month").orderBy("month")


# -- payments ----------------------------------------------------------------
def stream_transactions_dedup(
    spark: SparkSession, feed: str, folder: str, checkpoint: str, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Append the first arrival of every payment record to ``payment_txns_clean``.

    A record is a row's values apart from ``ingested_at`` (nulls equal).  State
    holds the first and latest micro-batch, by its start time, that had each
    record.  A record is new in a batch where both are the same.
    """
    path, now = f"{folder}/payment_txns_clean", F.current_timestamp()
    arrived = read_feed(spark, feed, "payment_txns", files_per_trigger).withColumn("seen", now)
    records = arrived.groupBy(*RECORD_COLUMNS).agg(
        F.min("ingested_at").alias("ingested_at"), F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen")
    )

    def append(batch: DataFrame, number: int) -> None:
        new = batch.where("first_seen = last_seen").select(*RECORD_COLUMNS, "ingested_at")
        replace_partitions(new.withColumn("batch", F.lit(number)), path, "batch")

    run_available(records.writeStream.outputMode("update").foreachBatch(append), checkpoint)
    return spark.read.parquet(path).drop("batch")


def payment_alerts(payments: DataFrame, players: DataFrame, w: ReportWindow = Q1_2026) -> DataFrame:
    """One row per failed row-level check of each payment: the payment's
    columns and ``check_name``.  Works on a stream or a table."""
    known = players.where(F.col("player_id").isNotNull()).select("player_id").distinct()
    known = known.withColumn("_known", F.lit(True))
    checks = F.array(
        F.when(F.col("player_id").isNull(), F.lit("missing_player")),
        F.when(F.col("player_id").isNotNull() & F.col("_known").isNull(), F.lit("unknown_player")),
        F.when(F.col("amount") < 0, F.lit("negative_amount")),
        F.when(outside_window("transaction_date", w), F.lit("out_of_window")),
    )
    cols = payments.columns
    return (
        payments.join(known, "player_id", "left")
        .select(F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("check_name"), *cols)
    )


def stream_dq_alerts(
    spark: SparkSession, feed: str, players: DataFrame, sink: str, checkpoint: str, w: ReportWindow = Q1_2026,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Append an alert per failed check of each arriving payment to the
    Parquet table at ``sink``.

    A stateless stream-static join: players are joined to each micro-batch (a
    broadcast when their size allows, chosen by Spark from table statistics).
    The file sink commits each batch once, so a restart neither loses nor
    repeats alerts.
    """
    alerts = payment_alerts(read_feed(spark, feed, "payment_txns", files_per_trigger), players, w)
    run_available(alerts.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    return spark.read.parquet(sink)


# -- sessions ----------------------------------------------------------------
def on_time_daily_ggr(sessions: DataFrame, lateness_days: int = GGR_LATENESS_DAYS) -> DataFrame:
    """Per activity date: on-time rows, late rows and GGR of the on-time rows
    having both a stake and a win, and the latest arrival.  Works on a stream or
    a table."""
    arrived = F.unix_micros("ingested_at")
    on_time = F.coalesce(arrived < utc_midnight_micros(F.col("activity_date"), lateness_days), F.lit(False))
    both = F.col("stake_amount").isNotNull() & F.col("win_amount").isNotNull()
    return sessions.groupBy("activity_date").agg(
        F.count(F.when(on_time, F.lit(1))).alias("sessions_on_time"),
        F.count(F.when(~on_time, F.lit(1))).alias("late_rows"),
        money(F.sum(F.when(on_time & both, F.col("stake_amount") - F.col("win_amount")))).alias("ggr"),
        F.max("ingested_at").alias("last_arrival"),
    )


def stream_daily_ggr_on_time(
    spark: SparkSession,
    feed: str,
    folder: str,
    checkpoint: str,
    lateness_days: int = GGR_LATENESS_DAYS,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Daily GGR from the session stream, counting only rows that arrive within the
    lateness allowance and reporting how many came late.

    State is one row of totals per day, and ``daily_ggr_on_time`` is rewritten
    from it.  Days whose allowance has passed are also in ``daily_ggr_final``.
    Their on-time figures change only if a file of earlier arrivals is delivered
    after all.
    """

    def write(days: DataFrame, number: int) -> None:
        write_table(days, f"{folder}/daily_ggr_on_time")
        reached = F.lit(days.agg(F.max(F.unix_micros("last_arrival"))).first()[0])
        final = days.where(utc_midnight_micros(F.col("activity_date"), lateness_days) <= reached)
        write_table(final.select("activity_date", "sessions_on_time", "ggr"), f"{folder}/daily_ggr_final")

    daily = on_time_daily_ggr(read_feed(spark, feed, "play_sessions", files_per_trigger), lateness_days)
    run_available(daily.writeStream.outputMode("complete").foreachBatch(cached(write)), checkpoint)
    return spark.read.parquet(f"{folder}/daily_ggr_on_time").select("activity_date", "sessions_on_time", "late_rows", "ggr")


def utc_hour(time: str) -> Column:
    """Start of a timestamp's hour in UTC, whatever the session time zone."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def session_load(sessions: DataFrame) -> DataFrame:
    """Sessions and their minutes per UTC arrival hour and game type, and how many
    ran at once on average if those minutes fell in that hour."""
    totals = sessions.groupBy(utc_hour("ingested_at").alias("arrival_hour"), "game_type").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("session_minutes"), F.lit(0)).cast("bigint").alias("session_minutes"),
    )
    return totals.withColumn("concurrent_load", ratio2(F.col("session_minutes"), F.lit(60)))


def stream_session_minutes_by_hour(
    spark: SparkSession, feed: str, folder: str, checkpoint: str, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Play load per arrival hour and game type, kept current as sessions arrive.

    Copies of a session count once, however far apart they are delivered, so the
    checkpoint keeps the ids seen so far.
    """
    table = ChangeLog(f"{folder}/session_minutes_by_hour", ["arrival_hour", "game_type"])
    sessions = read_feed(spark, feed, "play_sessions", files_per_trigger).dropDuplicates(["session_id"])
    run_available(session_load(sessions).writeStream.outputMode("update").foreachBatch(table.add), checkpoint)
    return table.latest(spark)


def feed_health(
    rows: DataFrame, table_name: str, date_col: str, w: ReportWindow, late_hours: int = FEED_LATE_HOURS
) -> DataFrame:
    """Per-row flags of one feed: arrival hour, late and out of window."""
    late_after = utc_midnight_micros(F.col(date_col)) + F.lit(late_hours * 3_600_000_000)
    return rows.select(
        F.lit(table_name).alias("table_name"),
        utc_hour("ingested_at").alias("arrival_hour"),
        (F.unix_micros("ingested_at") >= late_after).alias("late"),
        outside_window(date_col, w).alias("out_of_window"),
    )


def feed_monitor_counts(flags: DataFrame) -> DataFrame:
    return flags.groupBy("table_name", "arrival_hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("late"), F.lit(1))).alias("late_rows"),
        F.count(F.when(F.col("out_of_window"), F.lit(1))).alias("out_of_window_rows"),
    )


def stream_feed_monitor(
    spark: SparkSession,
    feeds: dict[str, str],
    folder: str,
    checkpoint: str,
    w: ReportWindow = Q1_2026,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Rows received, late rows and out-of-window rows per feed and arrival hour,
    kept in ``feed_monitor`` as the feeds arrive.

    Every row received counts, in whatever order its file comes, so no hour is
    ever closed.  The state is one row per feed and hour.
    """
    table = ChangeLog(f"{folder}/feed_monitor", ["table_name", "arrival_hour"])
    dates = {"play_sessions": "activity_date", "payment_txns": "transaction_date"}
    flags = [feed_health(read_feed(spark, feeds[t], t, files_per_trigger), t, date, w) for t, date in dates.items()]
    counts = feed_monitor_counts(reduce(DataFrame.unionByName, flags))
    run_available(counts.writeStream.outputMode("update").foreachBatch(table.add), checkpoint)
    return table.latest(spark)


# -- what the streams hold once every row has arrived, as DuckDB SQL ----------
DAILY_GGR_ON_TIME_SQL = """
SELECT activity_date,
       count(*) FILTER (WHERE coalesce(ingested_at < (activity_date + 3)::TIMESTAMPTZ, false)) AS sessions_on_time,
       count(*) FILTER (WHERE NOT coalesce(ingested_at < (activity_date + 3)::TIMESTAMPTZ, false)) AS late_rows,
       CAST(sum(stake_amount - win_amount) FILTER (
           WHERE coalesce(ingested_at < (activity_date + 3)::TIMESTAMPTZ, false)
             AND stake_amount IS NOT NULL AND win_amount IS NOT NULL) AS DECIMAL(38,2)) AS ggr
FROM play_sessions
GROUP BY activity_date
"""

FEED_MONITOR_SQL = """
WITH flagged AS (
    SELECT 'play_sessions' AS table_name, ingested_at, activity_date AS d FROM play_sessions
    UNION ALL
    SELECT 'payment_txns', ingested_at, transaction_date FROM payment_txns
)
SELECT table_name,
       date_trunc('hour', ingested_at) AS arrival_hour,
       count(*) AS rows,
       count(*) FILTER (WHERE ingested_at >= d::TIMESTAMPTZ + INTERVAL 48 HOUR) AS late_rows,
       count(*) FILTER (WHERE d < DATE '2026-01-01' OR d >= DATE '2026-04-01') AS out_of_window_rows
FROM flagged
GROUP BY 1, 2
"""

DQ_ALERTS_SQL = """
WITH known AS (SELECT DISTINCT player_id FROM players WHERE player_id IS NOT NULL),
checked AS (
    SELECT p.*, unnest([
        CASE WHEN p.player_id IS NULL THEN 'missing_player' END,
        CASE WHEN p.player_id IS NOT NULL AND k.player_id IS NULL THEN 'unknown_player' END,
        CASE WHEN p.amount < 0 THEN 'negative_amount' END,
        CASE WHEN p.transaction_date < DATE '2026-01-01' OR p.transaction_date >= DATE '2026-04-01'
             THEN 'out_of_window' END
    ]) AS check_name
    FROM payment_txns p LEFT JOIN known k ON p.player_id = k.player_id
)
SELECT check_name, transaction_id, player_id, transaction_date, transaction_type, amount, payment_method,
       notes, ingested_at
FROM checked WHERE check_name IS NOT NULL
"""

SESSION_MINUTES_BY_HOUR_SQL = """
WITH once AS (SELECT DISTINCT session_id, ingested_at, game_type, session_minutes FROM play_sessions)
SELECT date_trunc('hour', ingested_at) AS arrival_hour, game_type, count(*) AS sessions,
       CAST(coalesce(sum(session_minutes), 0) AS BIGINT) AS session_minutes,
       CAST(round(CAST(coalesce(sum(session_minutes), 0) AS DECIMAL(18, 0)) / 60, 2) AS DECIMAL(38, 2)) AS concurrent_load
FROM once
GROUP BY ALL
"""
