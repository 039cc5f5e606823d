"""Data-quality checks.

Each check reads whole tables, with no report window unless it is about the
window, and returns its offenders; an empty result is a pass.  Checks only
report: they never filter what the reports read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerpulse import config as C
from playerpulse.config import Q1_2026, ReportWindow
from playerpulse.functions.rules import outside_window
from playerpulse.schemas import PRIMARY_KEYS, TEXT_LIMITS


def duplicate_keys(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Key values held by two or more rows, with their row counts (a null key
    is one value)."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("duplicate_count"))
        .where(F.col("duplicate_count") > 1)
        .orderBy(F.col("duplicate_count").desc(), F.col(key).asc_nulls_last())
    )


def missing_values(df: DataFrame, col: str = "player_id") -> DataFrame:
    """Rows whose ``col`` is null."""
    return df.where(F.col(col).isNull())


def negative_values(df: DataFrame, col: str = "amount") -> DataFrame:
    """Rows whose ``col`` is below zero (null is not reported)."""
    return df.where(F.col(col) < 0)


def out_of_window(df: DataFrame, w: ReportWindow = Q1_2026, col: str = "transaction_date") -> DataFrame:
    """Rows dated outside the window (a null date is not reported)."""
    return df.where(outside_window(col, w))


def orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Rows of ``child`` whose ``key`` is null or matches no ``parent`` row,
    with the child's columns in their stored order."""
    return child.join(parent.select(key), key, "left_anti").select(*child.columns)


def dq_orphan_sessions(sessions: DataFrame, players: DataFrame) -> DataFrame:
    """Sessions whose player is null or unknown."""
    return orphans(sessions, players, "player_id")


def dq_orphan_bonuses(bonuses: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Bonuses whose campaign is null or unknown."""
    return orphans(bonuses, campaigns, "campaign_id")


def dq_orphan_transactions(payments: DataFrame, players: DataFrame) -> DataFrame:
    """Payments whose non-null player is unknown."""
    return orphans(payments.where(F.col("player_id").isNotNull()), players, "player_id")


def dq_bonus_outside_campaign_dates(bonuses: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Bonuses of a known campaign issued before it started or after it ended.
    A null end means open-ended and a null start has no lower bound."""
    dim = campaigns.select(
        "campaign_id", F.col("start_date").alias("campaign_start"), F.col("end_date").alias("campaign_end")
    )
    d = F.col("bonus_date")
    early = F.col("campaign_start").isNotNull() & (d < F.col("campaign_start"))
    late = F.col("campaign_end").isNotNull() & (d > F.col("campaign_end"))
    return (
        bonuses.where(d.isNotNull())
        .join(dim, "campaign_id", "inner")
        .where(early | late)
        .select(*bonuses.columns, "campaign_start", "campaign_end")
    )


def dq_sessions_before_registration(sessions: DataFrame, players: DataFrame) -> DataFrame:
    """Sessions dated before their player's registration date."""
    reg = players.where(F.col("registration_date").isNotNull()).select("player_id", "registration_date")
    return (
        sessions.join(reg, "player_id", "inner")
        .where(F.col("activity_date") < F.col("registration_date"))
        .select(*sessions.columns, "registration_date")
    )


def dq_duplicate_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Values of each declared primary key held by two or more rows, with the
    number of rows and of distinct full rows among them (1 means all copies).

    Rows are compared by a digest of 128 bits over all columns, so that only keys
    and digests are shuffled.  They are first collapsed to distinct versions of a
    key.
    """

    def digest(df: DataFrame, seed: int) -> Column:
        # Hashes pass over nulls, so where they are counts too.
        nulls = F.concat(*(F.col(c).isNull().cast("int").cast("string") for c in df.columns))
        return F.xxhash64(F.lit(seed), nulls, *df.columns)

    parts = []
    for name, key in PRIMARY_KEYS.items():
        df = tables[name]
        versions = df.groupBy(key, digest(df, 1), digest(df, 2)).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            versions.groupBy(F.col(key).cast("bigint").alias("key_value"))
            .agg(F.sum("_n").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("row_count") > 1)
            .select(F.lit(name).alias("table_name"), "key_value", "row_count", "distinct_rows")
        )
    return reduce(DataFrame.unionByName, parts)


# Exact values each category column is expected to hold.
EXPECTED_CATEGORIES = {
    ("payment_txns", "transaction_type"): (C.DEPOSIT, C.WITHDRAWAL),
    ("bonuses", "bonus_status"): C.BONUS_STATUSES,
    ("ab_test_assignments", "test_group"): (C.CONTROL, C.VARIANT),
}


def dq_unknown_categories(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per category value outside its exact expected spellings; null is
    one value."""
    parts = []
    for (table, col), expected in EXPECTED_CATEGORIES.items():
        c = F.col(col)
        parts.append(
            tables[table]
            .where(c.isNull() | ~c.isin(*expected))
            .groupBy(c.alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "value", "rows")
        )
    return reduce(DataFrame.unionByName, parts)


def dq_oversized_text(tables: dict[str, DataFrame]) -> DataFrame:
    """Text columns holding values longer (in characters) than the declared
    maximum, with the offending row count and longest length.  Each table is
    scanned once for all its text columns."""
    parts = []
    for table, limits in TEXT_LIMITS.items():
        aggs = []
        for col, limit in limits.items():
            n = F.length(F.col(col))
            aggs.append(F.count(F.when(n > limit, 1)).alias(f"n__{col}"))
            aggs.append(F.max(F.when(n > limit, n)).alias(f"m__{col}"))
        wide = tables[table].agg(*aggs)
        stack = ", ".join(f"'{col}', `n__{col}`, `m__{col}`" for col in limits)
        parts.append(
            wide.selectExpr(f"stack({len(limits)}, {stack}) as (column_name, offending_rows, max_length)")
            .where(F.col("offending_rows") > 0)
            .select(
                F.lit(table).alias("table_name"),
                "column_name",
                F.col("offending_rows").cast("bigint"),
                F.col("max_length").cast("int"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


# The six source checks, in the order they are reported.
SOURCE_CHECKS = (
    "duplicate_transaction_ids",
    "missing_transaction_player",
    "negative_transaction_amount",
    "out_of_window_transaction",
    "orphan_session",
    "orphan_bonus",
)


def source_check_offenders(
    payments: DataFrame,
    sessions: DataFrame,
    players: DataFrame,
    bonuses: DataFrame,
    campaigns: DataFrame,
    w: ReportWindow = Q1_2026,
) -> dict[str, DataFrame]:
    """Offending rows of each of the six source checks, by check name."""
    return {
        "duplicate_transaction_ids": duplicate_keys(payments, "transaction_id"),
        "missing_transaction_player": missing_values(payments, "player_id"),
        "negative_transaction_amount": negative_values(payments, "amount"),
        "out_of_window_transaction": out_of_window(payments, w, "transaction_date"),
        "orphan_session": dq_orphan_sessions(sessions, players),
        "orphan_bonus": dq_orphan_bonuses(bonuses, campaigns),
    }


def dq_summary(offenders: dict[str, DataFrame]) -> DataFrame:
    """One row per source check: offender count and whether it passed.  The
    duplicate-id check counts distinct ids, the others count rows."""
    parts = [
        offenders[name].agg(F.count(F.lit(1)).alias("offending_rows")).select(
            F.lit(i).alias("_order"), F.lit(name).alias("check_name"), "offending_rows"
        )
        for i, name in enumerate(SOURCE_CHECKS)
    ]
    return (
        reduce(DataFrame.unionByName, parts)
        .orderBy("_order")
        .select("check_name", "offending_rows", (F.col("offending_rows") == 0).alias("passed"))
    )


# Reference SQL (DuckDB) stating what each check returns.
DQ_DUPLICATE_TRANSACTION_IDS_SQL = """
SELECT transaction_id, COUNT(*)::BIGINT AS duplicate_count
FROM payment_txns GROUP BY transaction_id HAVING COUNT(*) > 1
"""
DQ_MISSING_TRANSACTION_PLAYER_SQL = "SELECT * FROM payment_txns WHERE player_id IS NULL"
DQ_NEGATIVE_TRANSACTIONS_SQL = "SELECT * FROM payment_txns WHERE amount < 0"
DQ_OUT_OF_WINDOW_TRANSACTIONS_SQL = """
SELECT * FROM payment_txns
WHERE transaction_date < DATE '2026-01-01' OR transaction_date >= DATE '2026-04-01'
"""
DQ_ORPHAN_SESSIONS_SQL = """
SELECT s.* FROM play_sessions s
WHERE NOT EXISTS (SELECT 1 FROM players p WHERE p.player_id = s.player_id)
"""
DQ_ORPHAN_BONUSES_SQL = """
SELECT b.* FROM bonuses b
WHERE NOT EXISTS (SELECT 1 FROM campaigns c WHERE c.campaign_id = b.campaign_id)
"""
DQ_ORPHAN_TRANSACTIONS_SQL = """
SELECT t.* FROM payment_txns t
WHERE t.player_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM players p WHERE p.player_id = t.player_id)
"""
DQ_BONUS_OUTSIDE_CAMPAIGN_DATES_SQL = """
SELECT b.*, c.start_date AS campaign_start, c.end_date AS campaign_end
FROM bonuses b JOIN campaigns c ON b.campaign_id = c.campaign_id
WHERE b.bonus_date IS NOT NULL
  AND ((c.start_date IS NOT NULL AND b.bonus_date < c.start_date)
       OR (c.end_date IS NOT NULL AND b.bonus_date > c.end_date))
"""
DQ_SESSIONS_BEFORE_REGISTRATION_SQL = """
SELECT s.*, p.registration_date
FROM play_sessions s JOIN players p ON s.player_id = p.player_id
WHERE p.registration_date IS NOT NULL AND s.activity_date < p.registration_date
"""
DQ_DUPLICATE_PRIMARY_KEYS_SQL = """
SELECT 'players' AS table_name, player_id AS key_value, COUNT(*)::BIGINT AS row_count,
       COUNT(DISTINCT players)::BIGINT AS distinct_rows
FROM players GROUP BY player_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'play_sessions', session_id, COUNT(*)::BIGINT, COUNT(DISTINCT play_sessions)::BIGINT
FROM play_sessions GROUP BY session_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'campaigns', campaign_id, COUNT(*)::BIGINT, COUNT(DISTINCT campaigns)::BIGINT
FROM campaigns GROUP BY campaign_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'bonuses', bonus_id, COUNT(*)::BIGINT, COUNT(DISTINCT bonuses)::BIGINT
FROM bonuses GROUP BY bonus_id HAVING COUNT(*) > 1
"""
DQ_UNKNOWN_CATEGORIES_SQL = """
SELECT 'payment_txns' AS table_name, 'transaction_type' AS column_name, transaction_type AS value,
       COUNT(*)::BIGINT AS rows
FROM payment_txns
WHERE transaction_type IS NULL OR transaction_type NOT IN ('deposit', 'withdrawal')
GROUP BY transaction_type
UNION ALL
SELECT 'bonuses', 'bonus_status', bonus_status, COUNT(*)::BIGINT FROM bonuses
WHERE bonus_status IS NULL OR bonus_status NOT IN ('Redeemed', 'Expired', 'Cancelled')
GROUP BY bonus_status
UNION ALL
SELECT 'ab_test_assignments', 'test_group', test_group, COUNT(*)::BIGINT FROM ab_test_assignments
WHERE test_group IS NULL OR test_group NOT IN ('Control', 'Variant')
GROUP BY test_group
"""


def _oversized_sql() -> str:
    parts = [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*)::BIGINT AS offending_rows, "
        f"MAX(length({c}))::INTEGER AS max_length FROM {t} WHERE length({c}) > {n} HAVING COUNT(*) > 0"
        for t, limits in TEXT_LIMITS.items()
        for c, n in limits.items()
    ]
    return "\nUNION ALL\n".join(parts)


DQ_OVERSIZED_TEXT_SQL = _oversized_sql()

DQ_SUMMARY_SQL = """
WITH c AS (
    SELECT 1 AS o, 'duplicate_transaction_ids' AS check_name,
           (SELECT COUNT(*) FROM (SELECT transaction_id FROM payment_txns GROUP BY transaction_id
                                  HAVING COUNT(*) > 1)) AS n
    UNION ALL SELECT 2, 'missing_transaction_player', (SELECT COUNT(*) FROM payment_txns WHERE player_id IS NULL)
    UNION ALL SELECT 3, 'negative_transaction_amount', (SELECT COUNT(*) FROM payment_txns WHERE amount < 0)
    UNION ALL SELECT 4, 'out_of_window_transaction',
           (SELECT COUNT(*) FROM payment_txns
            WHERE transaction_date < DATE '2026-01-01' OR transaction_date >= DATE '2026-04-01')
    UNION ALL SELECT 5, 'orphan_session',
           (SELECT COUNT(*) FROM play_sessions s
            WHERE NOT EXISTS (SELECT 1 FROM players p WHERE p.player_id = s.player_id))
    UNION ALL SELECT 6, 'orphan_bonus',
           (SELECT COUNT(*) FROM bonuses b
            WHERE NOT EXISTS (SELECT 1 FROM campaigns x WHERE x.campaign_id = b.campaign_id))
)
SELECT check_name, n::BIGINT AS offending_rows, n = 0 AS passed FROM c ORDER BY o
"""
