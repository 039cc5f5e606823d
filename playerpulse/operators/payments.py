"""Payment cleaning: validity split, de-duplication of re-delivered copies,
and the payment-method mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerpulse import config as C
from playerpulse.config import Q1_2026, ReportWindow
from playerpulse.functions.rules import in_window, money, pct2
from playerpulse.operators.rollups import valid_payments

RECORD_COLUMNS = [
    "transaction_id",
    "player_id",
    "transaction_date",
    "transaction_type",
    "amount",
    "payment_method",
    "notes",
]


def rejection_reason(w: ReportWindow = Q1_2026):
    """Why a payment row is not valid for KPIs, first failing test wins; null
    for a valid row."""
    amount = F.col("amount")
    return (
        F.when(F.col("player_id").isNull(), F.lit("missing_player"))
        .when(amount.isNull() | (amount < 0), F.lit("invalid_amount"))
        .when(~F.coalesce(in_window("transaction_date", w), F.lit(False)), F.lit("invalid_date"))
    )


def split_payments(payments: DataFrame, w: ReportWindow = Q1_2026) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with ``reason``).  Together they are the
    input as a multiset."""
    tagged = payments.withColumn("reason", rejection_reason(w))
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    rejected = tagged.where(F.col("reason").isNotNull())
    return valid, rejected


def dedupe_transactions(payments: DataFrame) -> DataFrame:
    """One row per record, where a record is a row's values apart from
    ``ingested_at`` (nulls equal); each keeps its earliest arrival.

    Grouping on the record's columns compares nulls as equal and is
    idempotent; rows sharing an id but differing elsewhere stay apart.
    """
    return payments.groupBy(*RECORD_COLUMNS).agg(F.min("ingested_at").alias("ingested_at"))


def payment_method_mix(payments: DataFrame, w: ReportWindow = Q1_2026) -> DataFrame:
    """Per payment method (as stored) and type: valid volume, rows, paying
    players and the share of the type's volume."""
    typed = valid_payments(payments, w).where(F.col("transaction_type").isin(C.DEPOSIT, C.WITHDRAWAL))
    out = typed.groupBy("payment_method", "transaction_type").agg(
        money(F.sum("amount")).alias("volume"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("player_id").alias("players"),
    )
    type_total = F.sum("volume").over(Window.partitionBy("transaction_type"))
    return (
        out.withColumn("_total", type_total)
        .select(
            "payment_method",
            "transaction_type",
            "volume",
            "rows",
            "players",
            F.when(F.col("_total") != 0, pct2(F.col("volume"), F.col("_total"), total_is_money=True)).alias(
                "share_pct"
            ),
        )
        .orderBy("transaction_type", F.col("payment_method").asc_nulls_last())
    )


# Reference SQL (DuckDB) stating what the payment jobs return.
DEDUPE_TRANSACTIONS_SQL = """
SELECT transaction_id, player_id, transaction_date, transaction_type, amount, payment_method, notes,
       MIN(ingested_at) AS ingested_at
FROM payment_txns
GROUP BY transaction_id, player_id, transaction_date, transaction_type, amount, payment_method, notes
"""

LOAD_TRANSACTIONS_QUARANTINE_SQL = """
SELECT * FROM (
    SELECT *,
           CASE WHEN player_id IS NULL THEN 'missing_player'
                WHEN amount IS NULL OR amount < 0 THEN 'invalid_amount'
                WHEN transaction_date IS NULL OR transaction_date < DATE '2026-01-01'
                     OR transaction_date >= DATE '2026-04-01' THEN 'invalid_date'
           END AS reason
    FROM payment_txns
) WHERE reason IS NOT NULL
"""


def _mix_sql() -> str:
    from playerpulse.functions.rules import sql_round2

    return f"""
WITH v AS (
    SELECT payment_method, transaction_type, SUM(amount) AS volume, COUNT(*) AS rows,
           COUNT(DISTINCT player_id) AS players
    FROM payment_txns
    WHERE transaction_date >= DATE '2026-01-01' AND transaction_date < DATE '2026-04-01'
      AND player_id IS NOT NULL AND amount >= 0 AND transaction_type IN ('deposit', 'withdrawal')
    GROUP BY payment_method, transaction_type
), t AS (SELECT transaction_type, SUM(volume) AS total FROM v GROUP BY transaction_type)
SELECT v.payment_method, v.transaction_type, CAST(v.volume AS DECIMAL(38,2)) AS volume,
       v.rows::BIGINT AS rows, v.players::BIGINT AS players,
       {sql_round2('100 * CAST(v.volume * 100 AS HUGEINT)', 'CAST(t.total * 100 AS HUGEINT)')} AS share_pct
FROM v JOIN t ON v.transaction_type = t.transaction_type
"""


PAYMENT_METHOD_MIX_SQL = _mix_sql()
