"""Declared schemas of the six source tables.

Text columns are ``StringType``; their declared maximum lengths are kept in
``TEXT_LIMITS`` so that quality checks can report values that would not fit
the source system's columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

PLAYERS = T.StructType(
    [
        T.StructField("player_id", T.LongType(), False),
        T.StructField("registration_date", T.DateType()),
        T.StructField("country", T.StringType()),
        T.StructField("acquisition_channel", T.StringType()),
        T.StructField("initial_segment", T.StringType()),
        T.StructField("age_band", T.StringType()),
        T.StructField("account_status", T.StringType()),
    ]
)

PLAY_SESSIONS = T.StructType(
    [
        T.StructField("session_id", T.LongType(), False),
        T.StructField("player_id", T.LongType()),
        T.StructField("activity_date", T.DateType()),
        T.StructField("game_type", T.StringType()),
        T.StructField("session_minutes", T.IntegerType()),
        T.StructField("stake_amount", MONEY),
        T.StructField("win_amount", MONEY),
        T.StructField("ingested_at", T.TimestampType(), False),
    ]
)

PAYMENT_TXNS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType(), False),
        T.StructField("player_id", T.LongType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("payment_method", T.StringType()),
        T.StructField("notes", T.StringType()),
        T.StructField("ingested_at", T.TimestampType(), False),
    ]
)

CAMPAIGNS = T.StructType(
    [
        T.StructField("campaign_id", T.LongType(), False),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("campaign_type", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]
)

BONUSES = T.StructType(
    [
        T.StructField("bonus_id", T.LongType(), False),
        T.StructField("player_id", T.LongType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("bonus_date", T.DateType()),
        T.StructField("bonus_amount", MONEY),
        T.StructField("bonus_status", T.StringType()),
    ]
)

AB_TEST_ASSIGNMENTS = T.StructType(
    [
        T.StructField("player_id", T.LongType(), False),
        T.StructField("test_group", T.StringType()),
        T.StructField("test_start_date", T.DateType(), False),
        T.StructField("deposit_converted", T.IntegerType()),
        T.StructField("retained_14d", T.IntegerType()),
        T.StructField("revenue_14d", MONEY),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "players": PLAYERS,
    "play_sessions": PLAY_SESSIONS,
    "payment_txns": PAYMENT_TXNS,
    "campaigns": CAMPAIGNS,
    "bonuses": BONUSES,
    "ab_test_assignments": AB_TEST_ASSIGNMENTS,
}

# Declared primary keys; the source system never enforced them.
PRIMARY_KEYS = {
    "players": "player_id",
    "play_sessions": "session_id",
    "campaigns": "campaign_id",
    "bonuses": "bonus_id",
}

# Business date of each fact table, used for windows and month partitions.
BUSINESS_DATES = {
    "play_sessions": "activity_date",
    "payment_txns": "transaction_date",
    "bonuses": "bonus_date",
}

# Declared maximum lengths (VARCHAR(n)) of the source text columns.
TEXT_LIMITS = {
    "players": {
        "country": 10,
        "acquisition_channel": 50,
        "initial_segment": 30,
        "age_band": 20,
        "account_status": 30,
    },
    "play_sessions": {"game_type": 50},
    "payment_txns": {"transaction_type": 30, "payment_method": 50, "notes": 255},
    "campaigns": {"campaign_name": 100, "campaign_type": 50},
    "bonuses": {"bonus_status": 30},
    "ab_test_assignments": {"test_group": 20},
}
