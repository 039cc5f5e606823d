"""Business rules as Spark column expressions.

Each rule is defined once and shared by every report that needs it.  All of
them are built-in expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playerpulse import config as C
from playerpulse.config import ReportWindow

MONEY_SUM = T.DecimalType(38, 2)


def zero_money() -> Column:
    """A money zero, ``decimal(12,2)``."""
    return F.lit(0).cast(T.DecimalType(12, 2))


def in_window(date_col: Column | str, w: ReportWindow) -> Column:
    """``start <= date < end``; a null date is outside."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return (d >= F.lit(w.start)) & (d < F.lit(w.end))


def outside_window(date_col: Column | str, w: ReportWindow) -> Column:
    """``date < start or date >= end``; a null date is neither."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return (d < F.lit(w.start)) | (d >= F.lit(w.end))


def month_of(date_col: Column | str) -> Column:
    """First day of the date's calendar month, as a date."""
    return F.trunc(F.col(date_col) if isinstance(date_col, str) else date_col, "month")


def money(c: Column) -> Column:
    """Money totals are reported as ``decimal(38,2)``."""
    return c.cast(MONEY_SUM)


def ratio2(num: Column, den: Column, den_is_money: bool = False) -> Column:
    """``num / den`` rounded once to two places, half away from zero.

    Both sides are cast to moderate decimal precisions so Spark keeps at least
    twelve fractional digits before the single rounding step; a plain division
    of wide sums would be cut to six digits and rounded twice.  Division by
    zero gives null.
    """
    den_type = "decimal(24,2)" if den_is_money else "decimal(20,0)"
    q = F.try_divide(num.cast("decimal(24,2)"), den.cast(den_type))
    return F.round(q, 2).cast(MONEY_SUM)


def pct2(count: Column, total: Column, total_is_money: bool = False) -> Column:
    """Percentage ``100 * count / total`` rounded once to two places."""
    return ratio2(count.cast("decimal(22,2)") * F.lit(100), total, total_is_money)


def days_idle(last_date: Column, w: ReportWindow) -> Column:
    """Days from ``last_date`` to the reference date."""
    return F.datediff(F.lit(w.as_of), last_date)


def retention_status(last_date: Column, w: ReportWindow) -> Column:
    """First match wins: no activity, churn risk, at risk, active."""
    idle = days_idle(last_date, w)
    return (
        F.when(last_date.isNull(), F.lit(w.no_activity_label))
        .when(idle >= w.churn_days, F.lit(C.CHURN_RISK))
        .when(idle >= w.at_risk_days, F.lit(C.AT_RISK))
        .otherwise(F.lit(C.ACTIVE))
    )


def is_abusive(cost: Column, deposits: Column, ggr: Column, w: ReportWindow) -> Column:
    """Bonus cost at least ``ratio`` x deposits, negative net revenue, and a
    meaningful bonus.  Arguments must already default to 0."""
    return (
        (cost >= deposits * F.lit(w.abuse_ratio))
        & ((ggr - cost) < 0)
        & (cost >= F.lit(w.abuse_min_bonus))
    )


def abuse_flag(deposits: Column, cost: Column, ggr: Column, w: ReportWindow) -> Column:
    """First match wins: bonus with no deposit, abuse rule, normal."""
    return (
        F.when((deposits == 0) & (cost > 0), F.lit(C.HIGH_RISK))
        .when(is_abusive(cost, deposits, ggr, w), F.lit(C.POTENTIAL_ABUSE))
        .otherwise(F.lit(C.NORMAL))
    )


def clean_label(c: Column) -> Column:
    """Trim, collapse inner white space to one blank and fold to lower case;
    an empty result is null."""
    s = F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_midnight_micros(d: Column, plus_days: int = 0) -> Column:
    """Microseconds since the epoch at UTC midnight starting ``d + plus_days``."""
    return (F.unix_date(d).cast("long") + F.lit(plus_days)) * F.lit(86_400_000_000)


def sql_round2(num: str, den: str) -> str:
    """DuckDB text for ``round(num / den, 2)``, half away from zero, computed
    in integers: ``num`` and ``den`` must be integer expressions and the
    result is null unless ``den > 0``.  Used by the reference SQL that states
    what reports return."""
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    return (
        f"(CASE WHEN {d} > 0 THEN CAST(CAST(sign({n}) * ((200 * abs({n}) + {d}) // (2 * {d})) "
        f"AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END)"
    )


def sql_window(col: str, w: ReportWindow) -> str:
    """DuckDB text for ``start <= col < end``."""
    return f"({col} >= DATE '{w.start}' AND {col} < DATE '{w.end}')"
