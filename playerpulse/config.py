"""Report parameters.

Every report is computed for one observation window.  The window is half-open,
``start <= date < end``; recency is measured at ``as_of``.  The defaults describe
the first quarter of 2026, measured at 2026-04-01.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from decimal import Decimal

# Exact category spellings the reports recognise.
DEPOSIT = "deposit"
WITHDRAWAL = "withdrawal"
REDEEMED = "Redeemed"
BONUS_STATUSES = ("Redeemed", "Expired", "Cancelled")
CONTROL = "Control"
VARIANT = "Variant"

# Retention labels, first match wins; the no-activity label names the period.
CHURN_RISK = "Churn Risk"
AT_RISK = "At Risk"
ACTIVE = "Active"

# Bonus-abuse labels, first match wins.
HIGH_RISK = "High Risk"
POTENTIAL_ABUSE = "Potential Bonus Abuse"
NORMAL = "Normal"


@dataclass(frozen=True)
class ReportWindow:
    """Dates and thresholds shared by all reports."""

    start: dt.date = dt.date(2026, 1, 1)
    end: dt.date = dt.date(2026, 4, 1)
    as_of: dt.date = dt.date(2026, 4, 1)
    at_risk_days: int = 14
    churn_days: int = 30
    abuse_ratio: Decimal = Decimal("0.75")
    abuse_min_bonus: Decimal = Decimal("50")
    period_label: str = "Q1"

    @property
    def no_activity_label(self) -> str:
        return f"No {self.period_label} Activity"

    def months(self) -> list[dt.date]:
        """First days of the calendar months that overlap the window."""
        out = []
        m = self.start.replace(day=1)
        while m < self.end:
            out.append(m)
            m = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        return out

    def month_tags(self) -> list[str]:
        """Short column-name tags for the window's months: ``jan``, ``feb`` ...

        The year is added when the window spans the same month twice.
        """
        months = self.months()
        short = [m.strftime("%b").lower() for m in months]
        if len(set(short)) < len(short):
            short = [f"{s}{m.year}" for s, m in zip(short, months)]
        return short

    def with_(self, **changes) -> "ReportWindow":
        return replace(self, **changes)


Q1_2026 = ReportWindow()
Q4_2025 = ReportWindow(
    start=dt.date(2025, 10, 1),
    end=dt.date(2026, 1, 1),
    as_of=dt.date(2026, 1, 1),
    period_label="Q4",
)
