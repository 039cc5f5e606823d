"""playerpulse: player lifecycle, revenue, promotion, experiment and data-quality
analytics for online gaming data, written as Spark DataFrame jobs."""

from playerpulse.config import Q1_2026, Q4_2025, ReportWindow

__all__ = ["Q1_2026", "Q4_2025", "ReportWindow"]
