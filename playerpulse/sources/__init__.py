"""Sources and sinks: reading tables, loading delivered files, storing results."""

from playerpulse.sources.tables import Tables, conform, read_tables, scan_table

__all__ = ["Tables", "conform", "read_tables", "scan_table"]
