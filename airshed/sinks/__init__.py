"""Writers for text reports, Parquet tables and quarantine folders, and a reader for written report lines."""

from airshed.sinks.reports import key_of, read_report_lines, write_quarantine, write_report, write_table

__all__ = ["key_of", "read_report_lines", "write_quarantine", "write_report", "write_table"]
