"""Incremental staging of a growing CSV export (Structured Streaming)."""

from roadstats.streaming.staging import stage_csv_export, stage_csv_table

__all__ = ["stage_csv_export", "stage_csv_table"]
