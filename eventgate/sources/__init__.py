"""Readers for the raw log, the lake detail table and the side tables."""

from eventgate.sources.tables import (
    read_consumer_positions, read_draft_narratives, read_lake_events, read_metric_writes,
    read_model_replies, read_raw_log, read_replay_starts, read_table, table_path,
)

__all__ = ["read_consumer_positions", "read_draft_narratives", "read_lake_events", "read_metric_writes",
           "read_model_replies", "read_raw_log", "read_replay_starts", "read_table", "table_path"]
