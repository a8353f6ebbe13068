"""DataFrame -> DataFrame operators: quality routing, lake summaries, metrics, audits, replay, findings."""
