"""Structured Streaming jobs over a feed of flight records."""

from tarmac.streaming.feed import (
    append_to_table, audited_feed, delay_by_carrier, flight_counts_by_date, prepared_feed,
    publish_snapshot, read_feed, run_prepare, scored_feed)

__all__ = [
    "append_to_table", "audited_feed", "delay_by_carrier", "flight_counts_by_date",
    "prepared_feed", "publish_snapshot", "read_feed", "run_prepare", "scored_feed",
]
