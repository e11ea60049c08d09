"""Structured Streaming forms of the daily report, the request feed, order state and checkout."""
