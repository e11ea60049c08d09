"""Typed readers for the store tables and the request feed, and output sinks."""
