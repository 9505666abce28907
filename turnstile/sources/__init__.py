"""Readers of the operational tables and landed feeds, and table sinks."""
