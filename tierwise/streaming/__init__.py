"""Structured Streaming jobs that keep tables current as ledgers and app events arrive."""
