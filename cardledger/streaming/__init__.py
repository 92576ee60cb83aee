"""Structured Streaming: authorisation with per-card state, live balance
tables and running aggregates over the transactions topic."""
