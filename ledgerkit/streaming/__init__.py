"""Structured Streaming jobs that keep the canonical ledger and reports current."""
