"""Structured Streaming jobs: continuous cleansing, daily totals, latest customers."""
