"""Structured Streaming jobs: running experiment totals, claim scoring,
upserts and news scoring."""
