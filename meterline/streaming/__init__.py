"""Structured Streaming jobs: bronze to silver loads, gold folding, and fare quotes."""
