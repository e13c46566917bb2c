"""Structured Streaming jobs: keyed latest state, running counts, parsing with quarantine
and the whole warehouse kept current from source streams."""
