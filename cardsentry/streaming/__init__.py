"""Structured Streaming jobs: detection with per-card state, alarm store, live panels."""
