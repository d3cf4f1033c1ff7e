"""Structured Streaming jobs that incrementally update outages, alerts and forecasts."""
