"""Tests that run every query on three fleet datasets: sample, edge-case and empty."""
