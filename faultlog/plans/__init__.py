"""Idempotent end-to-end batch jobs that persist their results."""
