"""Tests for the faultlog library."""
