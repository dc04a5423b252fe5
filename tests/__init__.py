"""Test suite and shared test helpers."""
