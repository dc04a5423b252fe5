"""Data sources and sinks: tables, topics, uploads, snapshots and saved models."""
