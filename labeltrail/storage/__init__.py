"""Persisted tables and their incremental maintenance."""
