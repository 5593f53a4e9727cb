"""Crash-safe Parquet storage for state that persists across runs: tables, models and job progress."""
