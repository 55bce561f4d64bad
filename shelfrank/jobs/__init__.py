"""Idempotent batch jobs that read DataFrames and write ``Warehouse`` tables."""
