"""Vectorised text helpers that process whole Arrow batches within a task."""
