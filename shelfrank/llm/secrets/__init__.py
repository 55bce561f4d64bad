"""Credential detection and redaction. Regexes find candidates, and a random forest filters out false positives.

Everything, including model training, uses built-in Spark functions, so no Python runs on the executors.
"""
