"""Data sources and sinks: text files, message streams, cache dumps and stored tables."""
