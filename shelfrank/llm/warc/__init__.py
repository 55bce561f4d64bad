"""WARC records and a content-addressed archive for them.

A record is a row of ``file``, ``position`` in that file, ``header`` and ``payload``. The header holds
every byte before the payload, including HTTP headers, so concatenating the two restores the original record.
"""
