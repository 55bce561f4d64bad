"""Named queries: each takes a session and a folder of input tables, and returns a flat DataFrame.

A query composes operators and jobs using the production settings. Any tables it writes go
to a new warehouse in the session's shared folder. Where a query can be expressed in SQL, the
matching ``*_sql`` module has a DuckDB reference implementation, and the tests compare the two.
"""
