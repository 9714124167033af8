"""cadenza: a PySpark warehouse loader for music-streaming data.

The library turns a catalog of song files and a listening log of JSON lines into a
validated star schema (``songplays``, ``users``, ``songs``, ``artists``, ``time``),
and runs the reports, checks and maintenance jobs that go with it.

Layout:

* :mod:`cadenza.functions` - column expressions (JSON typing, time, text).
* :mod:`cadenza.sources` - file trees, raw tables, delimited text, file transforms.
* :mod:`cadenza.operators` - reusable DataFrame operators (serial keys, first-wins
  deduplication, merges, joins, integrity checks).
* :mod:`cadenza.plans` - the jobs: staging, star-table builds, warehouse refresh,
  incremental loads, maintenance, reports.
* :mod:`cadenza.streaming` - Structured Streaming versions of the loads.
"""

__version__ = "0.1.0"
