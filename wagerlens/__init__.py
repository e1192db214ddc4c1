"""wagerlens: prediction-market trader analytics as Spark DataFrame jobs.

The package turns saved API responses of a prediction market (leaderboard
pages, trade feeds, PnL series, closed positions, market and event lookups)
into cleaned histories, a market dimension and per-wallet features.

Layout:

* ``functions``  Column-level helpers (time, numbers, JSON shapes).
* ``sources``    Typed scans of the raw tables and of the JSON bodies.
* ``operators``  Reusable DataFrame -> DataFrame building blocks.
* ``plans``      The jobs, one function per query, each taking
                 ``(spark, root, **params)`` where ``root`` is the folder
                 holding the raw Parquet tables.
* ``streaming``  Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
