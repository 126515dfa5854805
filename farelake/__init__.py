"""farelake: a PySpark engine that turns raw ride-hailing landing rows into business tables.

Layers:

* ``sources``    - landing CSV schemas, batch and streaming readers, table and state sinks.
* ``functions``  - column expressions: cleansing rules, exact money rounding, calendar fields.
* ``operators``  - reusable DataFrame operators: latest row per key, guarded upsert,
                   high-water-mark load, type 2 history, distributed rank, as-of join.
* ``streaming``  - Structured Streaming jobs: bronze ingest, per-batch upserts, running aggregates.
* ``plans``      - the jobs themselves: silver loads, histories, marts and reports.
"""

__version__ = "0.1.0"
