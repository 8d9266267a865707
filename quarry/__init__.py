"""quarry: table profiles, text dataflow and supervised learning as Spark jobs.

Subpackages:

- ``functions``: column expressions (key hashing, tokenising, exact binning, text rendering).
- ``sources``: readers and writers (CSV, text lines, literal rows, per-slice export).
- ``operators``: DataFrame-to-DataFrame building blocks (relational, text, profiles,
  approximate aggregates, ordered prefix sums).
- ``models``: feature encoding, regression, classification, evaluation and tuning on ``pyspark.ml``.
- ``streaming``: Structured Streaming jobs (ingest, running counts, event-time windows,
  sessions, keyed upserts).
- ``plans``: the named jobs, each a function of ``(spark, tables_dir)`` returning a DataFrame.
"""

__version__ = "0.1.0"
