"""Spark jobs that turn raw marketplace sources into an audited star-schema warehouse.

Sub-packages:

* ``sources``   – reading source tables and a landing folder of CSV, JSON and XLSX files.
* ``functions`` – column expressions shared by all jobs (null vocabulary, safe casts, keys).
* ``operators`` – profiling, quality, classification, audit, metrics, analytics,
  verification, memory search and usage totals.
* ``plans``     – multi-step jobs: building, repairing and loading the warehouse, reports.
* ``streaming`` – Structured Streaming jobs over page views and landed files.
"""

__version__ = "0.1.0"
