"""lakeshore: Spark jobs that turn raw lake files into clean, keyed, masked tables.

The package is organised by role:

* ``functions`` - column expressions (JSON validity, value text, object keys, blanks).
* ``sources``   - readers for tables, object inventories, listings and file bodies.
* ``operators`` - DataFrame -> DataFrame building blocks (triage, merges, chunking,
  snapshots, masking, hierarchy normalisation, extract cleaning, audits).
* ``sinks``     - writers that publish a result only after it is complete.
* ``plans``     - end-to-end jobs, one per named query, taking ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming versions of the notification-driven jobs.
"""

from lakeshore.layout import LakeLayout

__all__ = ["LakeLayout"]
