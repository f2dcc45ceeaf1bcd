"""Spark jobs that move relational grant-service tables into nested documents.

The package exports claims, applications, herds, payments and message logs as
document sets, merges a status-event log into per-entity status histories, and
profiles both sides of the move so that they can be reconciled.

Layout:

* ``sources``   -- reading source tables, event logs and exported documents;
  writing and atomically replacing document collections.
* ``functions`` -- column-level building blocks (JSON payload edits, status
  labels, ISO times, digests).
* ``operators`` -- DataFrame -> DataFrame operators (nesting children,
  building and attaching histories, profiling).
* ``plans``     -- the export, merge, check and report jobs composed from them.
* ``streaming`` -- the incremental form of the status-history merge.
* ``jobs``      -- one function per job taking ``(spark, source_dir)``.
"""

__all__ = ["jobs"]
