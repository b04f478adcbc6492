"""tidewater: ingestion and change-data-capture jobs on Spark.

The library turns queued change messages, replication-slot records, batched
event messages, staged delimited files and source-database tables into
queryable tables, archives and reports. Transforms are pure
``DataFrame -> DataFrame`` or ``Column -> Column`` functions, so batch and
streaming jobs share them; only ``sources``, ``sinks``, ``streaming`` and
``plans`` perform I/O.
"""

__all__ = ["functions", "operators", "sources", "sinks", "streaming", "plans"]
