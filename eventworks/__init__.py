"""Generate, ingest, aggregate and analyze event streams on Apache Spark."""

__version__ = "0.1.0"
