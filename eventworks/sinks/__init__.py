"""Table and file sinks with atomic, idempotent writes that are safe to retry after a failure."""
