"""Batch jobs that rebuild, merge and compact stored tables and archives."""
