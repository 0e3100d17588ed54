"""Data sources: stored tables, clock ticks, topics and directory trees of text files."""
