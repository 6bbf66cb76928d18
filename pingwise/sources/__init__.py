"""Readers and writers: stored tables, the ping feed, map data, logs and sinks."""
