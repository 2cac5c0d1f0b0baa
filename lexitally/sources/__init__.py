"""Readers and writers. Paths may be on any file system that Spark is configured to access."""
