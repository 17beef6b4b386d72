"""Data sinks: folders, stored tables and a REST endpoint."""
