"""Sinks: files, partitioned trees, archives and catalog tables."""
