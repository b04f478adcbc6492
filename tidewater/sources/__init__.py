"""Scans: files of several formats, source databases over JDBC, message queues."""
