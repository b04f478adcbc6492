"""End-to-end jobs and reports: each reads tables, composes operators and writes or returns results."""
