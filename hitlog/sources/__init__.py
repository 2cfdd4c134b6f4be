"""Readers for landed datasets and raw log files."""
