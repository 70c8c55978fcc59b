"""Readers: stored tables, CSV and JSON log files, uploads and the generated sample."""
