"""Readers and writers: table scans, CSV files, JSON requests, report sinks."""
