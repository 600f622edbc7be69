"""Readers and writers for log files, topics, tables and reports."""
