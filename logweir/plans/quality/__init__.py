"""Data quality checks on the input: parse failures, data loss and late arrivals."""
