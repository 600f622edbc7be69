"""Column expressions for log lines, timestamps, URLs and HTTP status codes."""
