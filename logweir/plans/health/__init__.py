"""Dead links, server errors, outages and traffic anomalies."""
