"""The standard weekday reports and their drill-downs."""
