"""Traffic volume over time and by site section."""
