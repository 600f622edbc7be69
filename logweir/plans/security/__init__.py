"""Detection of scanners, crawlers and clients that exceed rate limits."""
