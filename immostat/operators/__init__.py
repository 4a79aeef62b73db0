"""DataFrame operators: market statistics, indicators, requests, valuation, quality, monitoring."""
