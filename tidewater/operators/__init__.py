"""DataFrame operators: ordered scans, windows, routing, lateness, alerts,
enrichment, partitioning, user functions, sketches, iteration, clustering,
forecasting and text."""
