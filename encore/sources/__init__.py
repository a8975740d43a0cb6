"""Table sources and sinks: play-count splits, side tables, versioned tables, model bundles."""
