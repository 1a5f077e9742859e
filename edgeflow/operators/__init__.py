"""DataFrame-in, DataFrame-out operators over edges, paths, lines and events."""
