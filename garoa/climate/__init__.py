"""Climate reports on historical readings: summaries, extremes, pressure and conditions."""
