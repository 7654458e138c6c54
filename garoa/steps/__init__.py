"""Individual steps of the hourly pipeline, each runnable standalone to inspect intermediate data."""
