"""Batch jobs that populate the warehouse: extract, transform, load, gold and the hourly run."""
