"""Data quality checks for the API, its payloads, the time series of readings and city names."""
