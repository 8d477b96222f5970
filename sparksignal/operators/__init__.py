"""DataFrame operators that process multiple time series at once."""
