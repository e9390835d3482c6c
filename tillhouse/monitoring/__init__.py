"""Data profiling, drift detection and model quality monitoring for stored tables."""
