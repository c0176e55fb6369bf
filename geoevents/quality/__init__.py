"""Data quality tests, profiling and audits for validating the input and reconciling the warehouse."""
