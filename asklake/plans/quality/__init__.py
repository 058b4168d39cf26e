"""Data quality jobs: raw record audits, trusted zone verification and the data catalog."""
