"""Data quality profiles and audits."""
