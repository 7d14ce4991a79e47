"""Batch jobs that process the JSON Lines transaction feed."""
