"""Customer analytics reports."""
