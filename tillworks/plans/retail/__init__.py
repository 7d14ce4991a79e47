"""Jobs that process retail orders."""
