"""Approximate metrics computed from compact, mergeable sketches."""
