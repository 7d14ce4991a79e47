"""Sales data engineering on Spark: load, clean, enrich, publish, report and stream."""

__version__ = "0.1.0"
