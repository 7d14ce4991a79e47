"""Jobs that publish, export and maintain file-based datasets of shop transactions."""
