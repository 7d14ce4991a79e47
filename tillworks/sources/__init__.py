"""I/O for declared tables, file formats, landing directories and persisted datasets."""
