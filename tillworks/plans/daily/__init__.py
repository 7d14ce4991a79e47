"""Jobs that process daily unit sales."""
