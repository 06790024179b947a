"""Silver and gold models and their data quality checks, implemented as DataFrame functions."""
