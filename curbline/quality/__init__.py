"""Data quality checks for source files, the message log, raw trips and stored tables."""
