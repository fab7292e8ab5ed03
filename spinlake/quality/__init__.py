"""Data quality checks for the source data and the star schema built from it."""
