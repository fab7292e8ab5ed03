"""Data lake jobs: full refreshes, incremental loads, upserts and table maintenance."""
