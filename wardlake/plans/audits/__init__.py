"""Data-quality checks for stored tables and for raw records that have not been loaded yet."""
