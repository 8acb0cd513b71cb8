"""Data sources and sinks: input tables, the paginated source API, CSV files and the warehouse."""
