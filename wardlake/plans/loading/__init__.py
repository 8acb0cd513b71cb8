"""Ingestion of source data into the warehouse: cleaning, merging, run logging and recovery."""
