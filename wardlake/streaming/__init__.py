"""Incremental jobs on Structured Streaming.

Each ``start_...`` function takes a streaming DataFrame and a warehouse, and returns the running query. By
default the query processes all available data and stops, which suits scheduled runs; given an `interval`, it
keeps running. In both modes, restarting it on the same warehouse resumes from its checkpoint.

The functions that take ``(spark, data_dir)`` run one such query over a table in that directory and return the
resulting table. When rerun with the same `output`, they process only newly landed files.
"""
