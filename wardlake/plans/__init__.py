"""Batch jobs.

Each module exposes two kinds of functions. Transformations, named with a verb, take DataFrames or a warehouse
and are composable. Job entry points, named after their result, take ``(spark, data_dir)``, read the tables in
that directory and return the result; those that write take an optional `output` directory.

The ``sql`` directory next to a module holds independent SQL definitions of the results; see `wardlake.definitions`.
"""

from datetime import datetime

# Default as-of time for reports that cover "the last n days".
REPORT_TIME = datetime(2026, 7, 1)

# Loads are scheduled at 00:00 and 12:00 UTC.
LOAD_INTERVAL_HOURS = 12
