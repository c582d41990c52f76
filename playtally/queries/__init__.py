"""Query entry points, each taking a Spark session and a data directory.

The directory contains the input tables by name, such as ``app_events.parquet``. Queries that wrap
a full job write to a new directory under ``spark.checkpoint.dir`` and return the job's output;
use ``playtally.plans`` to choose the paths yourself. The config keys ``spark.playtally.start``
and ``spark.playtally.runDate`` define the install period.
"""
