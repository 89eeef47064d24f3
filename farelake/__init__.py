"""farelake: fare-card tap analytics on Spark.

Raw tap files land as text, are typed into a date-partitioned event log, and
feed hourly bus marts, daily card activity and a rolling 30-day card history
with activity flags and trailing metrics.  Every step is a DataFrame
transformation, so Catalyst prunes columns and partitions and the work is
distributed by Spark's shuffles.

Layout:

* ``functions``  column expressions (strict typing, array metrics)
* ``operators``  DataFrame -> DataFrame building blocks
* ``sources``    reading, writing and registering tables
* ``plans``      jobs and reports bound to a folder of tables
* ``streaming``  Structured Streaming versions of the ingest and marts
"""

__version__ = "0.1.0"
