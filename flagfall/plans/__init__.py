"""Named queries that run the library's jobs and reports on a snapshot folder.

Each is a function ``(spark, data_dir) -> DataFrame``. Queries that write use a sandbox and return the written
data, so any job can be tested on an export of real data without modifying production tables.
"""
