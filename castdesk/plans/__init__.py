"""Jobs over whole tables.

Each public job takes ``(spark, tables_dir)`` plus keyword parameters and
returns a DataFrame.  Where a job's result can be stated in SQL, the module
keeps that SQL beside it as a constant (DuckDB dialect, over views named like
the tables); the tests compare job and SQL.
"""
