"""Named queries: functions that read a directory of Parquet tables and return a DataFrame.

Each takes `(spark, data_dir, options)`. Most have an accompanying `.sql` file with an equivalent DuckDB query,
written independently of the Spark code; the tests compare the two results.
"""
