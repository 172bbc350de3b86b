"""Jobs over the input tables.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the input
tables as ``<name>.parquet``, and returns a DataFrame.  Most jobs are lazy
plans built from the operators; jobs whose purpose is to maintain a table
write it and return a scan of what was stored.  Where a job's result can be
stated in SQL, the module carries that SQL as a constant for tests.
"""
