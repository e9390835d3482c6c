"""Jobs and reports exposed as functions that take `(spark, data_dir)` and return a DataFrame.

`data_dir` holds the input tables as `<name>.parquet`. Any tables that a query writes go to a new
directory under `spark.checkpoint.dir`; to persist tables across runs, use `tillhouse.jobs` instead.
"""
