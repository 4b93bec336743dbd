"""Job entry points. Each takes a SparkSession and a data directory and returns its main table.

Jobs that write tables put them under ``output_dir``, which defaults to a new directory in
``spark.checkpoint.dir``. Rerunning a job overwrites its tables.
"""
