"""Built-in jobs. Each is a function that takes ``(spark, data_dir)``, reads source tables and returns a DataFrame.

Jobs that write data take an ``output_dir``, which defaults to a new directory under the cluster's
``spark.checkpoint.dir``. The ``sql`` directory contains DuckDB reference queries for the deterministic jobs.
"""
