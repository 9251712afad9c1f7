"""Predefined jobs over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Jobs that write data also accept an `output` directory. Rerunning with the same directory resumes or overwrites the
previous run. If `output` is omitted, the job uses a new directory under `spark.checkpoint.dir`.
"""
