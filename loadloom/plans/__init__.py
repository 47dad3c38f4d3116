"""Batch jobs. Each takes a Spark session and an input directory, and returns its main result.

Jobs that write tables also take ``output_dir``. Rerunning with the same directory reuses its completed
stages. If it is omitted, a new directory under ``spark.checkpoint.dir`` is used.
"""
