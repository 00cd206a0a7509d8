"""Batch jobs. Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write output also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Pass the same ``output_dir`` again to rerun or resume a job.
"""
