"""Batch jobs that write files and tables.

Every job takes an ``output_dir``. If it is optional and omitted, the job writes to a new
directory under ``spark.checkpoint.dir``.
"""
