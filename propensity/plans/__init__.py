"""Batch jobs over a folder of campaign tables.

Every job takes ``(spark, data_dir)`` and keyword options, and returns its main table. A job with
multiple outputs publishes all its tables to ``output_dir``, which defaults to a new folder in the
cluster's shared work folder. The ``*_sql`` modules provide SQL reference implementations for tests.
"""
