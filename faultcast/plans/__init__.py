"""Predefined jobs: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains the fleet's tables. Each job composes sources and operators using the
fleet's default settings, which keyword arguments override. Jobs that write output take an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``sql``
directory contains DuckDB reference queries that the tests compare job results against.
"""
