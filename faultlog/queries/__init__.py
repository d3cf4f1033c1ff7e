"""Queries that run each job and operator against a directory of fleet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a
new scratch folder. The ``sql`` folder contains reference SQL for the expected results.
"""
