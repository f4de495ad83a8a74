"""Batch jobs, grouped by domain.

A job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that publish tables also take
``output_dir``. The ``.sql`` file named after a job is an independent reference query, and the tests compare the two.
"""
