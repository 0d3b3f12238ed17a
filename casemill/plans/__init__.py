"""Batch jobs, grouped by domain.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take
``out_dir``, the root of a :class:`casemill.sources.warehouse.Warehouse`. The ``.sql`` file named after a
job is an independent reference implementation, and the tests compare the two results.
"""
