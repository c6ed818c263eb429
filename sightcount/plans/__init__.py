"""Batch jobs and reports.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that persist tables also accept an
``out_dir``; if it is omitted, they write to scratch space.
"""
