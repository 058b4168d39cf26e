"""Batch jobs, grouped by domain.

A job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that persist output also
take ``output_dir``; without it they write to scratch space that lasts until the application exits.
Each domain's ``sql`` module provides equivalent DuckDB reference queries for the tests.
"""
