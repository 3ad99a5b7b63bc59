"""Batch jobs. Each is called as ``job(spark, data_dir)`` and returns its main result as a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new folder in the shared scratch directory.
A module's ``*_sql`` counterpart defines the equivalent DuckDB SQL queries, which the tests compare the jobs against.
"""
