"""Predefined queries and jobs, each taking a Spark session and a directory of input tables.

Jobs that write output take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module is a DuckDB SQL reference implementation of the
corresponding module, which the tests compare results against.
"""
