"""Predefined queries, each of which runs a job against the tables in a data folder.

A query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. If the job writes
output, the query directs it to a scratch folder and reads it back. The ``_sql`` modules provide
independent reference implementations in DuckDB SQL, and the tests compare the two.
"""
