"""Predefined queries. Each takes a SparkSession and a shop, or the directory of its tables, and returns a DataFrame.

The source shop is never modified. Queries that run a job do so in a sandbox under ``spark.checkpoint.dir`` and
return the output written there. Each module has a ``*_sql`` counterpart with equivalent queries in DuckDB SQL.
"""
