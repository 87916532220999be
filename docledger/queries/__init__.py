"""Entry points for all jobs and reports, each taking a SparkSession and a folder of Parquet tables.

These functions only wire inputs to the library; each result is documented where it is computed.
Queries that write tables use a fresh scratch folder, so they are safe to try out.
The ``sql`` folder reimplements the queries with exact results in DuckDB SQL as an independent check.
"""
