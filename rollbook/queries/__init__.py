"""Entry points that run each job from a Spark session and a directory of the standard tables.

Queries that write output use a new directory under `spark.checkpoint.dir`; to choose the location,
call the job in `rollbook.jobs`. Where a result can be expressed in plain SQL, the matching `*_sql`
module provides a DuckDB reference query, and the tests compare the two.
"""
