"""End-to-end jobs and the named queries.

Every named query is a function ``(spark, root) -> DataFrame`` where ``root`` is
the folder holding the input tables (``<root>/<table>.parquet``). Jobs that
write folders put them under the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""
