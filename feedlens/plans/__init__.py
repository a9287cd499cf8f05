"""Entry points for all queries and jobs. Each takes a Spark session and an input directory.

Settings are keyword arguments, with defaults defined in ``defaults``. Entry points that write
data also take ``output``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``*_sql`` module with a reference implementation in DuckDB SQL. The
tests compare their results.
"""
