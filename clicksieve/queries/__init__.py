"""Named queries over a directory of tables (see :class:`clicksieve.sources.tables.Tables`).

Each query takes a SparkSession and that directory, and returns a DataFrame. Queries that depend on
a cutoff or on thresholds accept ``settings``. Queries that write files accept ``output``, which
defaults to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``_sql`` module with equivalent DuckDB SQL, used as a reference in tests.
"""
