"""Predefined queries over an archive folder. Each is a function that takes ``(spark, folder)``.

Queries that persist tables write to ``warehouse``, which defaults to a new folder under ``spark.checkpoint.dir``.
Each module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL for cross-checking results.
"""
