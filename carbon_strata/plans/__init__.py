"""Named queries over a directory of the standard tables; each takes ``(spark, data_dir)``.

Each query module has a companion ``<module>_sql`` with the equivalent DuckDB SQL, where expressible.
"""
