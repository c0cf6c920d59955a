"""Predefined queries over a directory of shop tables, each a function of ``(spark, data_dir)``.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL for the queries that can be
expressed in SQL. The tests compare the two.
"""
