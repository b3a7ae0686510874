"""Predefined queries. Each takes `(spark, data_dir)`, where `data_dir` is readable by `Tables`.

Each module `x` has a companion `x_sql` with equivalent queries in DuckDB SQL. The tests compare
each query's results with its SQL reference.
"""
