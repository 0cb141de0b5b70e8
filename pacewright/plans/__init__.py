"""Batch jobs. Each takes `(spark, data_dir, settings)` and returns its result as a DataFrame.

Jobs only wire inputs, operators and outputs together. Jobs that persist tables write them before
returning and read their result back from storage. The `sql` directory has equivalent plain SQL
queries wherever the logic can be expressed in SQL; see `pacewright.crosscheck`.
"""
