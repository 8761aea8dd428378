"""Warehouse jobs: each reads staged tables from a folder and returns its result.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds one Parquet
dataset per staged table, writes the tables its steps produce under a run
folder of the shared checkpoint directory, and returns the result DataFrame.
"""
