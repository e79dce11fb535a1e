"""Job definitions. Each job reads tables from a data directory, applies operators and returns a DataFrame.

Every job is called as ``job(spark, data_dir)``. Jobs that write tables also accept an ``output_dir``,
which defaults to a new directory under the cluster's shared directory. A module's companion ``_sql``
module computes the same results in DuckDB SQL as an independent check.
"""
