"""Predefined queries over a directory of Parquet tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that write output also take
`out_dir`, which defaults to a new directory under `spark.checkpoint.dir`. The files in `sql/`
provide equivalent reference SQL, and the tests compare the results of the two.
"""
