"""Jobs: each reads the stored tables below a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters with the
defaults a daily run uses.  Reference SQL (DuckDB dialect, over views named
like the tables) sits next to each job as a ``*_SQL`` constant; the tests run
it against the same Parquet files and compare.
"""
