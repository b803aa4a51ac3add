"""Named jobs: each is a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` is a folder holding one Parquet file per table.
"""
