"""End-to-end jobs. Each public function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder of Parquet tables (see ``hatesift.sources.tables``).
Jobs that write tables, models or stream checkpoints put them in a fresh run
folder under the shared work folder (``spark.checkpoint.dir``) and return
DataFrames that read the written tables back.
"""
