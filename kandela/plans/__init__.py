"""End-to-end batch jobs.

Each job takes a SparkSession and a folder of ``<table>.parquet`` tables and
returns a DataFrame.  Jobs that write (tables, topics, the candle store) write
below the session's shared checkpoint folder and return what they read back.
"""
