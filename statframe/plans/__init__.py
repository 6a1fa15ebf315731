"""Jobs over the project's tables.

Each public job takes a ``SparkSession`` and the folder holding the Parquet tables
and returns a lazy DataFrame (jobs that write files return the written data read back).
"""
