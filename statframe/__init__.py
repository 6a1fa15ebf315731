"""statframe: exploration, features, models, topics and file streams on Spark DataFrames.

Every public function takes and returns ``pyspark.sql.DataFrame`` objects (or takes a
``SparkSession`` and a folder of Parquet tables).  Heavy work stays inside Spark's
built-in expressions, aggregates, joins and windows; only model-sized results (a
coefficient vector, a small contingency matrix) ever reach the Spark driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
