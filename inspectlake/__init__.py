"""Restaurant inspection analytics on Spark.

Ingests paged open-data records of food-safety inspections, keeps dated Parquet
snapshots in a lake, loads a partitioned base table, builds a star schema
(location, cuisine and violation dimensions around an inspection fact table),
runs data-quality checks and answers ranking and history questions, all as
DataFrame and Spark SQL jobs.
"""

__version__ = "0.1.0"
