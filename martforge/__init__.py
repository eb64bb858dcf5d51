"""martforge: builds a retail star schema (seven dimensions and a sales fact) with Spark.

The package stages operational tables (Parquet or JDBC) into a staging root,
derives the dimensions and the sales fact with DataFrame operations, stores
them under a mart root, and answers reporting questions over the star.
"""

__version__ = "0.1.0"
