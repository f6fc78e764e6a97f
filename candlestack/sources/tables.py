"""Read the site's input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlestack.schemas import SOURCE_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table (``<root>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(SOURCE_TABLES[name]).parquet(table_path(root, name))


class SiteTables:
    """Lazy access to the input tables under one folder: ``tables.backtests`` etc."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
