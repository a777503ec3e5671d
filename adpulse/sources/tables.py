"""Access to the raw log tables, stored as Parquet under one root folder or named in the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of the offer network, as the reporting jobs receive them.
LOG_TABLES = (
    "ad_requests",
    "targeting_decisions",
    "persona_decisions",
    "offers",
    "arm_lookup",
    "device_ratings",
    "ad_views",
    "ad_actions",
    "app_partners",
    "currencies",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy handle on the tables under `root`: `Tables(spark, root).ad_views`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in LOG_TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


class CatalogTables(Tables):
    """The same tables by their names in the catalog, with or without a schema: `CatalogTables(spark, "logs").ad_views`."""

    def __init__(self, spark: SparkSession, schema: str | None = None):
        super().__init__(spark, schema or "")

    def __getattr__(self, name: str) -> DataFrame:
        if name not in LOG_TABLES:
            raise AttributeError(name)
        return self.spark.table(f"{self.root}.{name}" if self.root else name)
