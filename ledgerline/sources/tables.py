"""Source tables of the marketplace, stored one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The order system, web analytics and category list, as they land.
SOURCE_TABLES = [
    "category_names", "shop_customers", "shop_sellers", "shop_products",
    "shop_orders", "shop_order_items", "shop_payments", "shop_reviews",
    "item_refunds", "web_sessions", "web_pageviews",
]

# Tables whose rows are business transactions (used by retention checks).
TRANSACTION_TABLES = [
    "shop_orders", "shop_order_items", "shop_payments", "shop_reviews",
    "item_refunds", "web_sessions", "web_pageviews",
]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Lazy read of one source table; filters and projections reach the scan."""
    return spark.read.parquet(table_path(base, name))


def read_tables(spark: SparkSession, base: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    return {n: read_table(spark, base, n) for n in (names or SOURCE_TABLES)}


class Sources:
    """Named access to the source tables under one folder, read lazily once each."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]
