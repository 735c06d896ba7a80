"""Catalogue and settings jobs over the tables under a location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import catalog as C
from ledgerloom.session import run_dir
from ledgerloom.sources.tables import Tables


def active_catalog(spark: SparkSession, location: str) -> DataFrame:
    """Active products with their category name."""
    t = Tables(spark, location)
    return C.active_catalog(t.products, t.categories)


def products_in_category(spark: SparkSession, location: str, category: str = "All") -> DataFrame:
    """The active catalogue filtered to one category name ('All' keeps everything)."""
    return C.products_in_category(active_catalog(spark, location), category)


def catalog_category_names(spark: SparkSession, location: str) -> DataFrame:
    """The till's category filter: 'All', then category names by first product id."""
    return C.catalog_category_names(active_catalog(spark, location))


def list_categories(spark: SparkSession, location: str) -> DataFrame:
    """Every category's id and name."""
    return C.list_categories(Tables(spark, location).categories)


def current_store_settings(spark: SparkSession, location: str) -> DataFrame:
    """The live store's settings row with the currency symbol shown."""
    return C.current_store_settings(Tables(spark, location).store_settings)


def product_count(spark: SparkSession, location: str) -> DataFrame:
    """Number of products, active or not."""
    return C.product_count(Tables(spark, location).products)


def negative_stock_products(spark: SparkSession, location: str) -> DataFrame:
    """Products whose stock is below zero."""
    return C.negative_stock_products(Tables(spark, location).products)


def reclassify_category_tax(
    spark: SparkSession, location: str, category_id: int = 1, tax_type: str = "exempt", out: str | None = None
) -> DataFrame:
    """Products with one category's tax class replaced, written as the new product table below `out`."""
    out = (out or run_dir(spark, "reclassify_category_tax")).rstrip("/")
    C.reclassify_tax(Tables(spark, location).products, category_id, tax_type).write.mode("overwrite").parquet(
        f"{out}/products"
    )
    return spark.read.parquet(f"{out}/products").select("id", "tax_type")
