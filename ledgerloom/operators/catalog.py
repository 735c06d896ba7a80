"""Catalogue, settings and staff lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The currency sign the till shows when the store leaves its symbol empty.
DEFAULT_CURRENCY = "₱"
# Tax class of a product whose class is null or empty.
DEFAULT_TAX_TYPE = "standard"

CATALOG_COLUMNS = (
    "id",
    "name",
    "price",
    "unit_type",
    "stock_quantity",
    "category_id",
    "tax_type",
    "category_name",
)


def active_catalog(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Active products with their category name; uncategorised ones are kept with null."""
    cats = categories.select(F.col("id").alias("cat_id"), F.col("name").alias("category_name"))
    return (
        products.filter(F.col("is_active"))
        .join(cats, F.col("category_id") == F.col("cat_id"), "left")
        .select(*CATALOG_COLUMNS)
    )


def products_in_category(catalog: DataFrame, category: str) -> DataFrame:
    """Exact match on category_name; 'All' keeps every row."""
    rows = catalog if category == "All" else catalog.filter(F.col("category_name") == F.lit(category))
    return rows.select("id", "name", "price", "category_name")


def catalog_category_names(catalog: DataFrame) -> DataFrame:
    """'All' at position 1, then distinct category names by the lowest product id carrying them.

    The ranking window runs over one row per distinct category name, a
    table bounded by the categories dimension.
    """
    firsts = catalog.groupBy("category_name").agg(F.min("id").alias("first_id"))
    w = Window.orderBy("first_id")
    named = firsts.select((F.row_number().over(w) + F.lit(1)).cast("int").alias("position"), "category_name")
    head = catalog.sparkSession.createDataFrame([(1, "All")], "position int, category_name string")
    return head.unionByName(named)


def list_categories(categories: DataFrame) -> DataFrame:
    return categories.select("id", "name")


def current_store_settings(settings: DataFrame) -> DataFrame:
    """The live store's row (id 1) with the currency symbol the clients show."""
    sym = F.col("currency_symbol")
    shown = F.when(sym.isNull() | (sym == F.lit("")), F.lit(DEFAULT_CURRENCY)).otherwise(sym)
    return settings.filter(F.col("id") == 1).select(
        "id",
        "store_name",
        "tax_rate",
        "currency_symbol",
        shown.alias("display_currency"),
        "receipt_footer",
        "address",
    )


def product_count(products: DataFrame) -> DataFrame:
    return products.agg(F.count(F.lit(1)).alias("total_products_in_warehouse"))


def lookup_users(users: DataFrame, names: DataFrame) -> DataFrame:
    """Users whose username equals a requested name exactly; is_active is not consulted.

    `names` has one column, name.
    """
    return names.join(users, F.col("name") == F.col("username"), "inner").select(
        "name", "id", "username", "role"
    )


def reclassify_tax(products: DataFrame, category_id: int = 1, tax_type: str = "exempt") -> DataFrame:
    """Products with the tax class of one category set to `tax_type`, others untouched."""
    new = F.when(F.col("category_id") == F.lit(category_id), F.lit(tax_type)).otherwise(F.col("tax_type"))
    return products.withColumn("tax_type", new)


def negative_stock_products(products: DataFrame) -> DataFrame:
    return products.filter(F.col("stock_quantity") < 0).select("id", "name", "is_active", "stock_quantity")


def display_currency(settings: DataFrame) -> Column:
    """The live store's display currency as a scalar column ('₱' without a live row)."""
    live = current_store_settings(settings).agg(F.max("display_currency")).scalar()
    return F.coalesce(live, F.lit(DEFAULT_CURRENCY))
