"""Plans for product-level abandonment and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartflow.operators import baskets, products
from cartflow.sources.shop import Shop, ShopSource


def abandoned_cart_contents(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return the contents of each abandoned cart, using current product names."""
    shop = Shop.of(source)
    return products.get_cart_contents(shop.events.read(spark), shop.catalog.read(spark))


def product_losses(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Compute viewed, carted and abandoned session counts and lost value for each product."""
    shop = Shop.of(source)
    return products.compute_product_losses(
        shop.events.read(spark), shop.catalog.read(spark)
    )


def top_lost_products(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return the top three products by lost value for each week and category."""
    shop = Shop.of(source)
    return products.get_top_lost_products(
        shop.events.read(spark), shop.catalog.read(spark)
    )


def lost_value_breakdown(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Build a cube of lost value by category, week and exit stage, including all subtotals."""
    return products.build_lost_value_cube(Shop.of(source).events.read(spark))


def outcomes_by_price_offset(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Compute abandonment rates by category and percentage offset from list price."""
    shop = Shop.of(source)
    return products.compute_outcomes_by_price_offset(
        shop.events.read(spark), shop.catalog.read(spark)
    )


def product_name_history(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Build an SCD Type 2 history of product names, with validity periods derived from events."""
    return products.build_name_history(Shop.of(source).events.read(spark))


def carted_product_pairs(
    spark: SparkSession, source: ShopSource, min_baskets: int = 3
) -> DataFrame:
    """Find product pairs that co-occur in carts, with confidence and lift."""
    return baskets.find_product_pairs(Shop.of(source).events.read(spark), min_baskets)


def frequent_abandoned_bundles(
    spark: SparkSession,
    source: ShopSource,
    min_baskets: int = 3,
    min_share: float = 0.0002,
) -> DataFrame:
    """Find frequent itemsets in abandoned carts."""
    return baskets.find_abandoned_itemsets(
        Shop.of(source).events.read(spark), min_baskets, min_share
    )
