"""Market basket analysis. A basket is the set of products added to the cart during a session."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.algorithms.itemsets import find_frequent_itemsets
from cartflow.algorithms.joins import skew_safe_join
from cartflow.functions.funnel import ADD_TO_CART, CHECKOUT_COMPLETE, is_event_type
from cartflow.schemas import CART_KEY
from cartflow.sources.scratch import materialize, materialize_with_metrics

# Maximum number of a basket's products that one tile uses as the first element of a pair.
_TILE_SIZE = 32
# Number of baskets a bitmask can track: one per bit of a positive long.
_MASK_BITS = 63


def build_baskets(events: DataFrame) -> DataFrame:
    """Return one row per non-empty basket, with its sorted ``products`` and an ``abandoned`` flag.

    Repeated adds are deduplicated before the shuffle, so basket size is bounded by the number of distinct products.
    """
    sessions = (
        events.filter(is_event_type(ADD_TO_CART, CHECKOUT_COMPLETE))
        .groupBy(*CART_KEY)
        .agg(
            F.sort_array(
                F.collect_set(F.when(is_event_type(ADD_TO_CART), F.col("product_id")))
            ).alias("products"),
            F.bool_and(is_event_type(ADD_TO_CART)).alias("abandoned"),
        )
    )
    return sessions.filter(F.size("products") > 0).select("products", "abandoned")


def find_product_pairs(
    events: DataFrame, min_baskets: int = 3, set_aside: int = _MASK_BITS
) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_baskets`` baskets, with exact counts, confidence and lift.

    Products below that support are pruned before pairs are generated. A kiosk's basket can still contain the whole
    catalog, so up to ``set_aside`` of the largest baskets are encoded as bits in a per-product bitmask, and are counted
    for a pair by intersecting its two masks. These baskets only need to generate the candidate pairs found in no other
    basket. Such a pair must occur in ``min_baskets`` masked baskets, so each product can skip its ``min_baskets - 1``
    largest and the pair is still generated (prefix filtering).
    """
    baskets_with_ids = build_baskets(events).withColumn(
        "basket", F.monotonically_increasing_id()
    )
    basket_size = F.size("products")
    baskets, metrics = materialize_with_metrics(baskets_with_ids, total=F.count("*"))
    largest_baskets = (
        baskets.filter(basket_size > _TILE_SIZE)
        .orderBy(basket_size.desc(), "basket")
        .select("basket")
    )
    masked_baskets = enumerate(largest_baskets.take(min(set_aside, _MASK_BITS)))
    bit = F.coalesce(
        *(
            F.when(F.col("basket") == row.basket, 1 << index)
            for index, row in masked_baskets
        ),
        F.lit(0),
    )
    items = baskets.withColumns(
        {
            "bit": bit.cast("long"),
            "paired": basket_size > 1,
            "product": F.explode("products"),
        }
    )
    items = items.drop("products")
    mask = F.bit_or("bit")
    abandoned_mask = F.bit_or(F.when(F.col("abandoned"), F.col("bit")).otherwise(0))
    products = items.groupBy("product").agg(
        F.count("*").alias("support"), mask.alias("wide"), abandoned_mask.alias("left")
    )
    products = materialize(products.filter(F.col("support") >= min_baskets))

    is_unmasked = F.col("bit") == 0
    num_larger_baskets = F.bit_count(F.col("wide").bitwiseAND(F.col("bit") - 1))
    frequent_items = skew_safe_join(
        items.filter("paired"), products, ["product"], "inner"
    )
    pruned_baskets = frequent_items.filter(
        is_unmasked | (num_larger_baskets >= min_baskets - 1)
    ).groupBy("basket", "abandoned", "bit")
    pruned_baskets = pruned_baskets.agg(
        F.sort_array(F.collect_list("product")).alias("products")
    )
    weighted_baskets = pruned_baskets.select(
        "products",
        is_unmasked.cast("int"),
        (is_unmasked & F.col("abandoned")).cast("int"),
    )
    pairs = _count_pairs(
        weighted_baskets.toDF("products", "baskets", "abandoned_baskets")
    )

    for side in "ab":
        product_stats = products.toDF(*(f"{name}_{side}" for name in products.columns))
        pairs = skew_safe_join(pairs, product_stats, [f"product_{side}"], "inner")
    pair_count = F.col("baskets") + F.bit_count(
        F.col("wide_a").bitwiseAND(F.col("wide_b"))
    )
    abandoned_count = F.col("abandoned_baskets") + F.bit_count(
        F.col("left_a").bitwiseAND(F.col("left_b"))
    )
    return pairs.filter(pair_count >= min_baskets).select(
        "product_a",
        "product_b",
        pair_count.alias("baskets"),
        abandoned_count.alias("abandoned_baskets"),
        (pair_count / F.col("support_a")).alias("confidence_a"),
        (pair_count / F.col("support_b")).alias("confidence_b"),
        (
            pair_count
            * float(metrics["total"])
            / (F.col("support_a").cast("double") * F.col("support_b"))
        ).alias("lift"),
    )


def _count_pairs(weighted_baskets: DataFrame) -> DataFrame:
    """Sum the basket weights for each pair in the sorted ``products`` arrays.

    Each array is split into tiles: a block of leading products plus all the products after them. Grouping by tile
    merges identical baskets and distributes a large basket across tasks. Pairs are aggregated map-side before the
    shuffle.
    """
    weight_columns = ("baskets", "abandoned_baskets")
    sums = [F.sum(name).alias(name) for name in weight_columns]
    num_products = F.size("products")
    tile_starts = weighted_baskets.filter(num_products > 1).withColumn(
        "start", F.explode(F.sequence(F.lit(1), num_products - 1, F.lit(_TILE_SIZE)))
    )
    tiles = tile_starts.groupBy(
        F.slice("products", F.col("start"), num_products).alias("products")
    ).agg(*sums)
    first_products = tiles.select(
        "*",
        F.posexplode(F.slice("products", 1, _TILE_SIZE)).alias("index", "product_a"),
    )
    second_product = F.explode(
        F.slice("products", F.col("index") + 2, num_products)
    ).alias("product_b")
    return (
        first_products.select("product_a", second_product, *weight_columns)
        .groupBy("product_a", "product_b")
        .agg(*sums)
    )


def find_abandoned_itemsets(
    events: DataFrame, min_baskets: int = 3, min_share: float = 0.0002
) -> DataFrame:
    """Find frequent itemsets of two or more products in abandoned baskets.

    An itemset's support must reach both the count ``min_baskets`` and the fraction ``min_share``.
    """
    abandoned = build_baskets(events).filter("abandoned")
    baskets = materialize(
        abandoned.select(
            F.monotonically_increasing_id().alias("id"),
            F.col("products").alias("items"),
        )
    )
    total = baskets.count()
    min_support = max(1, min_baskets, math.ceil(Fraction(str(min_share)) * total))
    itemsets = find_frequent_itemsets(baskets, min_support).filter(F.size("items") > 1)
    return itemsets.select(
        F.col("items").alias("product_ids"),
        F.size("items").alias("bundle_size"),
        "baskets",
        F.try_divide("baskets", F.lit(total)).alias("share"),
    )
