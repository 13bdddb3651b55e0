"""Level-wise frequent itemset mining with Apriori (Agrawal and Srikant, VLDB 1994).

A basket generates a candidate only if it contains two frequent itemsets that differ in their last item, so its
subsets are never fully enumerated. MLlib's FP-growth would need fewer passes, but its tree is as deep as the largest
basket, and a single basket with thousands of frequent items crashes the executor.

The largest baskets are excluded from candidate generation. Fewer are excluded than the minimum support count, so
every frequent itemset is still generated by another basket. Their support is counted from a bitmask with one bit
per excluded basket; an itemset's mask is the bitwise AND of its items' masks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.algorithms.joins import skew_safe_join
from cartflow.sources.scratch import materialize

_MASK_BITS = 63


def find_frequent_itemsets(baskets: DataFrame, min_support_count: int) -> DataFrame:
    """Return all itemsets meeting ``min_support_count``, as sorted ``items`` and an exact count of ``baskets``.

    The input must be materialized, with a unique integer ``id`` and distinct ``items`` for each basket.
    """
    largest_baskets = (
        baskets.orderBy(F.size("items").desc(), "id")
        .select("id")
        .take(min(min_support_count - 1, _MASK_BITS))
    )
    basket_bit = F.coalesce(
        *(
            F.when(F.col("id") == row.id, 1 << i)
            for i, row in enumerate(largest_baskets)
        ),
        F.lit(0),
    )
    # Each row is a candidate itemset (prefix ``stem`` plus ``item``) found in ``weight`` equivalent baskets.
    candidates = baskets.select(
        "id",
        (basket_bit == 0).cast("long").alias("weight"),
        F.array().cast(baskets.schema["items"].dataType).alias("stem"),
        F.explode("items").alias("item"),
        basket_bit.cast("long").alias("mask"),
    )
    levels = []
    while True:
        support_counts = candidates.groupBy("stem", "item").agg(
            F.bit_or("mask").alias("mask"),
            (F.sum("weight") + F.bit_count(F.bit_or("mask"))).alias("baskets"),
        )
        levels.append(
            materialize(support_counts.filter(F.col("baskets") >= min_support_count))
        )
        # A frequent itemset of size n + 1 requires n + 1 frequent subsets of size n.
        if levels[-1].count() <= len(levels):
            break
        candidates = _extend_candidates(candidates, levels[-1])
    return reduce(DataFrame.union, levels).select(
        F.array_append("stem", F.col("item")).alias("items"), "baskets"
    )


def _extend_candidates(
    candidates: DataFrame, frequent_itemsets: DataFrame
) -> DataFrame:
    """Generate candidates one item larger, merging baskets that have the same prefix and remaining items."""
    prefix_groups = (
        skew_safe_join(
            candidates.filter("weight > 0").drop("mask"),
            frequent_itemsets,
            ["stem", "item"],
            "inner",
        )
        .groupBy("id", "weight", "stem")
        .agg(F.sort_array(F.collect_list(F.struct("item", "mask"))).alias("ends"))
    )
    prefix_extensions = prefix_groups.select(
        "*", F.posexplode(F.slice("ends", 1, F.size("ends") - 1)).alias("index", "head")
    )
    merged = prefix_extensions.groupBy(
        F.array_append("stem", F.col("head.item")).alias("stem"),
        F.col("head.mask").alias("stem_mask"),
        F.slice("ends", F.col("index") + 2, F.size("ends")).alias("ends"),
    ).agg(F.sum("weight").alias("weight"))
    next_candidates = materialize(
        merged.withColumn("id", F.monotonically_increasing_id())
    ).select("*", F.inline("ends"))
    return next_candidates.select(
        "id",
        "weight",
        "stem",
        "item",
        F.col("mask").bitwiseAND(F.col("stem_mask")).alias("mask"),
    )
