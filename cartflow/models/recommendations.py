"""Product recommendations for recovery messages.

A product's score is the probability that the shopper interacts with it next: their affinity for its category times its
share of that category's audience. Affinity is estimated from the shopper's own views and adds, and is smoothed towards
global popularity when they have few interactions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.algorithms.joins import skew_safe_join
from cartflow.algorithms.ordered import group_sum, row_number, with_window_measures
from cartflow.functions.funnel import ADD_TO_CART, PAGE_VIEW, is_event_type
from cartflow.sources.scratch import materialize

# Category IDs (the ``shelf`` column) start at 1, so 0 is free to identify the global ranking.
_SHOP_WIDE_ID = 0


def recommend(
    events: DataFrame,
    catalog: DataFrame,
    until: datetime,
    top_k: int = 10,
    prior_weight: float = 3.0,
) -> DataFrame:
    """Return the ``top_k`` highest-scoring catalog products that each shopper hadn't viewed or added before ``until``.

    The ranking within a category is the same for all shoppers, so the only candidates are the first ``top_k`` unseen
    products of each category the shopper has interacted with, and of the whole catalog. This gives the exact top k
    without scoring every product.
    """
    interaction_events = events.filter(
        is_event_type(PAGE_VIEW, ADD_TO_CART)
        & (F.col("event_timestamp") < F.lit(until))
    )
    interactions = materialize(
        interaction_events.select("user_id", "product_id").distinct()
    )
    products = _rank_products(catalog, interactions)

    # Interactions are deduplicated, so the catalog size bounds each collected list, even for very active accounts.
    rank_columns = ["shelf", "shelf_rank", "shop_rank"]
    ranked_interactions = skew_safe_join(
        interactions,
        products.select("product_id", *rank_columns),
        ["product_id"],
        "inner",
    )
    shoppers = ranked_interactions.groupBy("user_id").agg(
        F.collect_list(F.struct(*rank_columns)).alias("seen")
    )

    def get_candidates(ranking_id: Column, seen_ranks: Column) -> Column:
        """Return a struct of the ranking ID, the number of products seen in it and its first ``top_k`` unseen ranks."""
        unseen_ranks = F.array_except(
            F.sequence(F.lit(1), F.size(seen_ranks) + top_k), seen_ranks
        )
        return F.struct(
            ranking_id.alias("list"),
            F.size(seen_ranks).alias("on_list"),
            F.slice(unseen_ranks, 1, top_k).alias("ranks"),
        )

    def get_category_candidates(category_id: Column) -> Column:
        return get_candidates(
            category_id,
            F.filter("seen", lambda product: product["shelf"] == category_id)[
                "shelf_rank"
            ],
        )

    seen_categories = F.array_distinct("seen.shelf")
    candidate_lists = F.array_append(
        F.transform(seen_categories, get_category_candidates),
        get_candidates(F.lit(_SHOP_WIDE_ID), F.col("seen.shop_rank")),
    )
    candidates = (
        shoppers.select(
            "user_id",
            seen_categories.alias("known"),
            F.size("seen").alias("in_shop"),
            candidate_lists.alias("lists"),
        )
        .select("user_id", "known", "in_shop", F.inline("lists"))
        .withColumn("rank", F.explode("ranks"))
        .drop("ranks")
    )
    ranking_keys = [
        F.struct(F.col("shelf").alias("list"), F.col("shelf_rank").alias("rank"))
    ]
    ranking_keys += [
        F.struct(F.lit(_SHOP_WIDE_ID).alias("list"), F.col("shop_rank").alias("rank"))
    ]
    product_lookup = products.select(
        "product_id",
        "shelf",
        "shelf_share",
        "shop_share",
        F.inline(F.array(*ranking_keys)),
    )

    # A global candidate also ranks near the top of its own category, so it is a duplicate if that category was seen.
    is_category_candidate = F.col("list") != _SHOP_WIDE_ID
    affinity = F.when(
        is_category_candidate, F.col("on_list") * F.col("shelf_share")
    ).otherwise(0.0)
    scored = (
        skew_safe_join(candidates, product_lookup, ["list", "rank"], "inner")
        .filter(is_category_candidate | ~F.array_contains("known", F.col("shelf")))
        .withColumn(
            "score",
            (affinity + prior_weight * F.col("shop_share"))
            / (F.col("in_shop") + prior_weight),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    )
    ranked = scored.select("user_id", rank.alias("product_rank"), "product_id", "score")
    return ranked.filter(F.col("product_rank") <= top_k)


def _rank_products(catalog: DataFrame, interactions: DataFrame) -> DataFrame:
    """Compute each product's popularity rank and audience share, globally and within its category.

    ``shelf`` identifies a category by the global rank of its top product. Null counts as its own category.
    """
    audiences = catalog.join(
        interactions.groupBy("product_id").count(), "product_id", "left"
    ).select(
        "product_id",
        "category",
        (F.zeroifnull("count") + 1).alias("audience"),
        (-F.zeroifnull("count")).alias("turn"),
    )
    audience = F.col("audience")
    category_window = Window.partitionBy("category")
    ranked = with_window_measures(
        audiences,
        [],
        ["turn", "product_id"],
        place=row_number(),
        total=group_sum(audience),
    )
    return materialize(
        ranked.select(
            "product_id",
            F.min("place").over(category_window).cast("int").alias("shelf"),
            F.row_number().over(category_window.orderBy("place")).alias("shelf_rank"),
            (audience / F.sum(audience).over(category_window)).alias("shelf_share"),
            F.col("place").cast("int").alias("shop_rank"),
            (audience / F.col("total")).alias("shop_share"),
        )
    )
