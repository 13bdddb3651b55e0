"""Cart abandonment and lost revenue by product and category."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.algorithms.joins import skew_safe_join
from cartflow.algorithms.ordered import (
    SLICE,
    following,
    group_sum,
    previous,
    row_number,
    running_sum,
    with_window_measures,
    with_slices,
)
from cartflow.functions.funnel import (
    ADD_TO_CART,
    CART_VIEW,
    CHECKOUT_COMPLETE,
    CHECKOUT_START,
    PAGE_VIEW,
    FUNNEL_STEPS,
    count_events,
    is_event_type,
    step_name,
    step_number,
)
from cartflow.functions.money import (
    sum_amounts,
    sum_line_amounts,
    to_money_or_zero,
    to_cents,
)
from cartflow.functions.times import floor_divide, week_start
from cartflow.schemas import CART_KEY, EVENT_KEY


def _build_cart_lines(events: DataFrame, dimensions: Mapping[str, Column]) -> DataFrame:
    """Return one row per session and combination of ``dimensions``, with its views, adds and session outcome.

    Events are aggregated into lines before the per-session window, so even an unbounded session's window partition
    has at most one row per combination.
    """
    is_add = is_event_type(ADD_TO_CART)
    lines = events.groupBy(
        *CART_KEY, *(value.alias(name) for name, value in dimensions.items())
    ).agg(
        count_events(PAGE_VIEW).alias("views"),
        count_events(ADD_TO_CART).alias("adds"),
        F.sum(F.when(is_add, F.col("quantity"))).alias("units"),
        sum_line_amounts(is_add).alias("amount"),
        F.max(step_number()).alias("furthest_step"),
    )
    lines = lines.withColumn(
        "furthest_step", F.max("furthest_step").over(Window.partitionBy(*CART_KEY))
    )
    return lines.withColumn(
        "left",
        (F.col("adds") > 0)
        & (F.col("furthest_step") < FUNNEL_STEPS.index(CHECKOUT_COMPLETE)),
    )


def _filter_adds_and_purchases(events: DataFrame) -> DataFrame:
    return events.filter(is_event_type(ADD_TO_CART, CHECKOUT_COMPLETE))


def get_cart_contents(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """List each abandoned cart's products with their current catalog names, sorted by amount descending."""
    lines = _build_cart_lines(
        _filter_adds_and_purchases(events), {"product_id": F.col("product_id")}
    ).filter(F.col("left"))
    enriched_lines = skew_safe_join(
        lines, catalog.select("product_id", "product_name"), ["product_id"]
    )
    amount = to_money_or_zero("amount")
    product = F.struct(
        "product_id",
        "product_name",
        F.zeroifnull("units").alias("units"),
        amount.alias("amount"),
    )
    sort_entry = F.when(
        F.isnotnull("product_id"),
        F.struct((-amount).alias("negated"), product.alias("product")),
    )
    carts = enriched_lines.groupBy(*CART_KEY).agg(
        F.sort_array(F.collect_list(sort_entry))["product"].alias("products")
    )
    return carts.select(
        *CART_KEY, F.size("products").alias("product_count"), "products"
    )


def compute_product_losses(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute viewed, carted and abandoned session counts and lost value for each product in the catalog or events."""
    count_conditions = {
        "viewed_sessions": F.col("views") > 0,
        "carted_sessions": F.col("adds") > 0,
        "abandoned_sessions": "left",
    }
    totals = (
        _build_cart_lines(events, {"product_id": F.col("product_id")})
        .filter(F.isnotnull("product_id"))
        .groupBy("product_id")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            sum_amounts(F.when(F.col("left"), F.col("amount"))).alias("lost"),
        )
    )
    return totals.join(catalog, "product_id", "full").select(
        "product_id",
        "product_name",
        "category",
        *(F.zeroifnull(name).alias(name) for name in count_conditions),
        to_money_or_zero("lost").alias("lost_value"),
        F.try_divide("abandoned_sessions", "carted_sessions").alias("abandoned_share"),
    )


def get_top_lost_products(
    events: DataFrame, catalog: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` products by abandoned value for each week and catalog category."""
    dimensions = {
        "product_id": F.col("product_id"),
        "week_start": week_start("event_timestamp"),
    }
    losses = (
        _build_cart_lines(_filter_adds_and_purchases(events), dimensions)
        .filter(F.col("left") & F.isnotnull("week_start"))
        .groupBy(*dimensions)
        .agg(
            to_money_or_zero(sum_amounts("amount")).alias("lost_value"),
            F.count("*").alias("carts"),
        )
        .join(catalog.select("product_id", "category"), "product_id")
    )
    rank = F.row_number().over(
        Window.partitionBy("week_start", "category").orderBy(
            F.desc("lost_value"), "product_id"
        )
    )
    ranked = losses.select(
        "week_start",
        "category",
        rank.alias("product_rank"),
        "product_id",
        "lost_value",
        "carts",
    )
    return ranked.filter(F.col("product_rank") <= top_n)


def build_lost_value_cube(events: DataFrame) -> DataFrame:
    """Build a cube of abandoned cart counts and value by category, week and exit stage.

    ``summed_over`` is the grouping id, a bitmask of the rolled-up dimensions: 4 for category, 2 for week and 1 for
    stage. It distinguishes subtotals from actual nulls.
    """
    dimensions = {
        "category": F.col("category"),
        "week_start": week_start("event_timestamp"),
    }
    steps = events.filter(
        is_event_type(ADD_TO_CART, CART_VIEW, CHECKOUT_START, CHECKOUT_COMPLETE)
    )

    # Flag one line per cart in each subtotal so that cart counts can be summed. A distinct count
    # would shuffle every line eight times.
    def is_first_cart_line(*partition_by: str) -> Column:
        return (
            F.row_number().over(
                Window.partitionBy(*CART_KEY, *partition_by).orderBy(*dimensions)
            )
            == 1
        )

    cart_flags = [
        F.lit(True),
        is_first_cart_line("category"),
        is_first_cart_line("week_start"),
        is_first_cart_line(),
    ]
    base_aggregates = (
        _build_cart_lines(steps, dimensions)
        .filter(F.col("left"))
        .withColumns({f"carts_{level}": flag for level, flag in enumerate(cart_flags)})
        .groupBy(*dimensions, step_name(F.col("furthest_step")).alias("exit_stage"))
        .agg(
            sum_amounts("amount").alias("amount"),
            *(F.count_if(f"carts_{n}").alias(f"carts_{n}") for n in range(4)),
        )
    )
    cube = base_aggregates.cube(*dimensions, "exit_stage").agg(
        F.grouping_id().cast("int").alias("summed_over"),
        F.array(*(F.sum(f"carts_{level}") for level in range(4))).alias("carts"),
        to_money_or_zero(sum_amounts("amount")).alias("lost_value"),
    )
    cart_count = F.get("carts", F.shiftright("summed_over", 1)).alias("carts")
    return cube.select(
        "summed_over", *dimensions, "exit_stage", cart_count, "lost_value"
    )


def compute_outcomes_by_price_offset(
    events: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Count adds and abandoned adds by catalog category and offset from list price, floored to a whole percent."""
    prices = catalog.select(
        "product_id", "category", to_cents("list_price").alias("listed")
    )
    lines = _filter_adds_and_purchases(events).select(
        *EVENT_KEY, "product_id", "price", "quantity"
    )
    priced_lines = skew_safe_join(lines, prices, ["product_id"])
    offered_cents = to_cents("price")
    list_cents = F.col("listed")
    offset = F.when(
        (offered_cents > 0) & (list_cents > 0),
        floor_divide((offered_cents - list_cents) * 100, list_cents),
    )
    return (
        _build_cart_lines(
            priced_lines, {"category": F.col("category"), "offset_percent": offset}
        )
        .filter((F.col("adds") > 0) & F.isnotnull("offset_percent"))
        .groupBy("category", "offset_percent")
        .agg(
            F.sum("adds").alias("adds"),
            F.sum(F.col("adds") * F.col("left").cast("int")).alias("abandoned_adds"),
        )
        .withColumn("abandoned_share", F.col("abandoned_adds") / F.col("adds"))
    )


def build_name_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of product names, with versioned, contiguous and non-overlapping validity periods.

    If several names share a timestamp, the one that sorts first is used. Reverting to an old name starts a new period.
    """
    runs = _find_name_runs(events)
    name = F.col("product_name")
    count = F.col("count")
    window_args = (["product_id"], ["valid_from"])
    windowed_runs = with_window_measures(
        runs,
        *window_args,
        was=previous(name),
        through=running_sum(count),
        total=group_sum(count),
    )
    renames = windowed_runs.filter(~name.eqNullSafe(F.col("was"))).withColumn(
        "before", F.col("through") - count
    )
    periods = with_window_measures(
        renames,
        *window_args,
        version_number=row_number(),
        next=following(F.struct("valid_from", "before")),
    )
    return periods.select(
        "product_id",
        "version_number",
        "product_name",
        "valid_from",
        F.col("next.valid_from").alias("valid_to"),
        (F.coalesce("next.before", "total") - F.col("before")).alias("event_count"),
    )


def _find_name_runs(events: DataFrame) -> DataFrame:
    """Return the start time and event ``count`` of each run of the same name. Runs are split at slice boundaries."""
    named_events = events.select(
        "product_id", F.col("event_timestamp").alias("at"), "product_name"
    ).dropna()
    partition_by = ["product_id", SLICE]
    name = F.col("product_name")
    slice_window = Window.partitionBy(*partition_by).orderBy("at", name)
    return (
        with_slices(named_events, ["product_id"], ["at"])
        .groupBy(*partition_by, "at", name)
        .count()
        .withColumn("outranked", F.col("at").eqNullSafe(F.lag("at").over(slice_window)))
        .filter(~F.col("outranked"))
        .withColumn("renamed", ~name.eqNullSafe(F.lag(name).over(slice_window)))
        .withColumn("run", F.count_if("renamed").over(slice_window))
        .groupBy(*partition_by, "run", name)
        .agg(F.min("at").alias("valid_from"), F.sum("count").alias("count"))
        .drop(SLICE, "run")
    )
