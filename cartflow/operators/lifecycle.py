"""Cart state transitions, based on event arrival time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.algorithms.ordered import (
    following,
    previous,
    running_sum,
    with_window_measures,
)
from cartflow.functions.times import to_micros
from cartflow.schemas import CART_KEY

COUNT_COLUMNS = ("item_count", "add_count", "checkout_count")


def compute_state_changes(
    arrivals: DataFrame, inactivity_timeout: timedelta
) -> DataFrame:
    """Return each cart ``state`` change with its time in microseconds (``at``) and cumulative ``item_count``.

    ``arrivals`` holds the ``COUNT_COLUMNS`` per cart and ``arrived`` time; its other columns are passed through. A
    row with a null time summarises all events that arrived more than ``inactivity_timeout`` before the others.

    A cart is opened by its first add unless a purchase has arrived by then, abandoned after each gap longer than
    ``inactivity_timeout``, and resumed by the next arrival. Its first purchase moves it to bought, a terminal state.
    """
    arrived = F.col("arrived")
    timeout_micros = to_micros(inactivity_timeout)
    running_totals = {
        f"total_{name}": running_sum(F.col(name)) for name in COUNT_COLUMNS
    }
    windowed = with_window_measures(
        arrivals,
        CART_KEY,
        ["arrived"],
        earlier=previous(arrived),
        later=following(arrived),
        **running_totals,
    )

    adds = F.col("total_add_count")
    purchases = F.col("total_checkout_count")
    is_open = (adds > 0) & (purchases == 0)
    was_open = (adds > F.col("add_count")) & (purchases == F.col("checkout_count"))
    has_gap_before = ~(arrived - F.col("earlier") <= timeout_micros).eqNullSafe(True)
    has_gap_after = ~(F.col("later") - arrived <= timeout_micros).eqNullSafe(True)
    arrival_state = F.when(is_open & ~was_open, "opened").when(
        was_open & ~is_open, "bought"
    )
    changes = F.array(
        F.struct(
            arrived.alias("at"),
            arrival_state.when(was_open & has_gap_before, "resumed").alias("state"),
        ),
        F.struct(
            (arrived + timeout_micros).alias("at"),
            F.when(is_open & has_gap_after, "abandoned").alias("state"),
        ),
    )
    passthrough_columns = (
        name for name in arrivals.columns if name not in COUNT_COLUMNS
    )
    state_changes = windowed.select(
        *passthrough_columns,
        F.inline(changes),
        F.col("total_item_count").alias("item_count"),
    )
    return state_changes.dropna(subset=["at", "state"])
