"""Tests that publishing evaluates its result in a single pass while still validating row counts."""

import pytest

from cartflow import schemas
from cartflow.jobs.analysis import publish, publish_hourly
from cartflow.operators.hourly import hourly_stats, session_hours
from cartflow.sources.tables import CartsTable
from tests.support import at, cart, make_event, frame, collect_rows, values, work_done


def test_publish_to_single_target_does_not_read_it_back(spark, shop):
    carts_df = frame(spark, schemas.CART, (cart(f"s{n}") for n in range(100)))
    with work_done(spark) as metrics:
        assert publish(carts_df, [shop.lake_carts]) == 100
    assert (metrics["read"], metrics["written"]) == (0, 100)


@pytest.mark.parametrize(
    "rows", [[], [cart(None, None, None, None), cart("")] * 2], ids=["none", "odd"]
)
def test_row_count_handles_nulls_duplicates_and_empty_input(spark, shop, rows):
    carts_df = frame(spark, schemas.CART, rows)
    for _ in range(2):
        assert publish(carts_df, [shop.lake_carts, shop.carts]) == len(rows)
    assert values(shop.carts.read(spark)) == values(carts_df)


def test_catalog_table_can_be_first_target(spark, shop):
    assert (
        publish(
            frame(spark, schemas.CART, map(cart, "ab")),
            [CartsTable("first_carts", "catalog"), shop.carts],
        )
        == 2
    )


def test_publish_raises_on_row_count_mismatch(spark, shop):
    class LossyCartsTable(CartsTable):
        def replace(self, df):
            super().replace(df.limit(1))

    with pytest.raises(RuntimeError, match="holds 1 rows, but 2 were published"):
        publish(
            frame(spark, schemas.CART, map(cart, "ab")),
            [shop.lake_carts, LossyCartsTable(shop.carts.location)],
        )


def test_hourly_stats_are_published_in_order_without_range_partitioning(
    spark, shop, capsys
):
    timestamps = [at(120), None, at(0), at(0), None, at(-60)]
    shop.events.replace(
        frame(
            spark,
            schemas.CLEAN_EVENT,
            [make_event(None, "add_to_cart", timestamp) for timestamp in timestamps],
        )
    )
    assert publish_hourly(spark, shop.events, [shop.lake_hourly, shop.hourly]) == 4
    for table in (shop.lake_hourly, shop.hourly):
        assert [row["hour"] for row in collect_rows(table.read(spark))] == [
            None,
            9,
            10,
            12,
        ]
    hourly_stats(session_hours(shop.events.read(spark))).explain()
    assert "rangepartitioning" not in capsys.readouterr().out
