"""Monetary aggregation that is deterministic to the cent, regardless of row order.

Prices arrive as doubles, and floating-point sums depend on the order of addition. Each line total is therefore
converted to an *amount* struct, and only the final sum is rounded to cents. The struct has two fields: ``exact``, a
fixed-point integer in units of 1e-12, and ``huge``, a double that sums the line totals too large for fixed point.
A field is null if no line item contributes to it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartflow.schemas import AMOUNT

_LARGEST_LONG = 9e18
_LINE_TYPE = "decimal(28,0)"
_HUGE_THRESHOLD = 1e15
_UNITS_PER_CENT = 10**10


def is_finite(value: Column | str) -> Column:
    """Return whether the value is finite: false for NaN and infinities, null for null input."""
    return F.abs(value) < float("inf")


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every other number."""
    return F.nanvl(value, F.lit(None).cast("double"))


def _to_integral_decimal(value: Column) -> Column:
    """Cast an integer-valued double to decimal, or null if it is non-finite or exceeds 28 digits.

    Casting via long is three times as fast as the direct cast, which formats the double as a string.
    """
    fits_in_long = F.abs(value) < _LARGEST_LONG
    return F.when(fits_in_long, value.cast("long").cast(_LINE_TYPE)).otherwise(
        value.try_cast(_LINE_TYPE)
    )


def to_cents(price_col: str) -> Column:
    """Convert a price to integer cents, rounding half up. Non-finite prices become null."""
    return _to_integral_decimal(F.rint(F.round(price_col, 2) * 100))


def _line_parts() -> tuple[Column, Column]:
    price = F.col("price")
    total = F.col("price") * F.col("quantity")
    # Fast path: nearly all prices have at most six decimal places, so long arithmetic is sufficient.
    use_fast_path = (F.rint(price * 1e6) / 1e6 == price) & (
        F.abs(total) < _LARGEST_LONG / 1e12
    )
    exact = F.when(
        use_fast_path, (F.rint(total * 1e6).cast("long") * 10**6).cast(_LINE_TYPE)
    )
    exact = exact.when(
        F.abs(total) < _HUGE_THRESHOLD,
        (total.try_cast("decimal(27,12)") * 10**12).cast(_LINE_TYPE),
    )
    return exact, F.when((F.abs(total) >= _HUGE_THRESHOLD) & is_finite(total), total)


def _amount_struct(exact: Column, huge: Column) -> Column:
    return F.struct(exact.alias("exact"), huge.alias("huge"))


def _amount_fields(amount: Column | str) -> list[Column]:
    return [
        (F.col(amount) if isinstance(amount, str) else amount)[name]
        for name in AMOUNT.names
    ]


def line_amount() -> Column:
    """Return price * quantity as an amount struct. Both fields are null if either input is null or non-finite."""
    return _amount_struct(*_line_parts())


def sum_line_amounts(condition: Column | None = None) -> Column:
    """Sum the line amounts in each group, optionally only for events matching ``condition``."""
    return _amount_struct(
        *(
            F.sum(field if condition is None else F.when(condition, field))
            for field in _line_parts()
        )
    )


def sum_amounts(amount: Column | str, weight: Column | None = None) -> Column:
    """Sum the amount structs in each group, optionally multiplying each by ``weight``."""
    return _amount_struct(
        *(
            F.sum(field if weight is None else field * weight)
            for field in _amount_fields(amount)
        )
    )


def to_money(amount: Column | str) -> Column:
    """Convert an amount struct to currency units, rounded half up to cents, or null if it has no line items."""
    exact, huge = _amount_fields(amount)
    rounded = (F.round(exact, -10) / _UNITS_PER_CENT).cast("double") / 100
    return F.when(huge.isNull(), rounded).otherwise(
        F.coalesce(rounded, F.lit(0.0)) + huge
    )


def to_money_or_zero(amount: Column | str) -> Column:
    """Apply ``to_money``, defaulting to zero when there are no line items."""
    return F.coalesce(to_money(amount), F.lit(0.0))


def percent(part: Column, total: Column) -> Column:
    """Return 100 * part / total, rounded half up to two decimal places, or 0 if the total is 0."""
    return F.coalesce(F.round(F.try_divide(part * 100.0, total), 2), F.lit(0.0))
