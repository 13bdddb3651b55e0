"""Business rules that assign a recovery message and channel to each cart."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartflow.functions.money import is_finite, nan_to_null

EMAIL, PUSH = "email", "push"
INITIAL, ESCALATION = "initial", "escalation"
OPEN, CLICK = "open", "click"
DISCOUNT = "discount"
URGENCY = "urgency"
STANDARD = "standard"
TROUBLE = "trouble"

# Maps each segment to its channel and user-facing message.
OFFERS = {
    DISCOUNT: (EMAIL, "10% discount — complete your order"),
    URGENCY: (PUSH, "Your cart is waiting — items selling fast!"),
    STANDARD: (EMAIL, "You left something behind"),
    TROUBLE: (EMAIL, "Having trouble?"),
}

# Dispatch log line format: amount, channel, message and truncated user ID.
LOG_LINE = '[recovery] $%-8s → %-5s  "%s"  user=%s'


@dataclass(frozen=True)
class RecoveryRules:
    """Cart value thresholds: carts above ``high`` get a discount, and those below ``low`` a low-cost push."""

    high: float = 100.0
    low: float = 30.0

    def segment(
        self,
        returning: Column | None = None,
        stalled: Column | None = None,
        of: str = "cart_value",
    ) -> Column:
        """Assign a segment based on the value in column ``of``. Null and NaN values get the standard email.

        If ``returning`` is given, discounts are limited to returning users and urgency pushes to new users. If
        ``stalled`` is given, an incomplete checkout takes precedence over the value thresholds.
        """
        value = nan_to_null(of)
        is_discount = value > self.high
        is_urgency = value < self.low
        if returning is not None:
            is_discount = is_discount & returning
            is_urgency = is_urgency & ~returning
        value_segment = (
            F.when(is_discount, DISCOUNT).when(is_urgency, URGENCY).otherwise(STANDARD)
        )
        return (
            value_segment
            if stalled is None
            else F.when(stalled, TROUBLE).otherwise(value_segment)
        )


@dataclass(frozen=True)
class ContactLimits:
    """Suppression rules for a recovery run. Suppressed carts stay pending.

    ``holdout_share`` is the fraction of users in the control group, who are never messaged. ``quiet`` sets an optional
    frequency cap: a user gets at most one message per run, and none within that interval of their previous message.
    """

    holdout_share: float = 0.0
    quiet: timedelta | None = None
    salt: str = "recovery-holdout"

    def is_held_out(self) -> Column:
        """Return whether the row's user is in the control group.

        A salted hash maps each user to a deterministic value in [0, 1), so assignment is stable across reruns and new
        carts, and increasing the share only adds users.
        """
        return (
            F.shiftrightunsigned(F.xxhash64(F.lit(self.salt), "user_id"), 11) / 2**53
            < self.holdout_share
        )


DEFAULT_RULES = RecoveryRules()
NO_LIMITS = ContactLimits()


def offer_columns() -> dict[str, Column]:
    """Derive the ``channel`` and ``message`` columns from ``segment``."""
    cases = [(F.col("segment") == segment, offer) for segment, offer in OFFERS.items()]
    return {
        "channel": F.coalesce(
            *(F.when(condition, channel) for condition, (channel, _) in cases)
        ),
        "message": F.coalesce(
            *(F.when(condition, message) for condition, (_, message) in cases)
        ),
    }


def is_initial_email() -> Column:
    """Return whether a ledger row is a cart's initial message and was sent by email."""
    return (F.col("step") == INITIAL) & (F.col("channel") == EMAIL)


def action_line() -> Column:
    """Format a recovery action as a dispatch log line."""
    amount = F.when(
        is_finite("cart_value"), F.format_string("%.2f", F.round("cart_value", 2))
    ).otherwise("null")
    return F.format_string(
        LOG_LINE, amount, "channel", "message", F.substring("user_id", 1, 8)
    )
