"""The recovery stage: reads published carts and appends actions to the ledger that senders consume.

The ledger, not the sent flag, is the source of truth for whether a cart has been messaged. Actions are appended
before flags are set, so neither a failure between the two steps nor a rebuild that resets flags causes a resend.
"""

from __future__ import annotations

import logging
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.functions.rules import (
    DEFAULT_RULES,
    ESCALATION,
    INITIAL,
    NO_LIMITS,
    ContactLimits,
    RecoveryRules,
)
from cartflow.operators.recovery import (
    format_action_lines,
    classify_recovery,
    escalate_channel,
    filter_pending_carts,
    summarise_actions,
    sending_priority,
    to_ledger_rows,
)
from cartflow.operators.restraint import apply_contact_limits
from cartflow.schemas import CART_KEY
from cartflow.sources.scratch import materialize, materialize_with_metrics
from cartflow.sources.tables import CartsTable, EngagementTable, RecoveryLedger

log = logging.getLogger(__name__)


def record_actions(
    actions: DataFrame,
    ledger: RecoveryLedger,
    step: str,
    run_id: str | None = None,
    now: datetime | None = None,
) -> dict[str, int]:
    """Append actions to the ledger, if there are any, and return the action counts by channel."""
    run_id = run_id or f"run-{uuid4().hex}"
    # Materialize first, because the actions are derived from the ledger that is about to be modified.
    ledger_rows = materialize(to_ledger_rows(actions, step, run_id, now))
    summary = summarise_actions(ledger_rows).first().asDict()
    if summary["total_actions"]:
        ledger.append(ledger_rows)
    log.info("%s, step %s: %s", run_id, step, summary)
    return summary


def send_pending(
    spark: SparkSession,
    carts: CartsTable,
    outbox: RecoveryLedger,
    rules: RecoveryRules = DEFAULT_RULES,
    limits: ContactLimits = NO_LIMITS,
    run_id: str | None = None,
    now: datetime | None = None,
) -> dict[str, int]:
    """Append an action for each pending cart that is not yet in the outbox, subject to the contact ``limits``."""
    unsent_carts = outbox.missing(filter_pending_carts(carts.read(spark)))
    actions = classify_recovery(
        apply_contact_limits(unsent_carts, outbox.read_or_empty(spark), limits, now),
        rules,
    )
    return record_actions(actions, outbox, INITIAL, run_id, now)


def find_carts_to_mark(
    spark: SparkSession, carts: CartsTable, ledger: RecoveryLedger
) -> DataFrame:
    """Return the carts that have a ledger row but are not yet flagged as sent."""
    return ledger.present(carts.read(spark).filter("not recovery_sent"))


def mark_carts_sent(to_mark: DataFrame, carts: CartsTable) -> int:
    """Set the sent flag on the given carts and return their count. Only those rows are upserted."""
    carts.finish_rewrite(to_mark.sparkSession)
    marked, metrics = materialize_with_metrics(
        to_mark.withColumn("recovery_sent", F.lit(True)), carts=F.count("*")
    )
    if metrics["carts"]:
        carts.upsert(marked)
    log.info("marked %d carts in %s", metrics["carts"], carts.location)
    return metrics["carts"]


def mark_dispatched(
    spark: SparkSession, carts: CartsTable, ledger: RecoveryLedger
) -> int:
    """Set the sent flag on only the pending carts that have a ledger row, and return their count."""
    return mark_carts_sent(find_carts_to_mark(spark, carts, ledger), carts)


def dispatch(
    spark: SparkSession,
    carts: CartsTable,
    outbox: RecoveryLedger,
    rules: RecoveryRules = DEFAULT_RULES,
    limits: ContactLimits = NO_LIMITS,
    run_id: str | None = None,
    now: datetime | None = None,
) -> dict[str, int]:
    """Send and then mark the pending carts, and return the action counts. Writes nothing if no cart is pending."""
    carts.finish_rewrite(spark)
    pending_carts = carts.read(spark).filter("not recovery_sent")
    if pending_carts.isEmpty():
        log.info("no cart is pending in %s", carts.location)
        return dict.fromkeys(
            summarise_actions(classify_recovery(pending_carts)).columns, 0
        )
    summary = send_pending(spark, carts, outbox, rules, limits, run_id, now)
    mark_dispatched(spark, carts, outbox)
    return summary


def escalate(
    spark: SparkSession,
    ledger: RecoveryLedger,
    engagement: EngagementTable,
    run_id: str | None = None,
    now: datetime | None = None,
) -> dict[str, int]:
    """Append a push action for every cart whose email was opened but not clicked, once per cart."""
    push_actions = escalate_channel(ledger.read(spark), engagement.read(spark))
    return record_actions(push_actions, ledger, ESCALATION, run_id, now)


def write_dispatch_log(
    spark: SparkSession,
    carts: CartsTable,
    output_dir: str,
    rules: RecoveryRules = DEFAULT_RULES,
) -> DataFrame:
    """Write one line per pending cart, in sending order, to a new ``output_dir`` as UTF-8 text; return the lines."""
    actions = classify_recovery(filter_pending_carts(carts.read(spark)), rules)
    format_action_lines(actions.orderBy(sending_priority(), *CART_KEY)).select(
        "line"
    ).write.text(output_dir)
    return format_action_lines(actions)
