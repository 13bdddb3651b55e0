"""Run the stages, jobs, streams, reports and queries from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.functions.rules import DEFAULT_RULES, ContactLimits, RecoveryRules
from cartflow.jobs.analysis import refresh_hourly, store_daily_audience, upsert_carts
from cartflow.jobs.cleaning import merge_new_events, quarantine_rejects
from cartflow.jobs.erasure import erase_users
from cartflow.jobs.maintenance import (
    backfill_raw,
    compact_ledger,
    compact_raw,
    replay_events,
    replay_repaired,
)
from cartflow.jobs.recovery import escalate, mark_dispatched, write_dispatch_log
from cartflow.jobs.stages import STAGES, catch_up, run_stages
from cartflow.operators.hourly import build_hourly_report
from cartflow.operators.quality import compute_table_stats
from cartflow.operators.recovery import get_top_carts
from cartflow.plans import (
    carts,
    ingestion,
    journeys,
    predictions,
    products,
    quality,
    realtime,
    recovery,
    shoppers,
    trends,
)
from cartflow.session import build_session
from cartflow.sources.event_log import KafkaLog
from cartflow.sources.shop import Shop
from cartflow.streaming.abandonment import (
    GAP,
    LATENESS,
    detect_abandonment,
    dispatch_on_abandonment,
    store_late_bursts,
)
from cartflow.streaming.escalation import escalate_unclicked
from cartflow.streaming.landing import clean_stream, land_stream
from cartflow.streaming.lifecycle import announce_cart_changes
from cartflow.streaming.live_tables import (
    maintain_carts,
    maintain_category_funnel,
    maintain_hourly_outcomes,
)
from cartflow.streaming.runner import DRAIN, EVERY_30_SECONDS

Query = Callable[..., DataFrame]

JOBS = {
    "merge": "add newly landed events to the clean table (--since)",
    "catch-up": "merge, and then update only the carts that those events touch (--since)",
    "refresh-hourly": "merge, and then add only the new events to the hourly statistics (--since)",
    "quarantine": "store the raw records that cleaning rejects",
    "repair": "publish the quarantined events that can be repaired to the log",
    "backfill": "land the log records that the raw table lacks",
    "compact": "merge the raw table's small files, up to yesterday (--file-mb)",
    "compact-carts": "fold the changes to the carts tables into their own files",
    "compact-ledger": "merge the ledger's small files",
    "erase": "remove the shoppers in erasure_requests from every table",
    "replay": "publish the clean table's events to the log",
    "upsert-carts": "merge the clean table's sessions into the warehouse carts",
    "mark-sent": "set sent flags from the ledger",
    "escalate": "send a push for each email that was opened and not clicked",
    "dispatch-log": "write a line of text for each pending cart",
    "late-events": "store and count the events that came after their burst was emitted (--gap)",
    "audience": "store a daily sketch of abandoners",
}
STREAMS = {
    "land": "log to raw table",
    "clean": "log to clean table",
    "detect": "emit a cart when its session falls quiet",
    "dispatch": "log to recovery message",
    "escalate": "call for a push when an opened email's day is up",
    "lifecycle": "announce when each cart opens, goes quiet, is resumed or is bought",
    "carts": "keep the abandoned carts current",
    "hourly": "keep outcomes per clock hour current",
    "funnel": "keep the sliding category funnel current",
}
REPORTS = {
    "counts": "rows in the clean table and in each warehouse table",
    "top-carts": "the ten most valuable carts in the warehouse",
    "hourly": "abandonment by hour of day, from the warehouse",
}


def named_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    modules = (
        ingestion,
        quality,
        carts,
        recovery,
        journeys,
        trends,
        products,
        shoppers,
        realtime,
        predictions,
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _run(spark: SparkSession, shop: Shop, args: argparse.Namespace) -> None:
    rules = RecoveryRules(args.high, args.low)
    limits = ContactLimits(args.holdout, args.quiet)
    run_stages(spark, shop, args.stage or STAGES, args.min_span_minutes, rules, limits)


def _job(spark: SparkSession, shop: Shop, args: argparse.Namespace) -> None:
    now = datetime.now(UTC)
    is_recent = F.col("ingestion_date") >= args.since
    match args.name:
        case "merge":
            merge_new_events(shop.raw.read(spark).filter(is_recent), shop.events)
        case "catch-up":
            catch_up(
                shop.raw.read(spark).filter(is_recent), shop, args.min_span_minutes
            )
        case "refresh-hourly":
            raw_df = shop.raw.read(spark).filter(is_recent)
            refresh_hourly(
                raw_df, shop.events, shop.session_hours, [shop.lake_hourly, shop.hourly]
            )
        case "quarantine":
            quarantine_rejects(spark, shop.raw, shop.quarantine)
        case "repair":
            replay_repaired(spark, shop.quarantine, shop.events, shop.log)
        case "backfill":
            backfill_raw(spark, shop.log, shop.raw)
        case "compact":
            compact_raw(spark, shop.raw, args.file_mb << 20, before=now.date())
        case "compact-carts":
            for table in (shop.lake_carts, shop.carts):
                table.compact(spark)
        case "compact-ledger":
            compact_ledger(spark, shop.ledger)
        case "erase":
            erase_users(shop.erasure_requests.read(spark), shop.personal_tables)
        case "replay":
            replay_events(spark, shop.events, shop.log)
        case "upsert-carts":
            upsert_carts(spark, shop.events, shop.carts, args.min_span_minutes)
        case "mark-sent":
            mark_dispatched(spark, shop.carts, shop.ledger)
        case "escalate":
            escalate(spark, shop.ledger, shop.engagement)
        case "dispatch-log":
            output_dir = shop.path(f"dispatch_log/{now:%Y%m%dT%H%M%S}")
            write_dispatch_log(
                spark, shop.carts, output_dir, RecoveryRules(args.high, args.low)
            )
        case "late-events":
            store_late_bursts(
                spark, shop.events, shop.bursts, shop.overtaken_bursts, args.gap
            )
        case "audience":
            store_daily_audience(spark, shop.events, shop.daily_audience)


def _stream(spark: SparkSession, shop: Shop, args: argparse.Namespace) -> None:
    stream_args = shop.checkpoint(args.name), args.trigger
    match args.name:
        case "land":
            query = land_stream(spark, shop.log, shop.raw, *stream_args)
        case "clean":
            query = clean_stream(spark, shop.log, shop.events, *stream_args)
        case "detect":
            query = detect_abandonment(
                spark, shop.events, shop.bursts, *stream_args, args.gap, args.lateness
            )
        case "dispatch":
            policy = (
                args.gap,
                args.lateness,
                RecoveryRules(args.high, args.low),
                args.holdout,
            )
            query = dispatch_on_abandonment(
                spark, shop.log, shop.ledger, *stream_args, *policy
            )
        case "escalate":
            sources = shop.ledger, shop.engagement
            query = escalate_unclicked(
                spark, *sources, shop.due_pushes, *stream_args, lateness=args.lateness
            )
        case "lifecycle":
            query = announce_cart_changes(
                spark,
                shop.log,
                shop.cart_changes,
                *stream_args,
                args.gap,
                args.lateness,
            )
        case "carts":
            query = maintain_carts(spark, shop.events, shop.live_carts, *stream_args)
        case "hourly":
            query = maintain_hourly_outcomes(
                spark, shop.events, shop.hour_outcomes, *stream_args
            )
        case "funnel":
            query = maintain_category_funnel(
                spark, shop.events, shop.catalog, shop.category_funnel, *stream_args
            )
    query.awaitTermination()


def _report(spark: SparkSession, shop: Shop, args: argparse.Namespace) -> None:
    match args.name:
        case "counts":
            tables = [
                (shop.events, "processed_at"),
                (shop.carts, "abandoned_at"),
                (shop.hourly, None),
            ]
            report_df = compute_table_stats(
                {
                    table.location: (table.read(spark), ts_col)
                    for table, ts_col in tables
                }
            )
        case "top-carts":
            report_df = get_top_carts(shop.carts.read(spark))
        case "hourly":
            report_df = build_hourly_report(shop.hourly.read(spark))
    report_df.show(25, truncate=False)


def _query(spark: SparkSession, shop: Shop, args: argparse.Namespace) -> None:
    query = named_queries()[args.name]
    result_df = query(
        spark,
        shop,
        **dict(_parse_query_setting(query, setting) for setting in args.set),
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=60)


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _instant(text: str) -> datetime:
    ts = datetime.fromisoformat(text)
    return ts if ts.tzinfo else ts.replace(tzinfo=UTC)


def _get_query_defaults(query: Query) -> dict[str, object]:
    parameters = inspect.signature(query).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _parse_query_setting(query: Query, text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE`` into a query argument, converting the value to the type of the parameter's default."""
    (name, _, value), defaults = text.partition("="), _get_query_defaults(query)
    if name not in defaults:
        raise SystemExit(
            f"{query.__name__} has no setting '{name}'; it has: {', '.join(defaults) or 'none'}"
        )
    type_ = type(defaults[name])
    return name, {
        date: date.fromisoformat,
        datetime: _instant,
        timedelta: _minutes,
    }.get(type_, type_)(value)


def _describe_query(query: Query) -> str:
    settings = (
        f" ({', '.join(_get_query_defaults(query))})"
        if _get_query_defaults(query)
        else ""
    )
    return inspect.getdoc(query).splitlines()[0] + settings


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cartflow", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, help_text: str, choices: dict[str, str]
    ) -> argparse.ArgumentParser:
        epilog = "\n".join(
            f"  {choice:32}{description}" for choice, description in choices.items()
        )
        sub = commands.add_parser(
            name,
            help=help_text,
            epilog=epilog,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        if choices:
            sub.add_argument(
                "name",
                choices=choices,
                metavar="NAME",
                help="one of those listed below",
            )
        sub.add_argument(
            "root", metavar="ROOT", help="folder or URI of the shop's tables"
        )
        sub.add_argument("--master", help="Spark master, unless spark-submit sets it")
        sub.add_argument(
            "--config",
            type=Path,
            help="TOML file with [spark], [kafka] and [tables.NAME] sections",
        )
        sub.set_defaults(action=handler)
        return sub

    run = add_command("run", _run, "run the four stages, or chosen ones", {})
    run.add_argument(
        "--stage", action="append", choices=STAGES, help="may be repeated; default: all"
    )
    run.add_argument(
        "--quiet",
        type=_minutes,
        help="minutes that must lie between two messages to one shopper",
    )

    job = add_command("job", _job, "run one upkeep job", JOBS)
    job.add_argument(
        "--since",
        type=date.fromisoformat,
        default=date(1970, 1, 1),
        help="first ingestion date",
    )
    job.add_argument("--file-mb", type=int, default=256, help="target file size")

    stream = add_command("stream", _stream, "run a stream", STREAMS)
    stream.add_argument(
        "--trigger",
        default=EVERY_30_SECONDS,
        help=f"an interval, or '{DRAIN}' to catch up and end",
    )
    stream.add_argument(
        "--lateness",
        type=_minutes,
        default=LATENESS,
        help="minutes to wait for stragglers",
    )

    report = add_command(
        "report", _report, "print a report on the published tables", REPORTS
    )

    descriptions = {
        name: _describe_query(function) for name, function in named_queries().items()
    }
    query = add_command(
        "query", _query, "run a ready-made query; it never writes to ROOT", descriptions
    )
    query.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting; times in UTC, durations in minutes",
    )
    query.add_argument(
        "--output", help="write the whole result to this new folder as Parquet"
    )
    query.add_argument("--show", type=int, default=20, help="rows to print otherwise")

    for sub in (run, stream):
        sub.add_argument(
            "--holdout",
            type=float,
            default=0.0,
            help="share of shoppers who are never messaged",
        )
    for sub in (job, stream):
        sub.add_argument(
            "--gap",
            type=_minutes,
            default=GAP,
            help="minutes of quiet that end a burst",
        )
    for sub in (run, job):
        sub.add_argument(
            "--min-span-minutes",
            type=float,
            default=0,
            help="ignore shorter sessions; default: none",
        )
    for sub in (run, job, stream):
        sub.add_argument(
            "--high",
            type=float,
            default=DEFAULT_RULES.high,
            help="carts above this get a discount",
        )
        sub.add_argument(
            "--low",
            type=float,
            default=DEFAULT_RULES.low,
            help="carts below this get a push",
        )
    return parser


def _flatten_config(section: object, prefix: str) -> dict[str, str]:
    """Flatten a TOML section into Spark config: ``sql.extensions`` in ``[spark]`` becomes ``spark.sql.extensions``."""
    if not isinstance(section, dict):
        text = str(section).lower() if isinstance(section, bool) else str(section)
        return {prefix.replace("spark.spark.", "spark.", 1): text}
    return {
        key: value
        for name, child in section.items()
        for key, value in _flatten_config(child, f"{prefix}.{name}").items()
    }


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cartflow").setLevel(logging.INFO)
    config = (
        tomllib.loads(args.config.read_text(encoding="utf-8")) if args.config else {}
    )
    shop = Shop(
        args.root,
        config.get("tables", {}),
        KafkaLog(**config["kafka"]) if "kafka" in config else None,
    )
    args.action(
        build_session(args.master, _flatten_config(config.get("spark", {}), "spark")),
        shop,
        args,
    )
