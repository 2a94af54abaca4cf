"""Command-line interface: `python -m crowdgauge <command>`."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import date

from crowdgauge.config import RunSettings, load_settings
from crowdgauge.errors import SettingsError, blame
from crowdgauge.plans.daily import validate_settings, run_snapshot
from crowdgauge.plans.follow_up import (
    backfill_snapshots,
    update_running_kpis,
    update_window_kpis,
)
from crowdgauge.queries import available_queries
from crowdgauge.session import build_session
from crowdgauge.sources.inputs import Inputs
from crowdgauge.streaming.window_kpis import Windowing
from crowdgauge.windows import DAY, Schedule


def _open(
    args: argparse.Namespace, metrics: Sequence[str] = ()
) -> tuple[Inputs, RunSettings]:
    settings = load_settings(args.settings)
    if metrics:
        settings = settings.only_metrics(metrics)
    return (
        Inputs(build_session(conf=dict(args.conf)), settings.data, settings.inputs),
        settings,
    )


def _run_check(args: argparse.Namespace) -> None:
    validate_settings(*_open(args), args.as_of)
    print("The settings fit the inputs.")


def _run_daily(args: argparse.Namespace) -> None:
    snapshot_df = run_snapshot(*_open(args), args.as_of)
    n_segments, n_changed = snapshot_df.selectExpr(
        "count(*)", "count_if(query_change = 1)"
    ).first()
    print(f"Stored {n_segments} segments, {n_changed} with a new or changed rule.")


def _run_backfill(args: argparse.Namespace) -> None:
    df = backfill_snapshots(
        *_open(args), args.first, args.last, args.hour, args.only_missing
    )
    print(f"The history has {df.count()} rows from {args.first} through {args.last}.")


def _run_update(args: argparse.Namespace) -> None:
    df = update_running_kpis(*_open(args, args.metrics), args.date, args.hour)
    print(f"Stored the running KPIs of {df.count()} segments.")


def _run_stream(args: argparse.Namespace) -> None:
    windowing = Windowing(
        args.days * DAY, (args.slide or args.days) * DAY, args.delay * 3600
    )
    df = update_window_kpis(
        *_open(args, args.metrics), windowing, args.table, args.batch_files
    )
    print(f"{args.table} has {df.count()} rows.")


def _run_query(args: argparse.Namespace) -> None:
    query = available_queries().get(args.name)
    if query is None:
        raise SettingsError(
            f"there is no query {args.name}; the command `list` shows them all"
        )
    result_df = query(build_session(conf=dict(args.conf)), args.data)
    if args.output:
        with blame("--output"):
            result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=30)


def _list_queries(_args: argparse.Namespace) -> None:
    print(
        "\n".join(
            f"{name:26}{query.__doc__}" for name, query in available_queries().items()
        )
    )


def _parse_spark_conf(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    spark_opts = argparse.ArgumentParser(add_help=False)
    spark_opts.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_spark_conf,
        help="a Spark KEY=VALUE",
    )
    job_opts = argparse.ArgumentParser(add_help=False, parents=[spark_opts])
    job_opts.add_argument(
        "--settings", required=True, help="a YAML or JSON settings file"
    )
    run_opts = argparse.ArgumentParser(add_help=False, parents=[job_opts])
    run_opts.add_argument(
        "--as-of", required=True, help="time of the run, such as 2025-04-01T07:00"
    )
    schedule_opts = argparse.ArgumentParser(add_help=False, parents=[job_opts])
    schedule_opts.add_argument(
        "--hour", type=int, default=Schedule.hour, help="UTC hour of the runs"
    )
    metric_opts = argparse.ArgumentParser(add_help=False)
    metric_opts.add_argument(
        "--metrics", nargs="+", default=(), help="only these of the metrics"
    )

    parser = argparse.ArgumentParser(
        "crowdgauge", description="Audience KPIs on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    daily = commands.add_parser("daily", parents=[run_opts], help="run the daily job")
    daily.set_defaults(action=_run_daily)

    check = commands.add_parser(
        "check", parents=[run_opts], help="test settings without running"
    )
    check.set_defaults(action=_run_check)

    backfill = commands.add_parser(
        "backfill", parents=[schedule_opts], help="compute past snapshots"
    )
    backfill.add_argument("--first", required=True, type=date.fromisoformat)
    backfill.add_argument("--last", required=True, type=date.fromisoformat)
    backfill.add_argument(
        "--only-missing", action="store_true", help="keep the stored dates"
    )
    backfill.set_defaults(action=_run_backfill)

    update = commands.add_parser(
        "update",
        parents=[schedule_opts, metric_opts],
        help="advance counts and sums from new rows",
    )
    update.add_argument("--date", required=True, type=date.fromisoformat)
    update.set_defaults(action=_run_update)

    stream = commands.add_parser(
        "stream", parents=[job_opts, metric_opts], help="update window KPIs"
    )
    stream.add_argument(
        "--table", required=True, help="one name per choice of metrics and windows"
    )
    stream.add_argument("--days", type=int, default=1, help="length of a window")
    stream.add_argument(
        "--slide", type=int, help="days between windows; by default their length"
    )
    stream.add_argument(
        "--delay", type=int, default=72, help="hours by which a row may be late"
    )
    stream.add_argument(
        "--batch-files", type=int, help="most files to take in one batch"
    )
    stream.set_defaults(action=_run_stream)

    query = commands.add_parser(
        "query", parents=[spark_opts], help="run a ready-made query"
    )
    query.add_argument("name")
    query.add_argument("--data", required=True, help="folder of the input tables")
    query.add_argument(
        "--output", help="new folder for the result; without it, rows are shown"
    )
    query.set_defaults(action=_run_query)

    commands.add_parser("list", help="list the ready-made queries").set_defaults(
        action=_list_queries
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. On invalid settings, print the error and return exit code 2."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("crowdgauge").setLevel(logging.INFO)
    try:
        args.action(args)
    except SettingsError as error:
        print(f"error: {error}", file=sys.stderr)
        return 2
    return 0
