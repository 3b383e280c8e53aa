"""Command-line interface with one subcommand per job, for use from a shell, spark-submit or a scheduler."""

from __future__ import annotations

import argparse
import json
import sys
from argparse import Namespace
from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame

from reeltide.plans.index import PLANS
from reeltide.reports.digest import Channel, Layout
from reeltide.schemas import BRONZE, SILVER
from reeltide.session import build_session
from reeltide.sources.files import exists
from reeltide.sources.folder import TableFolder
from reeltide.sources.inbox import export_archive
from reeltide.sources.stored import MissingPartitionError
from reeltide.streaming.charts import (
    BiggestMoversStream,
    GenreTrendStream,
    TopTrendingStream,
)
from reeltide.streaming.job import StreamJob
from reeltide.streaming.loads import DailyStream, IngestStream
from reeltide.streaming.monitors import (
    EntrantStream,
    LoadMonitorStream,
    ListingSessionStream,
)
from reeltide.streaming.refresh import RefreshStream
from reeltide.warehouse import catalog
from reeltide.warehouse.daily import run_stages
from reeltide.warehouse.layout import Warehouse
from reeltide.warehouse.outbox import fill_outbox, queue_newest
from reeltide.warehouse.promotion import promote_key
from reeltide.warehouse.publish import publish
from reeltide.warehouse.refresh import ConstraintError, rebuild, refresh
from reeltide.warehouse.set_aside import set_aside_offenders, usable_history

STREAMS: dict[str, type[StreamJob]] = {
    job.name: job
    for job in (
        DailyStream,
        IngestStream,
        RefreshStream,
        TopTrendingStream,
        BiggestMoversStream,
        GenreTrendStream,
        EntrantStream,
        ListingSessionStream,
        LoadMonitorStream,
    )
}

_ARGUMENTS: dict[str, dict] = {
    "warehouse": {"help": "the warehouse folder"},
    "source": {"help": "a folder with one <table>.parquet per table"},
    "landing": {"help": "a folder of landed responses, as JSON lines"},
    "inbox": {
        "help": "a folder of landed responses (daily, ingest) or of raw movie rows (all others)"
    },
    "destination": {"help": "the folder to write to"},
    "statement": {"help": "Spark SQL over the bronze, silver and gold databases"},
    "plan": {
        "choices": PLANS,
        "metavar": "plan",
        "help": "a name from `reeltide list`",
    },
    "job": {"choices": STREAMS},
    "key": {"help": "a top-level key of the movie payloads"},
    "--output": {
        "help": "write all rows to this new Parquet folder instead of showing the first ones"
    },
    "--strict": {
        "action": "store_true",
        "help": "write nothing and fail if any row would be refused",
    },
    "--all-dates": {
        "action": "store_true",
        "help": "one message for every date, not only the newest",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running and look for files this often, such as '5 minutes'",
    },
    "--chat-id": {
        "default": Channel.chat_id,
        "help": "whom digest messages are addressed to",
    },
    "--image-base-url": {
        "default": Channel.image_base_url,
        "help": "what goes before a poster path",
    },
    "--leaders": {
        "type": int,
        "default": Layout.leaders,
        "help": "how many trending movies a digest names",
    },
    "--movers": {
        "type": int,
        "default": Layout.movers,
        "help": "how many movers a digest names",
    },
    "--escaped": {
        "action": "store_true",
        "help": "make every caption valid HTML, and sign falls correctly",
    },
}
_CHANNEL_OPTIONS = (
    "--chat-id",
    "--image-base-url",
    "--leaders",
    "--movers",
    "--escaped",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = _build_parser().parse_args(argv)
    try:
        args.action(args)
    except (
        ConstraintError,
        MissingPartitionError,
        FileExistsError,
        FileNotFoundError,
    ) as error:
        print(f"reeltide: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    commands = {
        "import": (_import, "warehouse", "source"),
        "daily": (_daily, "warehouse", "landing", "--strict", *_CHANNEL_OPTIONS),
        "ingest": (_ingest, "warehouse", "landing"),
        "refresh": (_refresh, "warehouse", "--strict"),
        "rebuild": (_rebuild, "warehouse"),
        "set-aside": (_set_aside, "warehouse"),
        "promote": (_promote, "warehouse", "key"),
        "digest": (_digest, "warehouse", "--all-dates", *_CHANNEL_OPTIONS),
        "publish": (_publish, "warehouse", "destination"),
        "archive": (_archive, "warehouse", "destination"),
        "stream": (_stream, "job", "warehouse", "inbox", "--every", *_CHANNEL_OPTIONS),
        "sql": (_sql, "warehouse", "statement", "--output"),
        "run": (_run, "plan", "source", "--output"),
        "list": (_list,),
    }
    parser = argparse.ArgumentParser(prog="reeltide", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (action, *arguments) in commands.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _import(args: Namespace) -> None:
    """Initialize a warehouse by copying the six existing tables."""
    warehouse = _open_warehouse(args, may_be_new=True)
    warehouse.import_tables(
        TableFolder(warehouse.spark, args.source), (*BRONZE, *SILVER)
    )


def _daily(args: Namespace) -> None:
    """Run the ingest, refresh and digest stages in order."""
    warehouse = _open_warehouse(args, may_be_new=True)
    ingest = partial(IngestStream(warehouse).catch_up, args.landing)
    _print_counts(
        run_stages(warehouse, ingest, _build_channel(args), strict=args.strict)
    )


def _ingest(args: Namespace) -> None:
    """Append records from new landing files to the raw tables."""
    IngestStream(_open_warehouse(args, may_be_new=True)).catch_up(args.landing)


def _refresh(args: Namespace) -> None:
    """Merge new raw rows into the stored tables, or resume an interrupted refresh."""
    _print_counts(asdict(refresh(_open_warehouse(args), strict=args.strict)))


def _rebuild(args: Namespace) -> None:
    """Rebuild the stored tables from the raw history only, overwriting their contents."""
    _print_counts(asdict(rebuild(_open_warehouse(args))))


def _set_aside(args: Namespace) -> None:
    """Quarantine raw rows that fail validation, so that refreshes skip them and a strict refresh passes."""
    warehouse = _open_warehouse(args)
    set_aside_offenders(warehouse)
    _print_counts({"rows_set_aside": usable_history(warehouse).rows_set_aside})


def _promote(args: Namespace) -> None:
    """Add a payload key to the movie table as a column, and backfill it from the raw history."""
    promote_key(_open_warehouse(args), args.key)


def _digest(args: Namespace) -> None:
    """Queue the digest message for the latest date in the outbox."""
    warehouse = _open_warehouse(args)
    enqueue = fill_outbox if args.all_dates else queue_newest
    _print_counts(
        {"messages": enqueue(warehouse, warehouse.star(), _build_channel(args))}
    )


def _publish(args: Namespace) -> None:
    """Write each of the eight standard reports to its own directory."""
    publish(_open_warehouse(args).star(), args.destination)


def _archive(args: Namespace) -> None:
    """Export the raw movie rows as JSON files partitioned by day."""
    export_archive(_open_warehouse(args).movie_raw(), args.destination)


def _stream(args: Namespace) -> None:
    """Run a streaming job on the files it has not processed yet."""
    warehouse = _open_warehouse(args, may_be_new=True)
    job = (
        DailyStream(warehouse, _build_channel(args))
        if args.job == DailyStream.name
        else STREAMS[args.job](warehouse)
    )
    if args.every:
        job.start(args.inbox, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(args.inbox)


def _sql(args: Namespace) -> None:
    """Query the warehouse's tables and views by name."""
    warehouse = _open_warehouse(args)
    catalog.register(warehouse)
    _write_or_show(warehouse.spark.sql(args.statement), args.output)


def _run(args: Namespace) -> None:
    """Run a plan against a warehouse or table directory without modifying the source."""
    _write_or_show(PLANS[args.plan](build_session(), args.source), args.output)


def _list(_: Namespace) -> None:
    """List the available plans and their descriptions."""
    for name, plan in PLANS.items():
        print(f"{name:30}{plan.__doc__}")


def _open_warehouse(args: Namespace, *, may_be_new: bool = False) -> Warehouse:
    spark = build_session()
    # A mistyped path would otherwise be read as empty tables and overwrite valid output with empty results.
    if not may_be_new and not exists(spark, args.warehouse):
        raise FileNotFoundError(f"there is no warehouse at {args.warehouse}")
    return Warehouse(spark, args.warehouse)


def _build_channel(args: Namespace) -> Channel:
    return Channel(
        args.chat_id,
        args.image_base_url,
        Layout(args.leaders, args.movers, args.escaped),
    )


def _print_counts(counts: dict) -> None:
    print(json.dumps(counts, default=str))


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)
