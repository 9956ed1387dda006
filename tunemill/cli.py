"""Run the lake's jobs from the command line. The exit status is 0 only if the run succeeded."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tunemill.days import DayRange, utc
from tunemill.insights import exports
from tunemill.plans.bronze_to_silver import (
    ALL_TABLES,
    bronze_to_silver,
    unfinished_tables,
)
from tunemill.plans.catalog_upkeep import repair_catalog
from tunemill.plans.erasure import erase_users, folders_to_remove
from tunemill.plans.extract import extract
from tunemill.plans.full_etl import full_etl
from tunemill.plans.incremental_plays import IncrementalPlaysJob
from tunemill.plans.mart_refresh import refresh_marts
from tunemill.plans.publish import publish
from tunemill.plans.silver_to_gold import silver_to_gold
from tunemill.plans.warehouse_load import load_warehouse
from tunemill.session import build_session
from tunemill.silver.store import SilverStore
from tunemill.sources.base import Source
from tunemill.sources.bronze import Bronze, StartBeforeWatermark
from tunemill.sources.database import Database, DatabaseSource
from tunemill.sources.landed import LandedFiles, read_landing_folder
from tunemill.sources.parquet import ParquetSource
from tunemill.storage.audit import Run, RunFailed
from tunemill.storage.files import Folder
from tunemill.storage.lake import Lake
from tunemill.streaming.ads import DailyAdStats
from tunemill.streaming.job import read_stream
from tunemill.streaming.plays import ListeningSessions, SilverPlays, TrendingSongs
from tunemill.streaming.reactions import ArtistFollowers, LikeAttribution

log = logging.getLogger(__name__)

STREAMING_JOBS = {
    job.name: job
    for job in (
        SilverPlays,
        TrendingSongs,
        ListeningSessions,
        DailyAdStats,
        LikeAttribution,
        ArtistFollowers,
    )
}
# Credentials come from the environment, to keep them out of process lists and shell histories.
CREDENTIAL_ENV_VARS = {"user": "TUNEMILL_DB_USER", "password": "TUNEMILL_DB_PASSWORD"}

_OPTIONS = {
    "--lake": {"required": True, "help": "the lake's root folder"},
    "--triggered-by": {
        "default": "manual",
        "help": "who started the run, for the audit log",
    },
    "--source": {"help": "a folder of Parquet exports, or a jdbc: address"},
    "--landing": {
        "help": "a folder of JSON files landed by another system, instead of --source"
    },
    "--start": {
        "type": utc,
        "help": "the run's time, UTC unless it has an offset (default: now)",
    },
    "--reset": {
        "action": "store_true",
        "help": "forget the watermark and extract everything",
    },
    "--lookback-days": {
        "type": int,
        "default": 0,
        "help": "re-read these days for late events",
    },
    "--day": {"type": date.fromisoformat, "help": "process only this day"},
    "--since": {
        "type": date.fromisoformat,
        "help": "process this day and all later ones",
    },
    "--no-json": {
        "action": "store_false",
        "dest": "mirrors",
        "help": "skip the JSON mirrors",
    },
    "--resume": {
        "action": "store_true",
        "help": "skip what a stopped run on this input finished",
    },
    "--users": {"required": True, "help": "a Parquet table with the column user_id"},
    "--database": {"required": True, "help": "the reporting database's jdbc: address"},
    "--to": {"required": True, "help": "a folder that doesn't hold an export yet"},
    "--deliveries": {
        "required": True,
        "help": "a folder with a subfolder of files per table",
    },
    "--every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "--steps": {
        "action": "store_true",
        "help": "show one row per table instead of per run",
    },
    "--last": {"type": int, "default": 50, "help": "how many rows to show"},
    "name": {"choices": STREAMING_JOBS},
}
_SOURCE_OPTIONS = ("--source", "--landing")
_DATE_OPTIONS = ("--day", "--since")

Arguments = argparse.Namespace


def run_etl(lake: Lake, args: Arguments) -> Run:
    """Run all five stages."""
    source = _require_source(lake.spark, args)
    return full_etl(
        lake,
        source,
        args.start,
        json_mirrors=args.mirrors,
        **_get_extract_options(args),
    )


def run_extract(lake: Lake, args: Arguments) -> Run:
    """Land new events and the catalog in the bronze layer."""
    return extract(
        lake,
        _require_source(lake.spark, args),
        args.start,
        **_get_extract_options(args),
    )


def run_silver(lake: Lake, args: Arguments) -> Run:
    """Clean the bronze layer, and any files that the source delivers already landed."""
    bronze = Bronze(lake, upstream=_source(lake.spark, args))
    options = {"json_mirrors": args.mirrors, "triggered_by": args.triggered_by}
    tables = unfinished_tables(lake) if args.resume else ALL_TABLES
    return bronze_to_silver(
        lake, bronze, args.start, _get_date_range(args), tables, **options
    )


def run_gold(lake: Lake, args: Arguments) -> Run:
    """Build the daily aggregates."""
    return silver_to_gold(lake, _get_date_range(args), args.mirrors, args.triggered_by)


def run_warehouse(lake: Lake, args: Arguments) -> Run:
    """Load dimensions and facts."""
    return load_warehouse(lake, args.since, args.triggered_by)


def run_marts(lake: Lake, args: Arguments) -> Run:
    """Refresh the reporting marts."""
    return refresh_marts(lake, triggered_by=args.triggered_by)


def run_plays(lake: Lake, args: Arguments) -> Run:
    """Append the plays since the last such run."""
    job = IncrementalPlaysJob(lake, _require_source(lake.spark, args))
    return job.run(args.start, args.triggered_by)


def run_upkeep(lake: Lake, args: Arguments) -> Run:
    """Repair song counters, playlist totals and genre links in the silver catalog."""
    return repair_catalog(lake, args.triggered_by)


def run_erase(lake: Lake, args: Arguments) -> Run:
    """Erase accounts from every layer, and print the old folders that must then be removed."""
    run = erase_users(lake, lake.spark.read.parquet(args.users), args.triggered_by)
    print(*folders_to_remove(lake), sep="\n")
    return run


def run_publish(lake: Lake, args: Arguments) -> Run:
    """Copy the warehouse and the audit log to the reporting database."""
    return publish(lake, _open_database(lake.spark, args.database), args.triggered_by)


def run_export(lake: Lake, args: Arguments) -> None:
    """Write song weights and segment members as CSV."""
    silver = SilverStore(lake)
    songs_df, plays_df, profiles_df = map(
        silver.read, ("songs", "play_history", "user_profiles")
    )
    exports.export_song_weights(songs_df, plays_df, f"{args.to}/song_weights")
    segments_df = lake.mart("user_segmentation").read()
    exports.export_segments(segments_df, profiles_df, f"{args.to}/user_segments")


def run_stream(lake: Lake, args: Arguments) -> None:
    """Run a streaming job."""
    if args.name == SilverPlays.name:
        job = SilverPlays(lake, catalog=_source(lake.spark, args) or Bronze(lake))
    else:
        job = STREAMING_JOBS[args.name](lake)
    streams = [
        read_stream(lake.spark, f"{args.deliveries}/{name}", name)
        for name in job.inputs
    ]
    job.start(*streams, every=args.every).awaitTermination()


def run_audit(lake: Lake, args: Arguments) -> None:
    """Show the latest runs."""
    audit_df = lake.audit.steps() if args.steps else lake.audit.runs()
    audit_df.orderBy(F.desc("started_at")).show(args.last, truncate=60)


# A tuple in a command's option list is a mutually exclusive group.
_COMMANDS: dict[Callable[[Lake, Arguments], Run | None], list] = {
    run_etl: [_SOURCE_OPTIONS, "--start", "--reset", "--lookback-days", "--no-json"],
    run_extract: [_SOURCE_OPTIONS, "--start", "--reset", "--lookback-days"],
    run_silver: [_SOURCE_OPTIONS, "--start", _DATE_OPTIONS, "--no-json", "--resume"],
    run_gold: [_DATE_OPTIONS, "--no-json"],
    run_warehouse: ["--since"],
    run_marts: [],
    run_plays: [_SOURCE_OPTIONS, "--start"],
    run_upkeep: [],
    run_erase: ["--users"],
    run_publish: ["--database"],
    run_export: ["--to"],
    run_stream: ["name", "--deliveries", "--every", _SOURCE_OPTIONS],
    run_audit: ["--steps", "--last"],
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tunemill").setLevel(logging.INFO)
    spark = build_session()
    try:
        if (
            _SOURCE_OPTIONS not in _COMMANDS[args.command]
            and not Folder(spark, args.lake).exists()
        ):
            raise FileNotFoundError(f"There is no lake at {args.lake}")
        run = args.command(Lake(spark, args.lake), args)
    except (RunFailed, FileNotFoundError, StartBeforeWatermark) as error:
        log.error("%s", error)
        return 1
    return 0 if run is None or run.status == "success" else 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tunemill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _COMMANDS.items():
        name = command.__name__.removeprefix("run_")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for option in ("--lake", *options, "--triggered-by"):
            if isinstance(option, str):
                subparser.add_argument(option, **_OPTIONS[option])
            else:
                exclusive_group = subparser.add_mutually_exclusive_group()
                for flag in option:
                    exclusive_group.add_argument(flag, **_OPTIONS[flag])
        subparser.set_defaults(command=command, start=datetime.now(timezone.utc))
    return parser


def _source(spark: SparkSession, args: Arguments) -> Source | None:
    if args.landing:
        return LandedFiles(read_landing_folder(spark, args.landing))
    if args.source and args.source.startswith("jdbc:"):
        return DatabaseSource(_open_database(spark, args.source))
    return ParquetSource(spark, args.source) if args.source else None


def _require_source(spark: SparkSession, args: Arguments) -> Source:
    if source := _source(spark, args):
        return source
    raise SystemExit("This command needs --source or --landing")


def _open_database(spark: SparkSession, url: str) -> Database:
    credentials = {
        name: os.environ[key]
        for name, key in CREDENTIAL_ENV_VARS.items()
        if key in os.environ
    }
    return Database(spark, url, credentials)


def _get_extract_options(args: Arguments) -> dict:
    lookback = timedelta(days=args.lookback_days)
    return {
        "reset": args.reset,
        "lookback": lookback,
        "triggered_by": args.triggered_by,
    }


def _get_date_range(args: Arguments) -> DayRange:
    return DayRange.single(args.day) if args.day else DayRange(first=args.since)
