"""Shared subcommand support: option definitions and access to inputs and the data root."""

from __future__ import annotations

import argparse
from collections.abc import Callable
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from funnel_analytics import schemas
from funnel_analytics.functions import paths
from funnel_analytics.leads import owner_documents
from funnel_analytics.leads.enrichment import LeadStore
from funnel_analytics.marts.rebuild import STANDARD_MARTS
from funnel_analytics.sources.data_root import DEFAULT_DATABASE, DataRoot
from funnel_analytics.sources.inputs import load_table
from funnel_analytics.sources.trees import read_file_tree
from funnel_analytics.streaming.runner import Trigger, read_parquet_stream
from funnel_analytics.video.combined_pull import PAGES_PER_PULL
from funnel_analytics.video.pull import EVENTS_PER_PULL
from funnel_analytics.webhooks.landing import LEAD_DELAY_SECONDS

RAW_FOLDERS = {
    "booking_files": paths.BOOKING_FOLDER,
    "spend_files": paths.SPEND_FOLDER,
    "video_files": paths.VIDEO_FOLDER,
}


def _secret(path: str) -> str:
    """Read a secret from a file, since command-line arguments are visible to all local users."""
    try:
        return Path(path).read_text(encoding="utf-8").strip()
    except OSError as error:
        raise argparse.ArgumentTypeError(
            f"cannot read {path}: {error.strerror}"
        ) from error


_OPTIONS = {
    "root": dict(required=True, help="folder under which the jobs keep their tables"),
    "database": dict(
        default=DEFAULT_DATABASE, help="catalog database for the tables' names"
    ),
    "input": dict(required=True, help="folder of input tables, each as NAME.parquet"),
    "raw-tree": dict(
        help="read raw files from the tree under this folder, not from input tables"
    ),
    "booking-key-file": dict(
        dest="booking_key", type=_secret, required=True, metavar="FILE"
    ),
    "crm-key-file": dict(dest="crm_key", type=_secret, required=True, metavar="FILE"),
    "no-signature-check": dict(
        dest="check", action="store_false", help="accept unsigned requests"
    ),
    "delay": dict(
        type=int, default=LEAD_DELAY_SECONDS, help="seconds before a lead is due"
    ),
    "no-alerts": dict(
        dest="alerts", action="store_false", help="store leads without alerts"
    ),
    "as-of": dict(
        type=datetime.fromisoformat, help="make the tries due by then (default: now)"
    ),
    "owner-folder": dict(help="look owners up in this folder's LEAD_ID.json files"),
    "pages": dict(
        type=int, default=PAGES_PER_PULL, help="pages of events per media and pull"
    ),
    "limit": dict(
        type=int, default=EVENTS_PER_PULL, help="events per media and pull; 0 for all"
    ),
    "marts": dict(
        nargs="+", choices=STANDARD_MARTS, default=list(STANDARD_MARTS), metavar="MART"
    ),
    "held-out-from": dict(
        type=date.fromisoformat, required=True, help="first day to test on"
    ),
    "every": dict(
        type=int, help="seconds between batches; without it, stop once caught up"
    ),
    "folder": dict(required=True, help="folder of Parquet files to compact"),
    "name": dict(required=True, help="the query; an unknown name lists all"),
    "output": dict(
        help="write the result to this new Parquet folder instead of showing it"
    ),
}


class Run:
    """The Spark session, CLI options, inputs and data root for a single job run."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self.spark = spark
        self.options = options

    @property
    def root(self) -> DataRoot:
        """The data root specified by `--root`."""
        return DataRoot(self.spark, self.options.root, self.options.database)

    @property
    def filled_root(self) -> DataRoot:
        """The data root, which must already contain processed tables.

        Exits otherwise, so that a mistyped path does not silently produce empty tables.
        """
        if not (self.root.folder / "processed").exists():
            raise SystemExit(f"there are no processed tables under {self.options.root}")
        return self.root

    @property
    def clock(self) -> datetime:
        """The cutoff time for processing lead messages: `--as-of`, or the current time."""
        return self.options.as_of or datetime.now(UTC)

    @property
    def trigger(self) -> Trigger:
        """The streaming trigger: `processingTime` if `--every` is set, otherwise `availableNow`."""
        interval = self.options.every
        return (
            {"processingTime": f"{interval} seconds"}
            if interval
            else {"availableNow": True}
        )

    def table(self, name: str) -> DataFrame:
        """Load an input table. Raw file tables are read from `--raw-tree` if it is set."""
        if name in RAW_FOLDERS and getattr(self.options, "raw_tree", None):
            return read_file_tree(self.spark, self.options.raw_tree, RAW_FOLDERS[name])
        return load_table(self.spark, self.options.input, name)

    def stream(self, name: str) -> DataFrame:
        """Read an input table's directory as a streaming Parquet file source."""
        folder = f"{self.options.input}/{name}.parquet"
        return read_parquet_stream(self.spark, folder, schemas.INPUT_TABLES[name])

    def owners(self) -> DataFrame:
        """Load lead owners from the input table or `--owner-folder`; empty if it is unreadable."""

        def read_owners() -> DataFrame:
            if not self.options.owner_folder:
                return self.table("lead_owners")
            documents = owner_documents.read_owner_documents(
                self.spark, self.options.owner_folder
            )
            return owner_documents.parse_owner_documents(documents)

        return owner_documents.try_read_owners(self.spark, read_owners)

    def lead_store(self) -> LeadStore:
        """Return the data root's lead store, seeded from the `leads` input table."""
        store = LeadStore(self.root, self.options.alerts)
        store.import_history(self.table("leads"))
        return store


Job = Callable[[Run], DataFrame | StreamingQuery | None]


class CommandGroup:
    """A group of subcommands that all accept `shared_options`."""

    def __init__(self, *shared_options: str) -> None:
        self._shared = shared_options
        self._options: dict[Job, tuple[str, ...]] = {}

    def add(self, *options: str) -> Callable[[Job], Job]:
        """Return a decorator that registers a function as a subcommand.

        The function's name becomes the subcommand name, and its docstring becomes the help text.
        """

        def register(job: Job) -> Job:
            self._options[job] = (*self._shared, *options)
            return job

        return register

    def declare(self, add_parser: Callable[..., argparse.ArgumentParser]) -> None:
        """Create a subparser for each registered subcommand."""
        for job, options in self._options.items():
            name = job.__name__.replace("_", "-")
            parser = add_parser(name, help=job.__doc__, description=job.__doc__)
            parser.set_defaults(job=job)
            for option in options:
                parser.add_argument(f"--{option}", **_OPTIONS[option])
