"""Command-line interface with one subcommand per job, intended to be called by a scheduler."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from funnel_analytics.commands import jobs, streams
from funnel_analytics.commands.base import CommandGroup, Run
from funnel_analytics.session import create_session
from funnel_analytics.sources.scratch import tidy_scratch

COMMANDS = CommandGroup()

_QUERY_PACKAGES = (
    "bookings journeys leads marts models plans spend streaming video webhooks".split()
)


@COMMANDS.add("name", "input", "output")
def query(run: Run) -> DataFrame:
    """Run a named query on a directory of input tables, without using a data root."""
    queries = discover_queries()
    if run.options.name not in queries:
        listing = "\n".join(
            f"  {name}: {query_fn.__doc__}" for name, query_fn in queries.items()
        )
        raise SystemExit(f"unknown query {run.options.name!r}; there are:\n{listing}")
    return queries[run.options.name](run.spark, run.options.input)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query functions defined in each package's `queries` module, keyed by name."""
    queries = {}
    for package in _QUERY_PACKAGES:
        module = importlib.import_module(f"funnel_analytics.{package}.queries")
        for name, member in inspect.getmembers(module, inspect.isfunction):
            if member.__module__ == module.__name__ and not name.startswith(
                ("_", "load_")
            ):
                queries[name] = member
    return queries


def _run_until_stopped(query: StreamingQuery) -> None:
    """Block until the streaming query terminates, stopping it on Ctrl-C or a scheduler's SIGTERM."""
    interrupted = threading.Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    old_handlers = {
        sig: signal.signal(sig, lambda *_: interrupted.set()) for sig in signals
    }
    try:
        while not interrupted.is_set() and not query.awaitTermination(timeout=1):
            pass
    finally:
        query.stop()
        for sig, handler in old_handlers.items():
            signal.signal(sig, handler)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and show or write its result."""
    parser = argparse.ArgumentParser(prog="funnel_analytics", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for group in (jobs.COMMANDS, streams.COMMANDS, COMMANDS):
        group.declare(subparsers.add_parser)
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = create_session()
    with tidy_scratch(spark):
        result = options.job(Run(spark, options))
        if isinstance(result, StreamingQuery):
            _run_until_stopped(result)
        elif getattr(options, "output", None):
            result.write.parquet(options.output)
        elif result is not None:
            result.show(50, truncate=60)
