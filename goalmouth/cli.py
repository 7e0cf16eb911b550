"""Load a football statistics feed into a star schema, check it and report on it.

Every command that loads matches ends with the quality gate. If a check fails, the exit status is 1
and the message names the check and the value observed, so that a scheduler can trigger an alert.
"""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalmouth import catalog
from goalmouth.analytics import stored
from goalmouth.feed import Feed
from goalmouth.plans import adhoc_sql, compaction, daily, load, receipts, staging
from goalmouth.quality import gate
from goalmouth.session import build_session
from goalmouth.sources.filesystem import Folder
from goalmouth.sources.key_lists import parse_key_lines
from goalmouth.sources.scratch import materialize
from goalmouth.star.store import StarStore
from goalmouth.streaming import alerts, feed_monitor, incremental_load, totals
from goalmouth.streaming.runner import stream_feed_table

# Monitor name -> (source feed table, stream start function, result reader).
_MONITORS = {
    "involvement": (
        "match_docs",
        totals.GOAL_INVOLVEMENT.start,
        totals.GOAL_INVOLVEMENT.read,
    ),
    "weekly-goals": ("match_docs", totals.WEEKLY_GOALS.start, totals.WEEKLY_GOALS.read),
    "listings": (
        "api_responses",
        feed_monitor.start_listing_pairs,
        feed_monitor.read_listing_pairs,
    ),
    "quota": (
        "api_responses",
        feed_monitor.start_request_counts,
        feed_monitor.read_request_counts,
    ),
}

_INSPECTIONS = {
    "months": receipts.rows_per_month,
    "batches": receipts.appended_matches,
    "versions": receipts.merged_matches,
    "coverage": receipts.dimension_coverage,
    "monthly-coverage": receipts.coverage_per_month,
    "members": receipts.refreshed_members,
    "goals": receipts.stored_goals,
}


def _month(text: str) -> str:
    date.fromisoformat(f"{text}-01")
    return text


_ARGUMENTS = {
    "feed": {"help": "folder of the feed's Parquet tables"},
    "landing": {"help": "folder of JSON files in matches/, teams/ and players/"},
    "staging": {"help": "folder with one partition per batch date"},
    "store": {"help": "folder of the five stored tables"},
    "inbox": {"help": "folder in which new Parquet files of a feed table arrive"},
    "output": {"help": "folder for the job's tables and checkpoint"},
    "text": {"help": "a SQL query"},
    "name": {"help": "a job or report; see the command 'list'"},
    "report": {"choices": stored.REPORTS},
    "queries": {
        "nargs": "+",
        "type": Path,
        "help": "SQL files; each names its own result",
    },
    "results": {"help": "folder for one Parquet table per query"},
    "--from": {
        "type": _month,
        "dest": "first_month",
        "metavar": "YYYY-MM",
        "help": "first month",
    },
    "--to": {
        "type": _month,
        "dest": "last_month",
        "metavar": "YYYY-MM",
        "help": "last month",
    },
    "monitor": {"choices": _MONITORS},
    "receipt": {"choices": _INSPECTIONS},
    "--database": {
        "default": adhoc_sql.DATABASE,
        "help": "the name that may qualify the tables",
    },
    "--date": {
        "type": date.fromisoformat,
        "action": "append",
        "dest": "days",
        "metavar": "YYYY-MM-DD",
        "help": "a batch date; may be repeated (default: all)",
    },
    "--checks": {
        "metavar": "FEED",
        "help": "also run the SQL checks configured in this folder",
    },
    "--every": {
        "help": "keep running at this interval, such as '5 minutes' (default: catch up)"
    },
    "--save": {
        "metavar": "FOLDER",
        "help": "write the whole result to this new Parquet folder",
    },
    "--show": {
        "type": int,
        "default": 20,
        "metavar": "ROWS",
        "help": "rows to print otherwise",
    },
    "--set": {
        "action": "append",
        "dest": "assignments",
        "metavar": "PARAMETER=VALUE",
        "help": "a parameter of the job or report; may be repeated",
    },
}

_CONVERTERS = {
    int: int,
    bool: {"true": True, "false": False}.__getitem__,
    date: date.fromisoformat,
    Sequence[date]
    | None: lambda text: [date.fromisoformat(day) for day in text.split(",")],
}


class UsageError(ValueError):
    """Raised for an unknown query, an unknown parameter or an invalid parameter value."""


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load a landing folder: append its new matches, and replace teams and players."""
    load.load_folder(StarStore(spark, args.store), args.landing)
    _check(spark, args)


def _daily(spark: SparkSession, args: Namespace) -> None:
    """List, stage, load and check batch dates from the feed's responses."""
    responses = Feed(spark, args.feed).table("api_responses")
    report = daily.run_daily_batches(
        responses, args.staging, StarStore(spark, args.store), args.days
    )
    _output_result(report.orderBy("batch_date"), args)
    _check(spark, args)
    gate.enforce_checks(report)


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Replace all five tables with the current state of the feed."""
    load.rebuild(StarStore(spark, args.store), Feed(spark, args.feed))
    _check(spark, args)


def _append(spark: SparkSession, args: Namespace) -> None:
    """Append new matches from daily batches without updating stored matches."""
    load.append_batches(StarStore(spark, args.store), _read_batches(spark, args))
    _check(spark, args)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert daily batches; newer downloads replace stored matches and their goals."""
    load.merge_matches(StarStore(spark, args.store), _read_batches(spark, args))
    _check(spark, args)


def _stage(spark: SparkSession, args: Namespace) -> None:
    """Overwrite each batch date's staged match documents with its latest run."""
    staging.stage_runs(_read_batches(spark, args), args.staging)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files that loads have left in the five tables."""
    for table, (before, after) in compaction.compact_store(
        _open_existing_store(spark, args)
    ).items():
        print(f"{table}: {before} files before, {after} after")


def _check(spark: SparkSession, args: Namespace) -> None:
    """Run the quality gate on the stored tables."""
    store = StarStore(spark, args.store)
    reports = [gate.check_row_counts(store)]
    if args.checks:
        checks = gate.load_configured_checks(
            Feed(spark, args.checks).table("quality_checks")
        )
        reports.append(gate.evaluate_sql_checks(store, checks))
    for report in reports:
        report.show(report.count())
    for report in reports:
        gate.enforce_checks(report)
    gate.enforce_unique_goal_ids(store)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a query over matches, time, goals, teams and players."""
    _output_result(
        adhoc_sql.run_sql(_open_existing_store(spark, args), args.text, args.database),
        args,
    )


def _save_sql(spark: SparkSession, args: Namespace) -> None:
    """Run saved queries over the stored tables and overwrite their previous results."""
    queries = {path.stem: path.read_text(encoding="utf-8") for path in args.queries}
    adhoc_sql.save_reports(
        _open_existing_store(spark, args), queries, args.results, args.database
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run a report on the stored tables, for all kickoff months or a range of them."""
    store = _open_existing_store(spark, args)
    _output_result(
        stored.stored_report(store, args.report, args.first_month, args.last_month),
        args,
    )


def _inspect(spark: SparkSession, args: Namespace) -> None:
    """Show table contents per month or per match, and whether the tables are consistent."""
    _output_result(_INSPECTIONS[args.receipt](_open_existing_store(spark, args)), args)


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a job or report on the feed's tables."""
    query = catalog.get_all_queries().get(args.name)
    if query is None:
        raise UsageError(f"no job or report is called {args.name}")
    _output_result(
        query(
            spark, args.feed, **_parse_query_parameters(query, args.assignments or [])
        ),
        args,
    )


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Append the match files of a landing folder as they arrive."""
    store = StarStore(spark, args.store)
    incremental_load.start_folder_load(
        store, args.landing, args.every
    ).awaitTermination()
    _check(spark, args)


def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Maintain running totals from match documents, or monitor the feed's API responses."""
    table, start_stream, read_results = _MONITORS[args.monitor]
    start_stream(
        stream_feed_table(spark, args.inbox, table), args.output, args.every
    ).awaitTermination()
    _output_result(read_results(spark, args.output), args)


def _alert(spark: SparkSession, args: Namespace) -> None:
    """Append an alert when a player on the feed's key lists scores or assists in a new document."""
    feed = Feed(spark, args.feed)
    watchlist = materialize(
        alerts.build_watchlist(parse_key_lines(feed.table("key_lines")), feed.players)
    )
    documents = stream_feed_table(spark, args.inbox, "match_docs")
    alerts.start_alerts(
        documents, watchlist, args.output, args.every
    ).awaitTermination()
    _output_result(alerts.read_alerts(spark, args.output), args)


_OUTPUT_OPTIONS = ("--save", "--show")

_COMMANDS = {
    "load": (_load, "landing", "store", "--checks"),
    "daily": (
        _daily,
        "feed",
        "staging",
        "store",
        "--date",
        "--checks",
        *_OUTPUT_OPTIONS,
    ),
    "rebuild": (_rebuild, "feed", "store", "--checks"),
    "append": (_append, "feed", "store", "--date", "--checks"),
    "merge": (_merge, "feed", "store", "--date", "--checks"),
    "stage": (_stage, "feed", "staging", "--date"),
    "compact": (_compact, "store"),
    "check": (_check, "store", "--checks"),
    "sql": (_sql, "store", "text", "--database", *_OUTPUT_OPTIONS),
    "save-sql": (_save_sql, "store", "results", "queries", "--database"),
    "report": (_report, "report", "store", "--from", "--to", *_OUTPUT_OPTIONS),
    "inspect": (_inspect, "store", "receipt", *_OUTPUT_OPTIONS),
    "run": (_run, "name", "feed", "--set", *_OUTPUT_OPTIONS),
    "follow": (_follow, "landing", "store", "--every", "--checks"),
    "monitor": (_monitor, "monitor", "inbox", "output", "--every", *_OUTPUT_OPTIONS),
    "alert": (_alert, "feed", "inbox", "output", "--every", *_OUTPUT_OPTIONS),
}


def _open_existing_store(spark: SparkSession, args: Namespace) -> StarStore:
    if not Folder(spark, args.store).exists():
        raise FileNotFoundError(f"no store at {args.store}")
    return StarStore(spark, args.store)


def _read_batches(spark: SparkSession, args: Namespace) -> DataFrame:
    match_docs = Feed(spark, args.feed).table("match_docs")
    return (
        match_docs.filter(F.col("batch_date").isin(args.days))
        if args.days
        else match_docs
    )


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)


def _get_query_options(query: Callable[..., DataFrame]) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(query).parameters
    return {name: p for name, p in parameters.items() if p.default is not p.empty}


def _parse_query_parameters(
    query: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict[str, object]:
    options, values = _get_query_options(query), {}
    for assignment in assignments:
        name, _, text = assignment.partition("=")
        if name not in options:
            raise UsageError(f"{query.__name__} has no parameter {name}")
        try:
            values[name] = _CONVERTERS.get(options[name].annotation, str)(text)
        except (KeyError, ValueError) as error:
            raise UsageError(f"{text!r} is not a valid {name}") from error
    return values


def _print_catalog() -> None:
    for package in catalog.PACKAGES:
        print(package)
        for name, query in catalog.discover_queries(package).items():
            options = "".join(f" [{option}]" for option in _get_query_options(query))
            print(f"  {name}{options}\n      {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="goalmouth", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, *arguments) in _COMMANDS.items():
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(handler=handler)
        for argument in arguments:
            command.add_argument(argument, **_ARGUMENTS[argument])
    commands.add_parser("list", help="Name the jobs and reports that 'run' accepts.")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _print_catalog()
        return 0
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("goalmouth").setLevel(logging.INFO)
    try:
        args.handler(spark or build_session(), args)
    except gate.QualityError as error:
        print(error, file=sys.stderr)
        return 1
    except (
        UsageError,
        FileNotFoundError,
        adhoc_sql.NotAQuery,
        adhoc_sql.UnfitReport,
    ) as error:
        print(error, file=sys.stderr)
        return 2
    return 0
