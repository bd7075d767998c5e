"""Command-line interface with one subcommand per job, for use from cron, an orchestrator or `spark-submit`."""

import argparse
import json
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json

from insightmill.functions.dialect import register_presto_functions
from insightmill.functions.times import utc_now
from insightmill.operators.conversions import JSON_TIME_FORMATS
from insightmill.plans import control, definitions, detection, lookups
from insightmill.plans.api_entries import KEYED_ROUTE, get_api_entry, list_api_entries
from insightmill.plans.build_log import BuildLog
from insightmill.plans.dry_run import dry_run
from insightmill.plans.export_folders import (
    DAMAGED,
    get_configured_keys,
    load_export_folders,
)
from insightmill.plans.export_lines import scan_export
from insightmill.plans.item_store import ItemStore
from insightmill.plans.refresh import Refresh, run_cycle
from insightmill.plans.retirement import retire_deleted
from insightmill.plans.routing import get_routed_item
from insightmill.queries.index import all_queries
from insightmill.reports.lineage import trace_columns
from insightmill.reports.runs import check_freshness, notices_from_log
from insightmill.session import build_session
from insightmill.sources.bundles import scan_files
from insightmill.sources.datasets import COLUMNS
from insightmill.sources.results import export_results
from insightmill.sources.workspace import Workspace
from insightmill.streaming.definitions import follow_uploads
from insightmill.streaming.runs import watch_runs
from insightmill.streaming.serving import answer_lookups, count_traffic, load_exports
from insightmill.streaming.statuses import maintain_statuses

_FAILURE_OUTCOMES = ("failed", "blocked", "would_fail", DAMAGED)

# Streaming job name -> (table that defines the input schema, job function).
_STREAMS = {
    "uploads": ("definition_uploads", follow_uploads),
    "statuses": ("status_writes", maintain_statuses),
    "runs": ("status_writes", watch_runs),
    "exports": ("export_lines", load_exports),
    "answers": ("lookup_requests", answer_lookups),
    "traffic": ("lookup_requests", count_traffic),
}

Command = Callable[[SparkSession, argparse.Namespace], int]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 for a failed, damaged or overdue insight, or a lookup without a hit."""
    options = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    if options.presto_functions:
        register_presto_functions(spark)
    return options.command(spark, options)


def _cmd_init(spark: SparkSession, options: argparse.Namespace) -> int:
    """Create the database and any missing control tables."""
    control.create_control_tables(_open_workspace(spark, options))
    return 0


def _cmd_plan(spark: SparkSession, options: argparse.Namespace) -> int:
    """Detect changed definitions and mark the insights that need a rebuild as pending."""
    return _print_rows(
        detection.plan_rebuilds(
            _open_workspace(spark, options), scan_files(spark, options.definitions)
        ),
        options,
    )


def _cmd_cycle(spark: SparkSession, options: argparse.Namespace) -> int:
    """Plan, dispatch and build, keeping the status table current."""
    return _print_outcomes(
        run_cycle(_open_workspace(spark, options), options.definitions), options
    )


def _cmd_refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Build changed insights, due insights, or the named insights and their dependencies."""
    refresh = Refresh(
        _open_workspace(spark, options),
        options.definitions,
        parallel_builds=options.parallel,
    )
    if options.only:
        return _print_outcomes(refresh.with_dependencies(*options.only), options)
    return _print_outcomes(
        refresh.due(options.due) if options.due else refresh.changed(), options
    )


def _cmd_dry_run(spark: SparkSession, options: argparse.Namespace) -> int:
    """Report the definitions that would fail, without building anything."""
    workspace = _open_workspace(spark, options, read_only=True)
    sources = [name for name, _ in options.source]
    return _print_outcomes(
        dry_run(workspace, scan_files(spark, options.definitions), sources), options
    )


def _cmd_lineage(spark: SparkSession, options: argparse.Namespace) -> int:
    """List the source columns that each column of each insight is computed from."""
    workspace = _open_workspace(spark, options, read_only=True)
    sources = [name for name, _ in options.source]
    return _print_rows(
        trace_columns(workspace, scan_files(spark, options.definitions), sources),
        options,
    )


def _cmd_health(spark: SparkSession, options: argparse.Namespace) -> int:
    """Report whether each scheduled insight meets its configured freshness requirement."""
    notices = notices_from_log(
        BuildLog(_open_workspace(spark, options, read_only=True))
    )
    report = check_freshness(scan_files(spark, options.definitions), notices, utc_now())
    _print_rows(report, options)
    return int(not report.where("freshness <> 'fresh'").isEmpty())


def _follow(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    workspace, (table, job) = _open_workspace(spark, options), _STREAMS[options.job]
    stream = (
        spark.readStream.schema(COLUMNS[table])
        .option("recursiveFileLookup", True)
        .parquet(options.inbox)
    )
    job(stream, workspace, every=options.every).awaitTermination()
    return 0


def _cmd_load(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load a folder of gzip JSON lines as an insight's keyed store."""
    lines = scan_export(
        spark,
        options.folder,
        options.insight,
        options.key,
        options.exported_at or utc_now(),
    )
    ItemStore(_open_workspace(spark, options)).load(lines)
    return 0


def _cmd_load_all(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load export files from one folder per insight, using the keys configured in the definitions."""
    store = ItemStore(_open_workspace(spark, options))
    listing = scan_files(spark, options.definitions)
    return _print_outcomes(
        load_export_folders(store, options.exports, get_configured_keys(listing)),
        options,
    )


def _cmd_compact(spark: SparkSession, options: argparse.Namespace) -> int:
    """Compact the keyed store into a single part, dropping superseded items."""
    ItemStore(_open_workspace(spark, options)).compact()
    return 0


def _cmd_retire(spark: SparkSession, options: argparse.Namespace) -> int:
    """Remove the items, tables, views, statuses and fingerprints of insights whose folder was deleted."""
    return _print_rows(
        retire_deleted(
            _open_workspace(spark, options), scan_files(spark, options.definitions)
        ),
        options,
    )


def _cmd_api(spark: SparkSession, options: argparse.Namespace) -> int:
    """List each built insight's route, key and fields, and the columns that the API cannot serve."""
    return _print_rows(
        list_api_entries(_open_workspace(spark, options, read_only=True)), options
    )


def _cmd_saved(spark: SparkSession, options: argparse.Namespace) -> int:
    """List the saved queries, or run the named one."""
    workspace = _open_workspace(spark, options, read_only=True)
    return _print_rows(
        (
            workspace.scan_table(options.name)
            if options.name
            else workspace.saved_queries()
        ),
        options,
    )


def _cmd_save(spark: SparkSession, options: argparse.Namespace) -> int:
    """Save a named query, replacing any existing query with the same name."""
    _open_workspace(spark, options).publish_view(options.name, options.statement)
    return 0


def _cmd_get(spark: SparkSession, options: argparse.Namespace) -> int:
    """Look up a key in a built insight, a loaded store, or (with --column) any table."""
    workspace = _open_workspace(spark, options, read_only=True)
    name = options.insight
    method = lookups.METHOD_PREFIX + name
    entry = get_api_entry(workspace, name)
    if column := options.column:
        response = lookups.TableResolver(workspace, name, [column]).answer(
            method, column, {column: options.value}
        )
    elif not entry:
        response = lookups.get_item(ItemStore(workspace), method, options.value)
    elif entry.route == KEYED_ROUTE and entry.servable:
        response = lookups.get_typed_item(workspace, name, options.value)
    else:
        response = get_routed_item(workspace, method, options.value)
    print(json.dumps(response._asdict()))
    return int(response.outcome != "hit")


def _cmd_sql(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a statement against the workspace's tables."""
    workspace = _open_workspace(spark, options, read_only=True)
    result_df = workspace.run_sql(options.statement, dict(options.parameter))
    if not options.archive:
        return _print_rows(result_df, options)
    print(
        export_results(
            result_df, f"{workspace.root}/results", options.archive, utc_now()
        )
    )
    return 0


def _cmd_leftovers(spark: SparkSession, options: argparse.Namespace) -> int:
    """List orphaned files, written by earlier applications and no longer used by any table."""
    workspace = _open_workspace(spark, options)
    for name in workspace.table_names():
        for path in workspace.leftovers(name):
            print(path)
    return 0


def _cmd_query(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run one of the packaged queries on a data folder."""
    return _print_rows(all_queries()[options.name](spark, options.data_dir), options)


def _open_workspace(
    spark: SparkSession, options: argparse.Namespace, read_only: bool = False
) -> Workspace:
    workspace = Workspace(
        spark, options.workspace, options.database, read_only=read_only
    )
    for name, path in options.source:
        workspace.attach(name, path, options.source_format)
    return workspace


def _print_rows(df: DataFrame, options: argparse.Namespace) -> int:
    if options.output:
        df.write.parquet(options.output)
        return 0
    for (line,) in df.select(to_json(struct("*"), JSON_TIME_FORMATS)).toLocalIterator():
        print(line)
    return 0


def _print_outcomes(report: DataFrame, options: argparse.Namespace) -> int:
    _print_rows(report, options)
    return int(not report.where(col("outcome").isin(*_FAILURE_OUTCOMES)).isEmpty())


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    common_args = argparse.ArgumentParser(add_help=False)
    common_args.add_argument(
        "--master", help="Spark master, unless spark-submit has set one"
    )
    common_args.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of printing it",
    )
    common_args.add_argument(
        "--presto-functions",
        action="store_true",
        help="define strpos, json_extract and others",
    )

    workspace_args = argparse.ArgumentParser(add_help=False, parents=[common_args])
    workspace_args.add_argument(
        "--workspace", required=True, help="folder of the stored tables"
    )
    workspace_args.add_argument("--database", default="insights")
    workspace_args.add_argument(
        "--source",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=PATH",
    )
    workspace_args.add_argument("--source-format", default="parquet")

    definition_args = argparse.ArgumentParser(add_help=False, parents=[workspace_args])
    definition_args.add_argument(
        "definitions", help="folder with one subfolder per insight"
    )

    parser = argparse.ArgumentParser(prog="insightmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, parent: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[parent], help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("init", _cmd_init, workspace_args)
    add_command("plan", _cmd_plan, definition_args)
    add_command("cycle", _cmd_cycle, definition_args)
    add_command("dry-run", _cmd_dry_run, definition_args)
    add_command("lineage", _cmd_lineage, definition_args)
    add_command("health", _cmd_health, definition_args)
    add_command("retire", _cmd_retire, definition_args)
    add_command("api", _cmd_api, workspace_args)
    add_command("compact", _cmd_compact, workspace_args)
    add_command("leftovers", _cmd_leftovers, workspace_args)
    add_command("load-all", _cmd_load_all, definition_args).add_argument(
        "exports", help="folder with one subfolder per insight"
    )
    add_command("saved", _cmd_saved, workspace_args).add_argument("name", nargs="?")

    save_parser = add_command("save", _cmd_save, workspace_args)
    save_parser.add_argument("name")
    save_parser.add_argument("statement")

    refresh_parser = add_command("refresh", _cmd_refresh, definition_args)
    refresh_parser.add_argument(
        "--parallel", type=int, default=6, help="insights to build at once"
    )
    selection_group = refresh_parser.add_mutually_exclusive_group()
    selection_group.add_argument("--due", nargs="+", choices=definitions.FREQUENCIES)
    selection_group.add_argument("--only", nargs="+", metavar="INSIGHT")

    follow_parser = add_command("follow", _follow, workspace_args)
    follow_parser.add_argument("job", choices=_STREAMS)
    follow_parser.add_argument("inbox")
    follow_parser.add_argument(
        "--every",
        help="keep running, with this time between batches, such as '1 minute'",
    )

    load_parser = add_command("load", _cmd_load, workspace_args)
    load_parser.add_argument("insight")
    load_parser.add_argument("folder")
    load_parser.add_argument(
        "--key", required=True, help="the JSON member that holds the key"
    )
    load_parser.add_argument(
        "--exported-at", type=datetime.fromisoformat, help="in UTC; by default, now"
    )

    get_parser = add_command("get", _cmd_get, workspace_args)
    get_parser.add_argument("insight")
    get_parser.add_argument("value")
    get_parser.add_argument("--column")

    sql_parser = add_command("sql", _cmd_sql, workspace_args)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--parameter",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    sql_parser.add_argument(
        "--archive",
        metavar="NAME",
        help="keep the result as CSV under this name and the hour",
    )

    query_parser = add_command("query", _cmd_query, common_args)
    query_parser.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument("data_dir")
    return parser
