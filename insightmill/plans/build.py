"""Build a single insight from its definition and publish its tables."""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from insightmill.functions import status as S
from insightmill.functions.text import quoted
from insightmill.operators.conversions import find_column
from insightmill.operators.execution import sized
from insightmill.operators.sizing import bucket_count
from insightmill.plans import control, definitions
from insightmill.plans.api_entries import derive_api_entry
from insightmill.plans.build_log import BUILT, CLEARED, FAILED, RETIRED, BuildLog
from insightmill.plans.item_store import ITEMS_TABLE, ItemStore
from insightmill.plans.keyed_tables import (
    EXPORT_SUFFIX,
    KEYED_SUFFIX,
    REJECTS_SUFFIX,
    VIEW_SUFFIX,
    drop_keyed_tables,
    export_json_buckets,
    get_key_field,
    load_lines,
)
from insightmill.sources.json_lines import scan_spark_export
from insightmill.sources.layouts import Layout, bloom_filter_options
from insightmill.sources.workspace import (
    Change,
    Workspace,
    is_valid_name,
    parse_columns,
)

KEYED, PLAIN = "keyed", "plain"
_STORAGE_PROPERTY = "insight.storage"

Hook = Callable[[str], None]


def no_hook(insight: str) -> None:
    """Default no-op hook."""


class BuildError(RuntimeError):
    """Raised when an insight fails to build. Its tables are left unchanged, and the cause is chained."""


@dataclass(frozen=True)
class Definition:
    """The inputs to a build. `query` and `ddl` may be undecoded file contents."""

    name: str
    query: str | bytes
    ddl: str | bytes
    keyed: bool = False
    key: str | None = None
    depends_on: Sequence[str] = ()
    csum: str | None = None


def fetch_definitions(definitions_df: DataFrame) -> Iterator[Definition]:
    """Convert `definitions.classify_definitions` rows, with settings, to definitions. Each is built as its own Spark job."""
    fields_df = definitions_df.selectExpr(
        "insight_name",
        "query_bytes",
        "ddl_bytes",
        f"storage = '{definitions.KEYED_STORAGE}'",
        "insight_key",
        "array_distinct(depends_on)",
        "csum",
    )
    return (Definition(*row) for row in fields_df.toLocalIterator())


def build_insight(
    workspace: Workspace,
    definition: Definition,
    log: BuildLog | None = None,
    *,
    before_publish: Hook = no_hook,
    before_marker: Hook = no_hook,
) -> None:
    """Fully rebuild an insight: its ORC table and API entry, its saved view and, if keyed, its items.

    All outputs are staged before any is published. The completion marker is cleared first and
    written last. Failures are logged and raised as `BuildError`. The hooks receive the insight's name.
    """
    name = definition.name
    log = log or BuildLog(workspace)
    log.record(name, CLEARED, csum=definition.csum)
    try:
        _prepare_build(workspace, definition)
        has_stale_items = not definition.keyed and workspace.has_view(
            name + KEYED_SUFFIX
        )
        with Change(workspace, lambda: before_publish(name)) as change:
            query_df = workspace.query(_to_text(definition.query))
            ddl = _to_text(definition.ddl)
            schema = parse_columns(ddl)
            api_entry = derive_api_entry(schema, definition.key, definition.keyed)
            properties = {
                _STORAGE_PROPERTY: KEYED if definition.keyed else PLAIN,
                **api_entry.as_properties(),
            }
            bloom_options = (
                bloom_filter_options(key_field.name)
                if (key_field := find_column(schema, definition.key))
                else {}
            )
            row_count = change.write(
                name,
                query_df,
                Layout(options=bloom_options, properties=properties),
                ddl=ddl,
            )
            staged_df = change.read(name)
            item_count = (
                _export_and_load(change, definition, staged_df, row_count)
                if definition.keyed
                else None
            )
        workspace.publish_view(name + VIEW_SUFFIX, f"SELECT * FROM {quoted(name)}")
        if has_stale_items:
            ItemStore(workspace).remove(
                sized(
                    workspace.spark.sql("SELECT :name AS insight_name", {"name": name})
                )
            )
            drop_keyed_tables(workspace, name)
        before_marker(name)
    except Exception as error:
        log.record(name, FAILED, csum=definition.csum, error=summarize_error(error))
        raise BuildError(f"{name}: {summarize_error(error)}") from error
    counts = {
        "row_count": row_count,
        "column_count": len(staged_df.columns),
        "item_count": item_count,
    }
    log.record(
        name,
        BUILT,
        csum=definition.csum,
        unservable_columns=api_entry.unservable_columns,
        **counts,
    )


def run_workflow(workspace: Workspace, definition: Definition) -> None:
    """Build one insight under a new workflow ID. Its status is 'PROCESSING' until its tables are published."""
    name_col = lit(definition.name)
    log = BuildLog(workspace)
    insight_df = workspace.spark.sql("SELECT :name", {"name": definition.name})
    control.create_control_tables(workspace, control.STATUS)
    control.mark(
        workspace,
        insight_df,
        lambda status: S.mark_triggered(
            status, S.generate_workflow_id(name_col, lit(log.run_id))
        ),
    )

    def mark_processed(_: str) -> None:
        control.mark(workspace, insight_df, S.mark_processed)

    build_insight(workspace, definition, log, before_marker=mark_processed)


def drop_insight(workspace: Workspace, name: str, log: BuildLog) -> None:
    """Mark a built insight as retired and drop its views and tables. The table with the API entry is dropped last."""
    log.record(name, RETIRED)
    if workspace.has_view(name + KEYED_SUFFIX):
        drop_keyed_tables(workspace, name)
    workspace.drop_view(name + VIEW_SUFFIX)
    workspace.drop_table(name)


def get_storage_type(workspace: Workspace, name: str) -> str | None:
    """Return the storage type (`KEYED` or `PLAIN`) of the insight's last build, or None if it has no table."""
    version = workspace.version(name) if is_valid_name(name) else None
    return version.layout.properties.get(_STORAGE_PROPERTY) if version else None


def summarize_error(error: Exception) -> str:
    """Return the error message without the query plan or stack trace that Spark appends."""
    cause = getattr(error, "java_exception", None)
    message = cause.toString() if cause else str(error)
    return (
        " ".join(re.split(r" SQLSTATE|\n\n|\n\tat ", message.strip())[0].split())
        or type(error).__name__
    )


def _to_text(content: str | bytes) -> str:
    return content if isinstance(content, str) else content.decode()


def _prepare_build(workspace: Workspace, definition: Definition) -> None:
    """Reject reserved or conflicting table names, and discard unpublished data from an interrupted build."""
    name = definition.name
    has_reserved_suffix = name.lower().endswith(
        (KEYED_SUFFIX, REJECTS_SUFFIX, VIEW_SUFFIX)
    )
    if (
        has_reserved_suffix
        or name.lower() in control.CONTROL_TABLES
        or name.lower().partition("__")[0] == ITEMS_TABLE
    ):
        raise ValueError(f"the name {name!r} is reserved")
    if workspace.version(name) and not get_storage_type(workspace, name):
        raise ValueError(f"the name {name!r} is taken by a table that is no insight")
    if definition.keyed and get_storage_type(workspace, name + EXPORT_SUFFIX):
        raise ValueError(
            f"the export would replace the insight {name + EXPORT_SUFFIX!r}"
        )
    workspace.discard_unpublished(name)


def _export_and_load(
    change: Change, definition: Definition, df: DataFrame, row_count: int
) -> int:
    name = definition.name
    num_buckets = bucket_count(row_count)
    export_json_buckets(
        change, df, name, get_key_field(df.schema, definition.key).name, num_buckets
    )
    lines = scan_spark_export(
        df.sparkSession, change.folder(name + EXPORT_SUFFIX), row_count, num_buckets
    )
    return load_lines(
        change, lines, name, definition.key, df.schema, numeric_keys=True
    ).items
