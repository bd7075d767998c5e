"""Reports on how an upload log changed a definitions folder.

An upload is `(upload_id, file_path, file_bytes, uploaded_at)`; a null `file_bytes` marks a deletion.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, isnotnull, lag, last, lit, max_by, struct

from insightmill.functions.column_lists import parse_column_entries
from insightmill.functions.times import hour_start, hours_interval
from insightmill.operators.execution import with_column_evaluated_once
from insightmill.plans import definitions
from insightmill.plans.definitions import (
    DDL_FILE,
    DEFINITION_FILE_COLUMNS,
    UPLOAD_ORDER,
)
from insightmill.sources.bundles import folder_name, is_part


def detect_hourly_changes(listing: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the new or changed definitions that change detection would have found if run on the hour.

    Returns `(insight_name, pass_at, insight_version, csum, previous_csum)`. A folder is only evaluated
    at the passes that follow its uploads, and each hour's uploads are first aggregated into one row.
    """
    writes = listing.unionByName(uploads, allowMissingColumns=True)
    next_pass_at = (hour_start(col("uploaded_at")) + hours_interval(1)).alias("pass_at")
    history_window = Window.partitionBy("insight_name").orderBy("pass_at")
    snapshots = definitions.get_latest_file_writes(writes, next_pass_at).withColumns(
        {
            file_col: last(file_col, ignorenulls=True).over(history_window)[
                "file_bytes"
            ]
            for file_col in DEFINITION_FILE_COLUMNS
        }
    )
    return (
        definitions.classify_definitions(snapshots)
        .select("insight_name", "pass_at", "insight_version", "csum")
        .withColumn("previous_csum", lag("csum").over(history_window))
        .where(
            "pass_at IS NOT NULL AND csum IS NOT NULL AND NOT csum <=> previous_csum"
        )
    )


def diff_column_lists(listing: DataFrame, uploads: DataFrame) -> DataFrame:
    """Compare each column list in the listing with its latest upload and return the changed columns.

    `change_kind` is 'added', 'dropped', 'retyped' or 'moved'; a move matters because queries bind by
    position. Column lists that were deleted or are not valid UTF-8 are excluded.
    """
    old_ddl = definitions.decode_files(listing, DDL_FILE).toDF("insight_name", "old")
    new_ddl = definitions.decode_files(
        definitions.get_latest_uploads(uploads.where(is_part(DDL_FILE))), DDL_FILE
    )
    changed_ddl = old_ddl.join(
        new_ddl.toDF("insight_name", "new"), "insight_name"
    ).where("old <> new")
    for side in ("old", "new"):
        changed_ddl = with_column_evaluated_once(
            changed_ddl, side, parse_column_entries(col(side))
        )
    columns = changed_ddl.selectExpr(
        "*", "explode(array_union(old.column_name, new.column_name)) AS column_name"
    )
    for side in ("old", "new"):
        columns = columns.selectExpr(
            "*",
            f"CAST(nullif(array_position({side}.column_name, column_name), 0) AS int) AS {side}_position",
            f"try_element_at({side}.declared_type, {side}_position) AS {side}_type",
        )
    change_kind = """CASE WHEN old_position IS NULL THEN 'added'
                          WHEN new_position IS NULL THEN 'dropped'
                          WHEN old_type <> new_type THEN 'retyped'
                          WHEN old_position <> new_position THEN 'moved' END AS change_kind"""
    return columns.selectExpr(
        "insight_name",
        "column_name",
        change_kind,
        "old_type",
        "new_type",
        "old_position",
        "new_position",
    ).where("change_kind IS NOT NULL")


def find_orphaned_state(
    listing: DataFrame,
    uploads: DataFrame,
    vault: DataFrame,
    statuses: DataFrame,
    lines: DataFrame,
) -> DataFrame:
    """Find state whose definition no longer exists, which change detection never reports.

    Returns `(insight_name, vault_rows, has_status, export_files)` for each insight without a folder.
    """
    writes = listing.unionByName(uploads, allowMissingColumns=True)
    file_exists = max_by(isnotnull("file_bytes"), struct(*UPLOAD_ORDER)).alias(
        "present"
    )
    names_by_source = {
        "file": writes.groupBy("file_path")
        .agg(file_exists)
        .where("present")
        .select(folder_name()),
        "vault": vault.select("insight_name"),
        "status": statuses.select("insight"),
        "export": lines.select("insight_name", "input_file")
        .distinct()
        .select("insight_name"),
    }
    tagged_dfs = [
        df.toDF("insight_name").withColumn("source", lit(source))
        for source, df in names_by_source.items()
    ]
    return (
        reduce(DataFrame.union, tagged_dfs)
        .where("insight_name IS NOT NULL")
        .groupBy("insight_name")
        .agg(
            expr("count_if(source = 'vault') AS vault_rows"),
            expr("bool_or(source = 'status') AS has_status"),
            expr("count_if(source = 'export') AS export_files"),
            expr("bool_or(source = 'file') AS has_folder"),
        )
        .where("NOT has_folder")
        .drop("has_folder")
    )
