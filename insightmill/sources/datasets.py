"""Read tables from a data directory with one Parquet file or directory per table, named `<table>.parquet`."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from insightmill.operators.execution import run_concurrently
from insightmill.sources import files
from insightmill.sources.workspace import Workspace

# Schemas of the service's own tables. Declaring them avoids a schema inference job per read and allows streaming.
COLUMNS = {
    "definition_files": "file_path string, file_bytes binary, modified_at timestamp_ntz",
    "definition_uploads": """upload_id bigint, file_path string, file_bytes binary,
        uploaded_at timestamp_ntz, received_at timestamp_ntz""",
    "release_files": "file_path string, edition int, file_bytes binary",
    "fingerprint_vault": "insight_name string, insight_version string, csum string",
    "insight_status": "insight string, status string",
    "status_writes": """write_id bigint, insight string, write_kind string, workflow_id string,
        written_at timestamp_ntz, received_at timestamp_ntz""",
    "run_notices": """notice_id bigint, subject string, message_body string,
        published_at timestamp_ntz, received_at timestamp_ntz""",
    "export_lines": """input_file string, line_no bigint, insight_name string, key_name string,
        line_text string, exported_at timestamp_ntz, landed_at timestamp_ntz""",
    "lookup_requests": """request_id bigint, method_name string, key_name string, arguments string,
        requested_at timestamp_ntz, received_at timestamp_ntz""",
    "site_visits": """visit_id bigint, account_ref string, site_code string, channel string,
        product string, amount decimal(12,2), page_count smallint, dwell_ms int, bytes_sent bigint,
        score float, is_mobile boolean, tags array<string>, device struct<os:string,width:int>,
        note string, visited_at timestamp_ntz, received_at timestamp_ntz""",
}

_MIN_BYTES_PER_TASK = 400_000
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory."""
    reader = spark.read.schema(COLUMNS[name]) if name in COLUMNS else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table whose rows are expensive to process, repartitioning it if the scan has too few tasks.

    Parquet can only be split at row group boundaries, so a small table is scanned by one or two tasks while
    the other cores are idle. A table with a row group for every core is not repartitioned.
    """
    df = read_table(spark, data_dir, name)
    size_bytes = files.size_of(spark, table_path(data_dir, name))
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
    )
    num_scan_tasks = size_bytes // _ROW_GROUP_BYTES + 1
    if num_partitions < 4 * num_scan_tasks or num_partitions < 4 * len(df.inputFiles()):
        return df
    return df.repartition(num_partitions)


def create_scratch_workspace(
    spark: SparkSession, data_dir: str, *tables: str
) -> Workspace:
    """Create a scratch workspace with the given tables from the data directory attached as sources."""
    workspace = Workspace.scratch(spark)
    attach_calls = [
        partial(
            workspace.attach,
            name,
            table_path(data_dir, name),
            columns=COLUMNS.get(name),
        )
        for name in tables
    ]
    run_concurrently(spark, *attach_calls)
    return workspace
