"""Parse and validate the insight definitions in a definitions folder.

Insight N is defined by `N/config.json`, its query `N/N.hql` and its column list `N/N.ddl`. A `listing`
is a DataFrame of `(file_path, file_bytes)` that is unique by path, read either from a table or with
`bundles.scan_files`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    is_valid_utf8,
    isnull,
    map_contains_key,
    md5,
    struct,
    when,
)

from insightmill.functions import json_values as J
from insightmill.functions.column_lists import parse_column_entries
from insightmill.functions.text import decode_utf8
from insightmill.operators.execution import with_column_evaluated_once
from insightmill.operators.keyed import latest_per_key
from insightmill.operators.settings import (
    SettingRule,
    suffix_rule,
    is_enabled,
    normalize_fields,
    enum_rule,
    boolean_rule,
)
from insightmill.sources.bundles import folder_name, group_into_bundles, is_part

CONFIG_FILE = "config.json"
QUERY_FILE = "{name}.hql"
DDL_FILE = "{name}.ddl"
# Order matters: the files are concatenated in this order to compute the checksum.
DEFINITION_FILE_COLUMNS = {
    "config_bytes": CONFIG_FILE,
    "query_bytes": QUERY_FILE,
    "ddl_bytes": DDL_FILE,
}

# Allowed values for config fields, and the default for each setting.
PARKED = "PARK"
KEYED_STORAGE = "dynamo"
FREQUENCIES = ("once", "hourly", "daily", "weekly")
SETTINGS = {
    "engine": enum_rule("type", ("athena", "emr"), "athena", any_case=True),
    "frequency": enum_rule("frequency", FREQUENCIES, "None"),
    "storage": enum_rule("storage", ("s3", KEYED_STORAGE), "s3"),
    "email": suffix_rule("email", "@example.com", "insights@example.com"),
    "insight_key": SettingRule("insight_key"),
    "depends_on": SettingRule("depends_on", J.string_elements),
    "regenerate_all": boolean_rule("regenerate", "all"),
}

UPLOAD_ORDER = ("uploaded_at", "upload_id")


def bundle_files(listing: DataFrame) -> DataFrame:
    """Return one row per folder with `insight_name` and the bytes of each definition file (null if missing)."""
    return group_into_bundles(listing, DEFINITION_FILE_COLUMNS, "insight_name")


def decode_files(listing: DataFrame, file_template: str) -> DataFrame:
    """Return `(insight_name, text)` for the given definition file in each folder, skipping invalid UTF-8."""
    valid_files = listing.where(
        is_part(file_template) & is_valid_utf8(col("file_bytes").cast("string"))
    )
    return valid_files.select(
        folder_name().alias("insight_name"), expr("CAST(file_bytes AS string) AS text")
    )


def with_settings(df: DataFrame, *names: str) -> DataFrame:
    """Add the named settings (all by default) to a DataFrame with a parsed `config` column."""
    return normalize_fields(df, {name: SETTINGS[name] for name in names or SETTINGS})


def parse_config_files(listing: DataFrame) -> DataFrame:
    """Return `(insight_name, config)` for each config file. `config` is null unless the file is a JSON object."""
    config_files = listing.where(is_part(CONFIG_FILE)).select(
        folder_name().alias("insight_name"), "file_bytes"
    )
    return with_column_evaluated_once(
        config_files, "config", J.parse_object(decode_utf8(col("file_bytes")))
    ).drop("file_bytes")


def get_valid_configs(listing: DataFrame) -> DataFrame:
    """Return `(insight_name, config)` for each config that is a JSON object, including parked insights."""
    return parse_config_files(listing).where("config IS NOT NULL")


def extract_settings(listing: DataFrame, *names: str) -> DataFrame:
    """Return `insight_name` and the named settings (all by default) for each valid config."""
    return with_settings(get_valid_configs(listing), *names).drop("config")


def extract_dependencies(insights: DataFrame) -> DataFrame:
    """Explode the `depends_on` setting into distinct `(insight_name, dependency)` pairs."""
    return insights.selectExpr(
        "insight_name", "explode(array_distinct(depends_on)) AS dependency"
    )


def parse_declared_columns(listing: DataFrame) -> DataFrame:
    """Parse each valid UTF-8 DDL file into `(insight_name, entries)`, including inactive insights."""
    return with_column_evaluated_once(
        decode_files(listing, DDL_FILE), "entries", parse_column_entries(col("text"))
    ).drop("text")


def classify_definitions(definitions: DataFrame) -> DataFrame:
    """Add `config`, `insight_version`, `verdict` and `csum` to rows holding the bytes of the definition files.

    `verdict` is 'active' or the first reason to skip the definition. Only active definitions have a
    `csum`. It is the MD5 of the three raw files, so even a whitespace edit counts as a change.
    """
    config = col("config")
    verdict = (
        when(isnull("config_bytes"), "no_config")
        .when(isnull(config), "bad_config")
        .when(~map_contains_key(config, "run_code"), "no_run_code")
        .when(~is_enabled(config, "run_code", PARKED), "parked")
        .when(isnull("query_bytes"), "no_query")
        .when(isnull("ddl_bytes"), "no_ddl")
        .when(isnull("insight_version"), "bad_version")
        .otherwise("active")
    )
    return (
        with_column_evaluated_once(
            definitions, "config", J.parse_object(decode_utf8(col("config_bytes")))
        )
        .withColumn("insight_version", J.string_value(J.member(config, "version")))
        .withColumn("verdict", verdict)
        .withColumn(
            "csum",
            when(expr("verdict = 'active'"), md5(concat(*DEFINITION_FILE_COLUMNS))),
        )
    )


def get_active_definitions(listing: DataFrame) -> DataFrame:
    """Return the classified definitions that are complete, have a valid config and are not parked."""
    return classify_definitions(bundle_files(listing)).where("verdict = 'active'")


def snapshot(listing: DataFrame) -> DataFrame:
    """Return `(insight_name, insight_version, csum)` for each active definition."""
    return get_active_definitions(listing).select(
        "insight_name", "insight_version", "csum"
    )


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload for each path. A null `file_bytes` marks a deletion."""
    return latest_per_key(
        uploads.select("file_path", "file_bytes", *UPLOAD_ORDER),
        "file_path",
        UPLOAD_ORDER,
    )


def get_latest_file_writes(writes: DataFrame, *group_columns: Column) -> DataFrame:
    """Return the latest write to each definition file, grouped by `insight_name` and `group_columns`.

    Each write is a struct of `uploaded_at`, `upload_id` and `file_bytes`, so writes sort chronologically.
    A file from a listing has no timestamp or ID and therefore sorts before any upload.
    """
    write = struct(*UPLOAD_ORDER, "file_bytes")
    latest = [
        F.max(when(is_part(template), write)).alias(column)
        for column, template in DEFINITION_FILE_COLUMNS.items()
    ]
    return (
        writes.where("contains(file_path, '/')")
        .groupBy(folder_name().alias("insight_name"), *group_columns)
        .agg(*latest)
    )
