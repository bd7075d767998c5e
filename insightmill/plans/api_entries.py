"""Lookup API metadata for each built insight: its route, key and fields.

A build derives the entry and publishes it as a table property, so it always stays consistent with the table.
"""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json
from pyspark.sql.types import ArrayType, DataType, DecimalType, StructType

from insightmill.functions.column_lists import API_TYPES
from insightmill.sources.workspace import Workspace, is_valid_name

KEYED_ROUTE, TABLE_ROUTE = "keyed", "table"

_API_TABLE_PROPERTY = "insight.api"
_API_ENTRY_DDL = """route string, insight_key string, api_fields array<string>, unservable_columns array<string>,
    servable boolean"""


@dataclass(frozen=True)
class ApiEntry:
    """API metadata. `api_fields` are 'name: Type', with '!' on the key; `servable` requires a key and supported types."""

    route: str
    insight_key: str | None
    api_fields: list[str]
    unservable_columns: list[str]
    servable: bool

    def as_properties(self) -> dict[str, str]:
        """Serialize the entry as properties for the insight's table."""
        return {_API_TABLE_PROPERTY: json.dumps(asdict(self))}


def derive_api_entry(schema: StructType, key: str | None, keyed: bool) -> ApiEntry:
    """Derive an insight's API entry from its schema. Names are lowercased, and the key match is case-insensitive."""
    fields, unservable_columns = [], []
    for column in schema:
        name = column.name.lower()
        api_type = _to_api_type(column.dataType)
        if api_type:
            fields.append(
                f"{name}: {api_type}{'!' * (key is not None and name == key.lower())}"
            )
        else:
            unservable_columns.append(name)
    servable = not unservable_columns and any(field.endswith("!") for field in fields)
    return ApiEntry(
        KEYED_ROUTE if keyed else TABLE_ROUTE, key, fields, unservable_columns, servable
    )


def get_api_entry(workspace: Workspace, insight: str) -> ApiEntry | None:
    """Return the stored API entry of an insight, or None if it was never built."""
    version = workspace.version(insight) if is_valid_name(insight) else None
    entry_json = version and version.layout.properties.get(_API_TABLE_PROPERTY)
    return ApiEntry(**json.loads(entry_json)) if entry_json else None


def list_api_entries(workspace: Workspace) -> DataFrame:
    """Return the `insight_name`, API entry fields and `row_count` of every built insight."""
    entry = from_json(col("properties")[_API_TABLE_PROPERTY], _API_ENTRY_DDL).alias(
        "entry"
    )
    tables_df = workspace.stored_tables().select(
        col("name").alias("insight_name"), entry, "row_count"
    )
    return tables_df.where("entry IS NOT NULL").select(
        "insight_name", "entry.*", "row_count"
    )


def _to_api_type(data_type: DataType) -> str | None:
    if isinstance(data_type, ArrayType):
        # In arrays, decimals are supported only with the default precision and scale.
        element_type = (
            "decimal"
            if data_type.elementType == DecimalType()
            else data_type.elementType.simpleString()
        )
        return f"[{API_TYPES[element_type]}]" if element_type in API_TYPES else None
    return API_TYPES.get(
        "decimal" if isinstance(data_type, DecimalType) else data_type.simpleString()
    )
