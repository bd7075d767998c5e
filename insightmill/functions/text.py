"""Whitespace handling, and quoting of SQL identifiers and literals."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import try_validate_utf8

# Unicode whitespace (including the no-break space) and the separators U+001C to U+001F.
WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or only whitespace. `trim` would miss tabs and no-break spaces."""
    return ~text.rlike(f"[^{WHITE_SPACE}]")


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(content.cast("string"))


def equals_ignore_case(text: Column, expected: str) -> Column:
    """Check whether the untrimmed text equals the given ASCII string, ignoring case."""
    return text.rlike(rf"(?i)\A{re.escape(expected)}\z")


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(value: str) -> str:
    """Escape and quote a SQL string literal, for DDL clauses that do not accept parameters."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
