"""Regex-based helpers for SQL text. Semantic analysis is left to Spark's analyser."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    transform,
    trim,
    when,
)

_STRING_LITERAL = r"'(?:[^'\\]++|\\.)*+'"
_DOUBLE_OR_BACKTICK_QUOTED = r'"(?:[^"\\]++|\\.)*+"|`[^`]*+`'
_COMMENT = r"--[^\n]*+|/\*.*?\*/"
_TABLE_AFTER_KEYWORD = r"(?i)\b(?:from|join)\s+(?=([\w.]+))"
_QUOTED = f"{_STRING_LITERAL}|{_DOUBLE_OR_BACKTICK_QUOTED}"
# A regex cannot match arbitrary nesting. Text nested deeper than this does not match, and callers leave it unsplit.
_MAX_NESTING_DEPTH = 12


def strip_comments_and_strings(query: Column) -> Column:
    """Replace each comment and single-quoted string with a space."""
    return regexp_replace(query, f"(?s){_COMMENT}|{_STRING_LITERAL}", " ")


def strip_comments(query: Column) -> Column:
    """Remove comments and the trailing semicolon from a query."""
    without_comments = regexp_replace(
        query,
        f"(?s)((?:{_STRING_LITERAL}|{_DOUBLE_OR_BACKTICK_QUOTED})++)|{_COMMENT}",
        "$1 ",
    )
    return regexp_replace(without_comments, r";[;\s]*+\z", "")


def extract_table_names(query: Column) -> Column:
    """Extract the table names after FROM and JOIN, exactly as written."""
    return regexp_extract_all(
        strip_comments_and_strings(query), lit(_TABLE_AFTER_KEYWORD), 1
    )


def table_names(query: Column) -> Column:
    """Return the distinct table names after FROM and JOIN, lowercased and without the database qualifier."""
    return array_distinct(
        transform(
            extract_table_names(query),
            lambda name: lower(substring_index(name, ".", -1)),
        )
    )


def _build_bracket_pattern(opening: str, closing: str) -> str:
    pattern = "(?!)"
    for _ in range(_MAX_NESTING_DEPTH):
        pattern = rf"""[{opening}](?:[^{opening}{closing}'"`]++|{_QUOTED}|{pattern})*+[{closing}]"""
    return pattern


BRACKETED_PATTERN = _build_bracket_pattern("(", ")")


def build_until_keyword_pattern(keywords: str) -> str:
    """Build a regex matching the text before the first of `keywords` (given as `a|b`) outside brackets and quotes."""
    return rf"""(?:(?!(?:{keywords})\b)\w++|\.\w++|{_QUOTED}|{BRACKETED_PATTERN}|[^\w()'"`])++"""


def split_list_items(text: Column, opening: str = "(", closing: str = ")") -> Column:
    """Split on commas outside brackets and quotes. Return null if the items do not cover the entire text."""
    item_pattern = rf"""(?s)(?:[^,{opening}{closing}'"`]++|{_QUOTED}|{_build_bracket_pattern(opening, closing)})++"""
    items = regexp_extract_all(text, lit(item_pattern), 0)
    return when(array_join(items, ",") == text, items)


def has_star_expansion(sql: Column) -> Column:
    """Check whether lowercase SQL may contain a column wildcard `*`, ignoring multiplication and `count(*)`."""
    return regexp_replace(sql, r"\bcount\s*\(\s*\*\s*\)", "").rlike(
        r"(?:[(,.]|\b(?:select|distinct|all))\s*\*"
    )


def normalise_query(query: Column) -> Column:
    """Lowercase a comment-free query and collapse its whitespace, leaving quoted text unchanged."""
    segments = regexp_extract_all(query, lit(rf"""(?s){_QUOTED}|[^'"`]++|."""), 0)

    def normalise_segment(segment: Column) -> Column:
        return when(segment.rlike(r"""\A['"`]"""), segment).otherwise(
            regexp_replace(lower(segment), r"\s+", " ")
        )

    return trim(array_join(transform(segments, normalise_segment), ""))


def mask_comparison_literals(condition: Column) -> Column:
    """Mask the comparison literals in a normalised condition: small integers become 0 and strings become ''."""
    comparison_pattern = rf"(?:[<=]|(?<!=)>) ?(?:{_STRING_LITERAL}|\d{{1,9}}+(?![\w.]))"
    segments = regexp_extract_all(
        condition, lit(rf"""(?s){comparison_pattern}|{_QUOTED}|[^<=>'"`]++|."""), 0
    )

    def mask_literal(segment: Column) -> Column:
        return regexp_replace(
            regexp_replace(segment, r"\A([<=>]) ?\d+", "$1 0"),
            r"(?s)\A([<=>]) ?'.*",
            "$1 ''",
        )

    return array_join(transform(segments, mask_literal), "")
