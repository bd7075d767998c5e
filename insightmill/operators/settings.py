"""Validated settings from JSON configs. A config is a column produced by `json_values.parse_object`."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from insightmill.functions import json_values as J
from insightmill.functions.text import equals_ignore_case


@dataclass(frozen=True)
class SettingRule:
    """A rule that parses one config field into a setting. `read` receives the field's value, or null if absent."""

    member: str
    read: Callable[[Column], Column] = J.string_value


def enum_rule(
    member: str, allowed: tuple[str, ...], default: str, *, any_case: bool = False
) -> SettingRule:
    """Create a rule that returns the matching entry of `allowed`, cased as listed, or else `default`."""

    def parse(value: Column) -> Column:
        text = J.string_value(value)
        if not any_case:
            return when(text.isin(*allowed), text).otherwise(default)
        return coalesce(
            *(when(equals_ignore_case(text, option), option) for option in allowed),
            lit(default)
        )

    return SettingRule(member, parse)


def suffix_rule(member: str, suffix: str, default: str) -> SettingRule:
    """Create a rule that accepts a string ending in `suffix` (case-sensitive), or else returns `default`."""

    def parse(value: Column) -> Column:
        text = J.string_value(value)
        return when(text.endswith(suffix), text).otherwise(default)

    return SettingRule(member, parse)


def boolean_rule(member: str, true_value: str) -> SettingRule:
    """Create a rule that returns true if the field equals `true_value` (case-insensitive), and false otherwise."""
    return SettingRule(
        member,
        lambda v: coalesce(
            equals_ignore_case(J.string_value(v), true_value), lit(False)
        ),
    )


def normalize_fields(
    df: DataFrame, rules: Mapping[str, SettingRule], config_col: str = "config"
) -> DataFrame:
    """Add one column per rule. Values are not trimmed, and a field of the wrong type is treated as missing."""
    members = col(config_col)
    return df.withColumns(
        {
            name: rule.read(J.member(members, rule.member))
            for name, rule in rules.items()
        }
    )


def is_enabled(config: Column, flag: str, disabled_value: str) -> Column:
    """Check that the config sets `flag` to anything but the string `disabled_value`. JSON null counts as enabled."""
    value = J.member(config, flag)
    return isnotnull(value) & ~J.string_value(value).eqNullSafe(disabled_value)


def filter_active(
    df: DataFrame, flag: str, disabled_value: str = "PARK", config_col: str = "config"
) -> DataFrame:
    """Drop rows whose flag is disabled or missing, or whose config could not be parsed."""
    return df.where(is_enabled(col(config_col), flag, disabled_value))
