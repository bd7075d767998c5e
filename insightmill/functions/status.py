"""Expressions for an insight's status, a comma-separated list of state keywords and workflow ids."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    pmod,
    replace,
    split,
    substring,
    when,
)

# State keywords, and the placeholder for a missing or null status.
PENDING = "PENDING"
PROCESSING = "PROCESSING"
STATE_KEYWORDS = (PENDING, PROCESSING)
EMPTY_STATUS = " "

WORKFLOW_SUFFIX_LENGTH = 4


def remove_status_token(status: Column, token: str) -> Column:
    """Remove every occurrence of the token and its trailing comma from the status."""
    return replace(status, lit(f"{token},"), lit(""))


def mark_changed(status: Column) -> Column:
    """Mark the status as pending after a definition change, keeping its history."""
    return concat(lit(f"{PENDING},"), coalesce(status, lit(EMPTY_STATUS)))


def mark_regenerate() -> Column:
    """Reset the status to pending when a dependent requests a rebuild, discarding its history."""
    return lit(f"{PENDING},")


def mark_processed(status: Column) -> Column:
    """Clear the processing state after a build finishes."""
    return remove_status_token(coalesce(status, lit(EMPTY_STATUS)), PROCESSING)


def processing_prefix(remaining_status: Column) -> Column:
    """Build the prefix for a new workflow id: the processing keyword followed by the remaining status."""
    return concat_ws(
        ",", lit(PROCESSING), when(remaining_status != "", remaining_status), lit("")
    )


def mark_triggered(status: Column, workflow_id: Column) -> Column:
    """Move the status from pending to processing and append the triggered workflow's id."""
    return concat_ws(
        "", processing_prefix(remove_status_token(status, PENDING)), workflow_id
    )


def is_plain_token(token: Column, exclude: tuple[str, ...] = STATE_KEYWORDS) -> Column:
    """Check whether a token is longer than one character and contains none of the excluded keywords."""
    is_plain = length(token) > 1
    for keyword in exclude:
        is_plain &= ~token.contains(keyword)
    return is_plain


def extract_workflow_ids(status: Column) -> Column:
    """Extract the workflow ids from a status, preserving order and duplicates."""
    return F.filter(split(status, ","), lambda token: is_plain_token(token))


def generate_workflow_id(insight: Column, seed: Column) -> Column:
    """Generate a workflow id from the insight name, an underscore and a four-letter suffix.

    The suffix is hashed from the seed rather than random, so it is deterministic across task retries.
    """
    alphabet = lit(string.ascii_letters)
    alphabet_size = lit(len(string.ascii_letters))
    letters = [
        substring(
            alphabet, pmod(F.hash(insight, seed, lit(position)), alphabet_size) + 1, 1
        )
        for position in range(WORKFLOW_SUFFIX_LENGTH)
    ]
    return concat(insight, lit("_"), *letters)
