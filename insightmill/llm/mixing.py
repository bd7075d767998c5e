"""Resample a corpus to target mixture weights when documents have soft domain assignments.

Each document gets a sampling rate: its expected number of copies. A domain's expected token count is the sum
of rate * tokens * posterior, and a source's is the sum of rate * tokens over its documents. Projected gradient
descent finds non-negative rates that minimize the squared error between those sums and their targets, with
each error normalized by the group's available tokens. Errors are stored in a table with one row per domain
and source, so the number of sources is unbounded: each step joins documents to their source's row and
re-aggregates. No Python code runs on the executors.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zip_with,
)

from insightmill.llm.documents import broadcast_if_small, has_unique_ids, text_or_empty
from insightmill.llm.domains import array_literal
from insightmill.operators.execution import Sized, sized, written
from insightmill.operators.joins import join_many_to_one
from insightmill.sources import files

logger = logging.getLogger(__name__)

DOMAIN, SOURCE = "domain", "source"

_GROUP_COLUMNS = ("kind", "name")
_GROUPS_PER_TASK = 200_000
_MAX_LOGGED_MISSES = 10


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture: profiles with their `rate`, and `groups` as `(kind, name, available, target, expected, missed)`."""

    rates: DataFrame
    groups: DataFrame
    domains: tuple[str, ...]
    steps: int

    def with_copies(self, seed: int = 0) -> DataFrame:
        """Add `n_copies` by hash-based stochastic rounding of the rate, which preserves its expected value."""
        uniform_draw = (
            shiftrightunsigned(xxhash64("doc_id", "source", "text_hash", lit(seed)), 11)
            / 2**53
        )
        return self.rates.withColumn(
            "n_copies", floor(col("rate") + uniform_draw).cast("int")
        )

    def resample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Repeat each row of the profiled `docs` `n_copies` times (see `with_copies`), keeping all columns.

        A null id or source is treated as a regular value. Rows with the same id, source and text get the same copy count.
        """
        rates_key = docs_key = col("doc_id")
        if not has_unique_ids(self.rates):
            rates_key = struct("doc_id", "source", "text_hash")
            docs_key = struct(
                "doc_id",
                col("source").cast("string"),
                xxhash64(text_or_empty()).alias("text_hash"),
            )
        changed_df = self.with_copies(seed).where("n_copies <> 1")
        copy_counts = sized(
            changed_df.select(rates_key.alias("key"), "n_copies"), store=written
        )
        keyed_df = docs.select(docs_key.alias("key"), struct("*").alias("row"))
        joined_df = keyed_df.join(broadcast_if_small(copy_counts), "key", "left")
        return joined_df.select(
            inline(array_repeat("row", coalesce("n_copies", lit(1))))
        )


def token_totals(profiles: DataFrame, domains: Sequence[str]) -> DataFrame:
    """Return `(kind, name, tokens)` for each 'domain' and 'source' in profiles from `DomainClassifier.profile`."""
    return (
        _token_contributions(profiles, domains, lit(1.0))
        .groupBy(*_GROUP_COLUMNS)
        .agg(F.sum("tokens").alias("tokens"))
    )


def temperature_weights(totals: DataFrame, power: float = 0.5) -> DataFrame:
    """Return temperature-scaled `(kind, name, weight)` rows: proportional to tokens at power 1, uniform at power 0."""
    return totals.select(*_GROUP_COLUMNS, F.pow("tokens", power).alias("weight"))


def fit_mixture(
    profiles: DataFrame,
    domains: Sequence[str],
    weights: DataFrame,
    *,
    total_tokens: float | None = None,
    max_rate: float = math.inf,
    tolerance: float = 1e-3,
    max_steps: int = 100,
) -> Mixture:
    """Fit sampling rates for materialized `profiles` to `weights`, given as `(kind, name, weight)` rows.

    Within each kind, `total_tokens` (the corpus total by default) is allocated in proportion to the weights.
    Weights of groups without tokens are ignored, a group without a weight has a target of zero, and a kind
    without any weights is unconstrained. Documents with a null source form their own source, and a document
    without tokens gets the same rate as others with its source and posteriors. A negative weight or total
    raises `ValueError`.

    Rates have no upper bound unless `max_rate` is set. The fit may miss its targets if they conflict with each
    other or with that bound, or need more than `max_steps`. Any group that is off by more than `tolerance` times
    its available tokens is flagged as `missed` in `Mixture.groups`, and the largest misses are logged as a warning.
    """
    groups, initial_rate = _with_targets(
        _token_contributions(profiles, domains, lit(1.0)), weights, total_tokens
    )
    state = profiles.withColumns(
        dict.fromkeys(("rate", "last_rate"), lit(float(min(initial_rate, max_rate))))
    )
    checkpoint_state = _RollingCheckpoint()
    checkpoint_groups = _RollingCheckpoint()
    last_loss = 0.0
    momentum_steps = 0
    for step in range(max_steps + 1):
        groups = _with_errors(
            groups, _token_contributions(state, domains, col("rate")), checkpoint_groups
        )
        stalled = step and groups.metrics["largest_move"] < tolerance / 100
        if groups.metrics["largest_error"] <= tolerance or stalled or step == max_steps:
            break

        # Nesterov momentum with adaptive restart: reset whenever the loss fails to decrease.
        momentum_steps = momentum_steps + 1 if groups.metrics["loss"] < last_loss else 0
        last_loss = groups.metrics["loss"]
        state = checkpoint_state(
            _projected_gradient_step(
                state,
                groups,
                domains,
                max(momentum_steps - 1, 0) / (momentum_steps + 2),
                max_rate,
            )
        )

    missed = coalesce(F.abs("error") > tolerance, lit(False)).alias("missed")
    summary_df = groups.rows.select(
        *_GROUP_COLUMNS, "available", "target", "expected", missed
    )
    if groups.metrics["largest_error"] > tolerance:
        bound_note = (
            f" with rates of at most {max_rate:g}" if max_rate < math.inf else ""
        )
        _warn_missed_targets(
            summary_df.where("missed"),
            ("stalled" if stalled else "ran out of steps") + bound_note,
        )
    return Mixture(state.drop("last_rate"), summary_df, tuple(domains), step)


class _RollingCheckpoint:
    """Checkpoints successive DataFrames, deleting the previous checkpoint once the new one is written."""

    _path: str | None = None

    def __call__(self, rows: DataFrame) -> DataFrame:
        previous_path, self._path = self._path, files.scratch_path(
            rows.sparkSession, "mixing"
        )
        checkpointed_df = written(rows, self._path)
        if previous_path:
            files.discard(rows.sparkSession, previous_path)
        return checkpointed_df


def _token_contributions(
    profiles: DataFrame, domains: Sequence[str], rate: Column
) -> DataFrame:
    """Return the `(kind, name, tokens)` each document contributes to its source and to each domain at `rate`."""
    shares_df = profiles.selectExpr(
        "*", "posexplode(array_prepend(posteriors, 1D)) AS (place, share)"
    )
    name = when(col("place") == 0, col("source")).otherwise(
        array_literal(domains, "string")[col("place") - 1]
    )
    tokens = expr("n_rows * n_tokens * share") * rate
    return shares_df.select(
        expr(f"IF(place = 0, '{SOURCE}', '{DOMAIN}')"), name, tokens
    ).toDF(*_GROUP_COLUMNS, "tokens")


def _with_targets(
    contributions: DataFrame, weights: DataFrame, total_tokens: float | None
) -> tuple[Sized, float]:
    """Return each group's `available` and `target` tokens (null if unconstrained), and the uniform rate for the total."""
    union_df = contributions.unionByName(
        weights.select(*_GROUP_COLUMNS, "weight"), allowMissingColumns=True
    )
    totals_df = union_df.groupBy(*_GROUP_COLUMNS).agg(
        F.sum("tokens").alias("available"), expr("nvl(sum(weight), 0D) AS weight")
    )
    metric_exprs = [
        f"nullif(sum(IF(kind = '{k}' AND available >= 1, weight, 0)), 0) AS {k}"
        for k in (DOMAIN, SOURCE)
    ]
    metric_exprs += (
        f"nvl(sum(IF(kind = '{SOURCE}', available, 0)), 0) AS supply",
        "count_if(weight < 0) AS negative",
    )
    groups = sized(totals_df, *map(expr, metric_exprs), store=written)
    corpus_tokens = groups.metrics["supply"]
    token_budget = corpus_tokens if total_tokens is None else total_tokens
    if groups.metrics["negative"] or token_budget < 0:
        raise ValueError("weights and the number of tokens must not be negative")
    total_weight = when(col("kind") == DOMAIN, groups.metrics[DOMAIN]).otherwise(
        groups.metrics[SOURCE]
    )
    target = when(
        col("available") >= 1, token_budget * col("weight") / total_weight
    ).alias("target")
    rows = groups.rows.where("available IS NOT NULL").select(
        *_GROUP_COLUMNS, "available", target, expr("double(NULL) error")
    )
    return Sized(rows, groups.row_count, groups.byte_count), (
        token_budget / corpus_tokens if corpus_tokens else 1.0
    )


def _with_errors(
    groups: Sized, contributions: DataFrame, checkpoint: _RollingCheckpoint
) -> Sized:
    """Compute each group's `expected` tokens, `error`, and error change since the last step (`move`) in one shuffle."""
    union_df = contributions.unionByName(groups.rows, allowMissingColumns=True)
    agg_exprs = (
        "max(available) AS available",
        "max(target) AS target",
        "max(error) AS last_error",
        "sum(tokens) AS expected",
    )
    totals_df = (
        union_df.groupBy(*_GROUP_COLUMNS)
        .agg(*map(expr, agg_exprs))
        .coalesce(groups.row_count // _GROUPS_PER_TASK + 1)
    )
    errors_df = totals_df.withColumn(
        "error", expr("try_divide(expected - target, available)")
    )
    metric_exprs = (
        "nvl(max(abs(error)), 0) AS largest_error",
        "max(abs(move)) AS largest_move",
        "sum(error * error * available) AS loss",
        "size(collect_set(IF(target IS NULL, NULL, kind))) AS kinds",
        f"collect_list(IF(kind = '{DOMAIN}' AND target IS NOT NULL, struct(name, error, move), NULL)) AS domains",
    )
    return sized(
        errors_df.withColumn("move", expr("nvl(error - last_error, 0)")),
        *map(expr, metric_exprs),
        store=checkpoint,
    )


def _projected_gradient_step(
    state: DataFrame,
    groups: Sized,
    domains: Sequence[str],
    momentum: float,
    max_rate: float,
) -> DataFrame:
    """Take one step. A document's gradient is its source's error plus the posterior-weighted domain errors."""
    domain_errors = {
        name: error + momentum * delta
        for name, error, delta in groups.metrics["domains"]
    }
    domain_error_array = array_literal(
        [domain_errors.get(name, 0.0) for name in domains], "double"
    )
    weighted_errors = zip_with(
        "posteriors", domain_error_array, lambda posterior, error: posterior * error
    )
    sources = groups.where(col("kind") == SOURCE)
    source_errors = sources.select(
        "struct(name AS source) AS key", f"nvl(error + {momentum}D * move, 0) AS pull"
    )
    joined_df = join_many_to_one(
        state.withColumn("key", struct("source")), source_errors, ["key"]
    )
    # With errors normalized by available tokens, domains and sources each contribute a curvature of at most 1.
    gradient = (
        aggregate(weighted_errors, "pull", lambda acc, x: acc + x)
        / groups.metrics["kinds"]
    )
    lookahead = col("rate") + momentum * (col("rate") - col("last_rate"))
    projected = least(greatest(lookahead - gradient, lit(0.0)), lit(float(max_rate)))
    return joined_df.withColumns({"rate": projected, "last_rate": col("rate")}).drop(
        "key", "pull"
    )


def _warn_missed_targets(missed_df: DataFrame, stop_reason: str) -> None:
    worst = (
        missed_df.orderBy(expr("-abs(expected - target) / available"), *_GROUP_COLUMNS)
        .limit(_MAX_LOGGED_MISSES)
        .collect()
    )
    details = "; ".join(
        f"{row.kind} {row.name!r} gets {row.expected:.6g} of {row.target:.6g} tokens"
        for row in worst
    )
    logger.warning(
        "the mixture misses %d targets, as the fit %s: %s",
        missed_df.count(),
        stop_reason,
        details,
    )
