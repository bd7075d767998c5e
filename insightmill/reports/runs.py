"""Build health reports, based on the notices published when a statement finishes.

A notice has a `notice_id`, a `subject`, a `published_at` and a JSON `message_body` that contains the
insight name. Notices may be delivered more than once.
"""

from collections import Counter
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_distinct,
    create_map,
    expr,
    isnull,
    lit,
    try_element_at,
    when,
)

from insightmill.functions import json_values as J
from insightmill.operators.execution import (
    checkpointed,
    sized,
    with_column_evaluated_once,
)
from insightmill.operators.joins import aggregate_as_of, join_many_to_one
from insightmill.plans import definitions
from insightmill.plans.build_log import BUILT, FAILED, BuildLog

# Notice subjects, and the maximum hours between builds for each frequency.
SUCCEEDED, FAILURE = "SUCCEEDED", "FAILURE"
PERIOD_HOURS = {"hourly": 1, "daily": 24, "weekly": 168}

# Smoothing pseudo-count: with more observations than this, a segment's failure rate outweighs its parent's.
_PRIOR_WEIGHT = 25


def notices_from_log(log: BuildLog) -> DataFrame:
    """Convert a workspace's finished builds to notices for use in these reports. Timestamps are UTC."""
    finished_builds = log.entries().where(col("event").isin(BUILT, FAILED))
    return finished_builds.selectExpr(
        "logged_at AS notice_id",
        f"IF(event = '{BUILT}', '{SUCCEEDED}', '{FAILURE}') AS subject",
        "to_json(struct(insight_name, run_id AS execution_id, error)) AS message_body",
        "TIMESTAMP_NTZ '1970-01-01' + (logged_at DIV 1000) * INTERVAL 1 MICROSECOND AS published_at",
    )


def extract_outcomes(notices: DataFrame) -> DataFrame:
    """Return `(notice_id, insight_name, published_at, failed)` for the success and failure notices."""
    insight_name = J.string_value(
        J.member(J.parse_object(col("message_body")), "insight_name")
    )
    outcomes = with_column_evaluated_once(
        notices.where(col("subject").isin(SUCCEEDED, FAILURE)),
        "insight_name",
        insight_name,
    )
    return outcomes.where("insight_name IS NOT NULL").selectExpr(
        "notice_id", "insight_name", "published_at", f"subject = '{FAILURE}' AS failed"
    )


def _last_successes(notices: DataFrame) -> DataFrame:
    successes = extract_outcomes(notices).where("NOT failed")
    return successes.groupBy("insight_name").agg(
        F.max("published_at").alias("last_success")
    )


def check_freshness(
    listing: DataFrame, notices: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Classify each scheduled insight that is not parked as 'fresh', 'overdue' or 'never' built.

    Returns `(insight_name, frequency, last_success, failures_since, freshness)`. `now` defaults to
    the timestamp of the latest notice of any kind.
    """
    is_parked = J.string_value(J.member(col("config"), "run_code")).eqNullSafe(
        definitions.PARKED
    )
    scheduled = definitions.with_settings(
        definitions.get_valid_configs(listing).where(~is_parked), "frequency"
    )
    scheduled = scheduled.where(col("frequency").isin(*PERIOD_HOURS)).drop("config")

    last_successes = sized(_last_successes(notices))
    failure_counts = (
        join_many_to_one(
            extract_outcomes(notices).where("failed"),
            last_successes,
            ["insight_name"],
            "left",
        )
        .where("last_success IS NULL OR published_at > last_success")
        .groupBy("insight_name")
        .agg(count_distinct("notice_id").alias("failures"))
    )
    as_of = (
        expr(f"TIMESTAMP_NTZ '{now}'")
        if now
        else notices.select(F.max("published_at")).scalar()
    )
    intervals_sql = ", ".join(
        f"'{frequency}', INTERVAL {hours} HOURS"
        for frequency, hours in PERIOD_HOURS.items()
    )
    due_by = expr(f"last_success + map({intervals_sql})[frequency]")
    freshness = (
        when(isnull("last_success"), "never")
        .when(as_of > due_by, "overdue")
        .otherwise("fresh")
    )
    return (
        scheduled.join(last_successes.rows, "insight_name", "left")
        .join(failure_counts, "insight_name", "left")
        .select(
            "insight_name",
            "frequency",
            "last_success",
            expr("coalesce(failures, 0) AS failures_since"),
            freshness.alias("freshness"),
        )
    )


def find_stale_builds(listing: DataFrame, notices: DataFrame) -> DataFrame:
    """Return `(insight_name, dependency, built_at, dependency_built_at)` where the dependency was built later."""
    last_successes = sized(_last_successes(notices))
    edges = definitions.extract_dependencies(
        definitions.extract_settings(listing, "depends_on")
    )
    for join_key, time_col in (
        ("insight_name", "built_at"),
        ("dependency", "dependency_built_at"),
    ):
        edges = join_many_to_one(
            edges,
            last_successes.select(
                f"insight_name AS {join_key}", f"last_success AS {time_col}"
            ),
            [join_key],
        )
    return edges.where("dependency_built_at > built_at").select(
        "insight_name", "dependency", "built_at", "dependency_built_at"
    )


def predict_failure_risks(notices: DataFrame, train_before: datetime) -> DataFrame:
    """Return `(notice_id, insight_name, failure_risk)` for statements that finished at or after `train_before`.

    Failures tend to be consecutive, and some insights fail more often than others. Statements are therefore
    segmented by two features: the insight's previous outcome and its bucketed count of past failures, both
    computed from strictly earlier notices. The risk is the segment's smoothed failure rate in the training data.
    """
    outcomes = checkpointed(extract_outcomes(notices).distinct())
    history = outcomes.selectExpr(
        "*",
        "struct(published_at, failed) AS previous",
        "CAST(failed AS bigint) AS failures",
    )
    aggregations = {"previous": F.max, "failures": F.sum}
    features = checkpointed(
        aggregate_as_of(
            outcomes,
            history,
            ["insight_name"],
            "published_at",
            aggregations,
            strict=True,
        ).selectExpr(
            "notice_id",
            "insight_name",
            "failed",
            f"published_at < TIMESTAMP_NTZ '{train_before}' AS training",
            "CASE previous.failed WHEN true THEN 'failed' WHEN false THEN 'succeeded' ELSE 'first' END AS previous",
            "CASE WHEN failures > 2 THEN 'often' WHEN failures > 0 THEN 'seldom' ELSE 'never' END AS record",
        )
    )
    # Safe to collect: at most nine segments, each with two outcomes.
    counts = (
        features.where("training")
        .groupBy("previous", "record", "failed")
        .count()
        .collect()
    )
    rates = _smoothed_rates(counts)
    rate_map = create_map(
        *(lit(x) for segment, rate in rates.items() for x in ("/".join(segment), rate))
    )
    backoff_keys = concat_ws("/", "previous", "record"), col("previous"), lit("")
    risk = coalesce(*(try_element_at(rate_map, key) for key in backoff_keys))
    return features.where("NOT training").select(
        "notice_id", "insight_name", risk.alias("failure_risk")
    )


def _smoothed_rates(
    counts: list[tuple[str, str, bool, int]],
) -> dict[tuple[str, ...], float]:
    """Return the failure rate of each segment at every level of the hierarchy, shrunk towards its parent's rate."""
    totals, failures = Counter(), Counter()
    for previous_outcome, failure_bucket, failed, count in counts:
        for segment in ((), (previous_outcome,), (previous_outcome, failure_bucket)):
            totals[segment] += count
            failures[segment] += count * failed
    rates = {(): (failures[()] + 1) / (totals[()] + 2)}
    for segment in sorted(totals.keys() - {()}, key=len):
        prior_failures = _PRIOR_WEIGHT * rates[segment[:-1]]
        rates[segment] = (failures[segment] + prior_failures) / (
            totals[segment] + _PRIOR_WEIGHT
        )
    return rates
