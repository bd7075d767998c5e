"""Build a SparkSession with the recommended settings for these jobs. Any other session also works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Always use bucketed scans, so that bucket pruning limits a single-key lookup to one bucket.
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh runs many short statements that share most of their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `settings` override the recommended settings."""
    builder = SparkSession.builder.appName("insightmill")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
