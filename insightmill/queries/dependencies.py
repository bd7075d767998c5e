"""Queries on the insight dependency graph and build health."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from insightmill.queries.control import pending_insights
from insightmill.reports import dependencies, runs
from insightmill.sources.datasets import read_table


def regenerate_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the insights that would be rebuilt if pending insights' regenerate requests applied transitively."""
    return dependencies.find_regeneration_targets(
        _read_definition_files(spark, data_dir), pending_insights(spark, data_dir)
    )


def downstream_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the insights made stale by rebuilding the pending ones, each with its nearest pending ancestor."""
    return dependencies.find_downstream_insights(
        _read_definition_files(spark, data_dir), pending_insights(spark, data_dir)
    )


def build_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the build wave (topological level) of each insight."""
    return dependencies.assign_build_waves(_read_definition_files(spark, data_dir))


def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of insights with circular dependencies."""
    return dependencies.find_dependency_cycles(_read_definition_files(spark, data_dir))


def dependency_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group insights into connected components that can be refreshed independently."""
    return dependencies.find_independent_groups(_read_definition_files(spark, data_dir))


def lineage_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a checksum over each definition and its transitive dependencies."""
    return dependencies.compute_lineage_checksums(
        _read_definition_files(spark, data_dir)
    )


def audit_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the tables a query reads and the dependencies its config declares."""
    return dependencies.audit(_read_definition_files(spark, data_dir))


def overdue_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each scheduled insight's freshness against its configured frequency."""
    return runs.check_freshness(
        _read_definition_files(spark, data_dir),
        read_table(spark, data_dir, "run_notices"),
    )


def stale_dependents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find insights whose latest build is older than that of one of their dependencies."""
    return runs.find_stale_builds(
        _read_definition_files(spark, data_dir),
        read_table(spark, data_dir, "run_notices"),
    )


def predict_run_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the failure risk of each statement from 28 March 2025 onward, training on earlier statements."""
    return runs.predict_failure_risks(
        read_table(spark, data_dir, "run_notices"), datetime(2025, 3, 28)
    )


def _read_definition_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "definition_files")
