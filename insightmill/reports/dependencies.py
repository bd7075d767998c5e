"""Reports on the dependency graph of a definitions folder, built from its file listing.

Unless noted otherwise, every folder with a readable config counts as an insight, even if it is parked.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    lit,
    lower,
    md5,
    transform,
)

from insightmill.functions.sql_text import table_names
from insightmill.operators import graph
from insightmill.operators.execution import sized
from insightmill.operators.joins import join_many_to_one
from insightmill.plans import definitions
from insightmill.sources.bundles import folder_name


def _dependency_edges(insights: DataFrame) -> DataFrame:
    """Return `(src, dst)` edges from each insight to its declared dependencies."""
    return definitions.extract_dependencies(insights).toDF("src", "dst")


def find_regeneration_targets(listing: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return `(insight_name, hops)` for every insight that regenerating the seeds would rebuild.

    `seeds` is a single-column DataFrame of names. The request propagates transitively to the
    dependencies of each reached insight whose `regenerate` is 'all'.
    """
    cascading_insights = definitions.extract_settings(
        listing, "depends_on", "regenerate_all"
    ).where("regenerate_all")
    return graph.find_nearest_seeds(
        seeds.toDF("node"), _dependency_edges(cascading_insights)
    ).selectExpr("node AS insight_name", "hops")


def find_downstream_insights(listing: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return `(insight_name, hops, nearest_seed)` for the insights that go stale when the seeds are rebuilt."""
    reversed_edges = _dependency_edges(
        definitions.extract_settings(listing, "depends_on")
    ).toDF("dst", "src")
    reachable = graph.find_nearest_seeds(seeds.toDF("node"), reversed_edges)
    return reachable.where("hops > 0").toDF("insight_name", "hops", "nearest_seed")


def assign_build_waves(listing: DataFrame) -> DataFrame:
    """Assign each insight its topological level, returning `(insight_name, dependency_count, wave)`.

    A wave can be built once all earlier waves are complete. `wave` is null for an insight that is
    blocked by a cycle or an unknown dependency.
    """
    insights = definitions.extract_settings(listing, "depends_on")
    nodes = insights.selectExpr("insight_name AS node", "depends_on AS needs")
    return graph.topological_levels(nodes).toDF(
        "insight_name", "dependency_count", "wave"
    )


def find_dependency_cycles(listing: DataFrame) -> DataFrame:
    """Return `(insight_name, cycle_id, cycle_size)` for the insights that are part of a dependency cycle."""
    edges = _dependency_edges(definitions.extract_settings(listing, "depends_on"))
    return graph.find_cycles(edges).toDF("insight_name", "cycle_id", "cycle_size")


def find_independent_groups(listing: DataFrame) -> DataFrame:
    """Return the connected components of the graph as `(insight_name, group_id, group_size)`.

    Groups are disjoint, so each can be refreshed independently.
    """
    insights = sized(definitions.extract_settings(listing, "depends_on"))
    edges = join_many_to_one(
        _dependency_edges(insights.rows),
        insights.select("insight_name AS dst"),
        ["dst"],
        "left_semi",
    )
    components = graph.connected_components(
        insights.rows.selectExpr("insight_name AS node"), edges
    )
    return components.toDF("insight_name", "group_id", "group_size")


def compute_lineage_checksums(listing: DataFrame) -> DataFrame:
    """Return `(insight_name, csum, lineage_csum)` for the active definitions.

    The lineage checksum hashes a definition's checksum with the lineage checksums of its active
    dependencies, so any upstream edit changes it. It is null for insights in or downstream of a cycle.
    """
    active_definitions = definitions.with_settings(
        definitions.get_active_definitions(listing), "depends_on"
    )
    active = sized(active_definitions.select("insight_name", "csum", "depends_on"))
    declared_deps = active.rows.selectExpr(
        "insight_name AS node", "csum AS own", "explode_outer(depends_on) AS name"
    )
    resolved_deps = join_many_to_one(
        declared_deps,
        active.select("insight_name AS name", "insight_name AS need"),
        ["name"],
        "left",
    )
    nodes = resolved_deps.groupBy("node", "own").agg(collect_set("need").alias("needs"))
    checksums = graph.evaluate_topologically(
        nodes, lambda csum, upstream_csums: md5(concat_ws("", csum, upstream_csums))
    )
    return checksums.drop("need_count").toDF("insight_name", "csum", "lineage_csum")


def audit(listing: DataFrame) -> DataFrame:
    """Compare the tables each query references with its declared dependencies, ignoring case.

    Returns `(insight_name, other_name, finding)`. `finding` is 'undeclared' for an insight that the
    query reads but the config does not list, and 'unused' for a declared dependency that it does not read.
    """
    table_references = definitions.decode_files(listing, definitions.QUERY_FILE).select(
        "insight_name", table_names(col("text")).alias("mentioned")
    )
    candidate_deps = (
        table_references.join(
            definitions.extract_settings(listing, "depends_on"), "insight_name"
        )
        .withColumn("declared", transform("depends_on", lambda name: lower(name)))
        .selectExpr("*", "explode(array_union(mentioned, declared)) AS other_name")
        .selectExpr(
            "insight_name",
            "other_name",
            "array_contains(mentioned, other_name) AS mentioned",
            "array_contains(declared, other_name) AS declared",
        )
    )
    folders = listing.select(
        lower(folder_name()).alias("other_name"), lit(True).alias("is_folder")
    ).distinct()
    return (
        join_many_to_one(candidate_deps, sized(folders), ["other_name"], "left")
        .where("declared <> (mentioned AND is_folder IS NOT NULL)")
        .selectExpr(
            "insight_name",
            "other_name",
            "IF(declared, 'unused', 'undeclared') AS finding",
        )
    )
