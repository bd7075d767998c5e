"""Near-duplicate detection: LSH on min-max signatures finds candidate pairs, and full shingle sets verify them.

Documents with identical shingle sets are first collapsed into one node. Buckets are never expanded into all
pairs: each node is compared with up to two hubs of its buckets, which connects a group of duplicates in linear
time. Nodes in buckets that still span multiple components go through the exact `find_candidate_pairs` search,
so no match within a bucket is lost and bucket sizes are not capped.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    monotonically_increasing_id,
    xxhash64,
)

from insightmill.llm.arrow_batches import iter_bounded_slices, set_default_batch_size
from insightmill.llm.blocks import materialize_with_size, stored, work_folder
from insightmill.llm.documents import (
    broadcast_if_small,
    select_id_and_text,
    has_unique_ids,
    filter_by_decisions,
)
from insightmill.llm.min_max_hash import MinMaxHasher
from insightmill.llm.prefix_filter import find_candidate_pairs
from insightmill.operators.execution import Sized, written
from insightmill.operators.graph import connected_components
from insightmill.operators.joins import join_many_to_one

DEFAULT_HASHER = MinMaxHasher()

_ROW_KEY = "struct(doc_id, text_hash)"


def find_near_duplicate_groups(
    docs: DataFrame, percent: int = 75, hasher: MinMaxHasher = DEFAULT_HASHER
) -> DataFrame:
    """Return `(doc_id, text_hash, n_shingles, component_id, kept)` for each input row.

    Two documents are connected if their shingle sets have a Jaccard similarity of at least `percent`.
    `component_id` is the smallest id in the connected component, and `kept` is true if it equals the row's
    id. A text without words matches nothing. Rows that share an id are evaluated separately and distinguished
    by `text_hash`. A row with a null id is kept only if its group has no non-null id.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be between 1 and 100")
    set_default_batch_size(docs.sparkSession)
    texts = select_id_and_text(docs).withColumn("text_hash", xxhash64("text"))
    with work_folder(docs.sparkSession) as work_dir:
        signatures = materialize_with_size(hasher.sign(texts), work_dir).rows
        by_digest = signatures.where("n_shingles > 0").groupBy("digest")
        example_key = expr(f"min({_ROW_KEY}) AS example")
        distinct_sets = by_digest.agg(
            F.min("doc_id").alias("first_id"),
            example_key,
            first("buckets").alias("buckets"),
        )
        nodes = materialize_with_size(
            distinct_sets.withColumn("node", monotonically_increasing_id()), work_dir
        ).rows
        nodes = nodes.withColumn("component", col("node"))

        members = nodes.select("digest", "first_id", "component")
        join_condition = (
            "doc_id = example.doc_id"
            if has_unique_ids(signatures)
            else f"{_ROW_KEY} = example"
        )
        for merges in _find_merges(
            texts, join_condition, nodes, percent, hasher, work_dir
        ):
            members = _apply_merges(members, merges)
        min_ids = materialize_with_size(
            members.groupBy("component").agg(F.min("first_id").alias("group_id")),
            work_dir,
        )
        group_ids = materialize_with_size(
            join_many_to_one(members, min_ids, ["component"]).select(
                "digest", "group_id"
            ),
            work_dir,
        )
        decisions = join_many_to_one(
            signatures.drop("buckets"), group_ids, ["digest"], "left"
        ).selectExpr(
            "doc_id",
            "text_hash",
            "n_shingles",
            "IF(n_shingles > 0, group_id, doc_id) AS component_id",
            "doc_id <=> component_id AS kept",
        )
        return written(decisions)


def drop_near_duplicates(
    docs: DataFrame, percent: int = 75, hasher: MinMaxHasher = DEFAULT_HASHER
) -> DataFrame:
    """Deduplicate `docs`, keeping the full row with the smallest id in each group from `find_near_duplicate_groups`."""
    return filter_by_decisions(docs, find_near_duplicate_groups(docs, percent, hasher))


def _find_merges(
    texts: DataFrame,
    join_condition: str,
    nodes: DataFrame,
    percent: int,
    hasher: MinMaxHasher,
    work_dir: str,
) -> Iterator[Sized]:
    """Yield the component merges from hub comparisons, then any further merges from the exact search."""
    members = _filter_multi_component_buckets(
        nodes.selectExpr("explode(buckets) AS bucket", "node", "component"), work_dir
    )
    if not members.row_count:
        return
    candidate_nodes = materialize_with_size(
        nodes.join(members.rows, "node", "left_semi").select("node", "example"),
        work_dir,
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidate_nodes), expr(join_condition)
    ).select("node", "text")
    sets = stored(
        hasher.shingle(candidate_texts).dropDuplicates(["node"]),
        f"{work_dir}/sets",
        "node",
    )

    merges = _compute_merges(
        _verify_pairs(_hub_candidate_pairs(members.rows, work_dir), sets, percent),
        work_dir,
    )
    yield merges

    unresolved = _filter_multi_component_buckets(
        _apply_merges(members.rows.drop("size"), merges), work_dir
    )
    if unresolved.row_count:
        unresolved_sets = sets.join(
            unresolved.rows.select("node", "component").distinct(), "node"
        )
        edges = _verify_pairs(
            materialize_with_size(
                find_candidate_pairs(unresolved_sets, percent, work_dir), work_dir
            ).rows,
            sets,
            percent,
        )
        yield _compute_merges(
            _apply_merges(_apply_merges(edges, merges, "src"), merges, "dst"), work_dir
        )


def _filter_multi_component_buckets(members: DataFrame, work_dir: str) -> Sized:
    """Keep the `(bucket, node, component)` rows whose bucket spans multiple components, and add the bucket `size`."""
    is_mixed = expr("min(component) < max(component) AS mixed")
    buckets = (
        members.groupBy("bucket")
        .agg(count("*").alias("size"), is_mixed)
        .where("mixed")
        .drop("mixed")
    )
    return materialize_with_size(
        join_many_to_one(members, materialize_with_size(buckets, work_dir), ["bucket"]),
        work_dir,
    )


def _hub_candidate_pairs(members: DataFrame, work_dir: str) -> DataFrame:
    """Return `(node, partner)` pairs matching each node with the most frequent and the most central hub of its buckets.

    A node's centrality is the total size of its buckets, and a bucket's hub is its most central member.
    """
    weighted = members.withColumn(
        "weight", F.sum("size").over(Window.partitionBy("node"))
    )
    hubs = (
        weighted.groupBy("bucket")
        .agg(expr("max(struct(weight, node AS hub)) AS best"))
        .select("bucket", "best.*")
    )
    node_hubs = join_many_to_one(
        members, materialize_with_size(hubs, work_dir), ["bucket"]
    ).where("node <> hub")
    partners_expr = "array_distinct(array(max(struct(count, weight, hub)).hub, max(struct(weight, hub)).hub)) AS partners"
    node_partners = (
        node_hubs.groupBy("node", "hub", "weight")
        .count()
        .groupBy("node")
        .agg(expr(partners_expr))
    )
    return materialize_with_size(
        node_partners.selectExpr("node", "explode(partners) AS partner"), work_dir
    ).rows


def _verify_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the `(node, partner)` pairs whose exact Jaccard similarity is at least `percent`, as `(src, dst)` edges."""

    def is_similar(left: bytes, right: bytes) -> bool:
        combined = np.sort(np.frombuffer(left + right, np.uint64), kind="stable")
        intersection_size = np.count_nonzero(combined[1:] == combined[:-1])
        return 100 * intersection_size >= percent * (len(combined) - intersection_size)

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_slices(batches, "shingles"):
            mask = list(
                map(
                    is_similar,
                    batch["shingles"].to_pylist(),
                    batch["partner_shingles"].to_pylist(),
                )
            )
            yield pa.record_batch(
                {"src": batch["node"], "dst": batch["partner"]}
            ).filter(pa.array(mask, pa.bool_()))

    with_partner = join_many_to_one(
        pairs, sets.toDF("partner", "partner_shingles"), ["partner"]
    )
    return with_partner.join(sets, "node").mapInArrow(
        verify_batches, "src bigint, dst bigint"
    )


def _compute_merges(verified_pairs: DataFrame, work_dir: str) -> Sized:
    """Run connected components on the pairs and return `(component, merged_into)` for each endpoint."""
    edges = materialize_with_size(
        verified_pairs.select("src", "dst").distinct(), work_dir
    )
    if not edges.row_count:
        return edges.select("src AS component", "dst AS merged_into")
    components = connected_components(
        edges.rows.selectExpr("explode(array(src, dst)) AS node").distinct(), edges.rows
    )
    return materialize_with_size(
        components.selectExpr("node AS component", "group_id AS merged_into"), work_dir
    )


def _apply_merges(
    rows: DataFrame, merges: Sized, column: str = "component"
) -> DataFrame:
    joined = join_many_to_one(
        rows, merges.select(f"component AS {column}", "merged_into"), [column], "left"
    )
    return joined.withColumn(column, coalesce("merged_into", column)).drop(
        "merged_into"
    )
