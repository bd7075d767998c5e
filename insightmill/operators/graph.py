"""Pregel-style graph algorithms implemented as iterative joins and aggregations.

Edges are non-null `(src, dst)` rows, and nodes are in a `node` column. Each superstep keeps one row
per node and sends at most one message per edge, so paths and the transitive closure are never materialized.
Messages are combined before the shuffle and edges are salted, so high-degree nodes do not cause skew. Every
loop runs to convergence, with no iteration limit.
"""

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    inline,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from insightmill.operators.execution import (
    Sized,
    checkpointed,
    rebind_to_session,
    sized,
    written,
)
from insightmill.operators.joins import join_many_to_one

STEPS_PER_CHECKPOINT = 6
_ORDERINGS_PER_ATTEMPT = 4
_MIN_BYTES_PER_TASK = 2**18
_MAX_BYTES_PER_TASK = 2**25


@dataclass(frozen=True)
class _Superstep:
    """One round of message passing between nodes, which are `(node, state, fresh)` rows.

    Active (`fresh`) nodes send `message`, and `combine` aggregates the `message` column into `inbox`.
    `state` and `fresh` are then computed from the previous `state` and `inbox`, either of which may be null.
    """

    message: Column
    combine: Column
    state: Column
    fresh: Column


def _materialize_edges(edges: DataFrame) -> Sized:
    """Deduplicate and materialize the edges, keyed by `(node, fresh)` so that they only join to active nodes."""
    return sized(
        edges.selectExpr("src AS node", "true AS fresh", "* EXCEPT (src)").distinct(),
        store=written,
    )


def _run(
    initial_nodes: DataFrame | Sized, keyed_edges: Sized, step: _Superstep
) -> Iterator[Sized]:
    """Run supersteps until no node is active, yielding a checkpoint every `STEPS_PER_CHECKPOINT` steps.

    The steps between checkpoints form one query plan. `initial_nodes` only needs to be `Sized` if the
    nodes can outnumber the edge endpoints.
    """
    nodes, node_bytes = (
        (initial_nodes.rows, initial_nodes.byte_count)
        if isinstance(initial_nodes, Sized)
        else (initial_nodes, 0)
    )
    spark = nodes.sparkSession
    iteration_session = _create_iteration_session(
        spark, keyed_edges.byte_count + node_bytes
    )
    state_row = struct("node", "state", lit(None).alias("message"))
    message_row = struct(
        col("dst").alias("node"),
        lit(None).alias("state"),
        step.message.alias("message"),
    )
    emitted_rows = inline(
        F.slice(array(state_row, message_row), 1, expr("IF(dst IS NULL, 1, 2)"))
    )
    agg_exprs = [any_value("state", True).alias("state"), step.combine.alias("inbox")]
    update_exprs = [
        step.state.alias("state"),
        coalesce(step.fresh, lit(False)).alias("fresh"),
    ]
    while True:
        for _ in range(STEPS_PER_CHECKPOINT):
            joined_df = join_many_to_one(keyed_edges, nodes, ["node", "fresh"], "right")
            nodes = (
                joined_df.select(emitted_rows)
                .groupBy("node")
                .agg(*agg_exprs)
                .select("node", *update_exprs)
            )
        checkpoint = sized(
            rebind_to_session(iteration_session, nodes),
            expr("count_if(fresh) AS fresh"),
        )
        yield replace(checkpoint, rows=rebind_to_session(spark, checkpoint.rows))
        if not checkpoint.metrics["fresh"]:
            return
        nodes = checkpoint.rows


def _run_to_convergence(
    initial_nodes: DataFrame | Sized, keyed_edges: Sized, step: _Superstep
) -> Sized:
    if isinstance(initial_nodes, Sized) and not keyed_edges.row_count:
        return initial_nodes
    return deque(_run(initial_nodes, keyed_edges, step), maxlen=1).pop()


def _create_iteration_session(spark: SparkSession, graph_bytes: int) -> SparkSession:
    """Create a session with shuffle partitions fixed from the graph size, avoiding AQE replanning at every step."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, graph_bytes // _MIN_BYTES_PER_TASK
    )
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.shuffle.partitions",
        max(2, parallelism, graph_bytes // _MAX_BYTES_PER_TASK),
    )
    return session


def _min_propagation_step(message: str = "state") -> _Superstep:
    return _Superstep(
        message=expr(message),
        combine=F.min("message"),
        state=least("state", "inbox"),
        fresh=expr("state IS NULL OR inbox < state"),
    )


def find_nearest_seeds(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `(node, hops, seed)` for each node reachable from a seed, breaking ties by the smallest seed."""
    initial_nodes = seeds.selectExpr(
        "node", "named_struct('hops', 0, 'seed', node) AS state", "true AS fresh"
    )
    step = _min_propagation_step(
        "named_struct('hops', state.hops + 1, 'seed', state.seed)"
    )
    return _run_to_convergence(
        sized(initial_nodes), _materialize_edges(edges), step
    ).rows.select("node", "state.*")


def evaluate_topologically(
    nodes: DataFrame, evaluate: Callable[[Column, Column], Column]
) -> DataFrame:
    """Compute each node's value from the values of its dependencies, in topological order.

    `nodes` has `node`, `own` and the dependency array `needs`. `evaluate(own, inputs)` receives the values of
    the distinct dependencies, sorted by node name, and returns a value of the same type as `own`. The
    result is `(node, own, need_count, value)`. The value is null for a node that cannot be resolved
    because its transitive dependencies include a cycle or an unknown node.
    """
    value_type, node_type = (
        nodes.schema[name].dataType.simpleString() for name in ("own", "node")
    )
    empty_inputs = array().cast(
        f"array<struct<node: {node_type}, value: {value_type}>>"
    )

    def build_state(
        own_value: Column, dependency_count: Column, inputs: Column
    ) -> Column:
        """Build the state struct. Inputs are buffered only until all of them have arrived."""
        is_complete = size(inputs) == dependency_count
        return struct(
            own_value.alias("own"),
            dependency_count.alias("need_count"),
            when(is_complete, empty_inputs).otherwise(inputs).alias("inputs"),
            when(is_complete, evaluate(own_value, sort_array(inputs)["value"])).alias(
                "value"
            ),
        )

    updated_state = build_state(
        col("state.own"), col("state.need_count"), concat("state.inputs", "inbox")
    )
    step = _Superstep(
        message=struct("node", "state.value"),
        # The list is bounded: a node receives at most one message per entry in its `needs`.
        combine=collect_list("message"),
        state=when(size("inbox") > 0, updated_state).otherwise(col("state")),
        fresh=expr(
            "size(inbox) > 0 AND size(inbox) + size(state.inputs) = state.need_count"
        ),
    )
    sized_nodes = sized(
        nodes.select("node", "own", array_distinct("needs").alias("needs"))
    )
    initial_state = build_state(col("own"), size("needs"), empty_inputs).alias("state")
    initial_nodes = replace(
        sized_nodes,
        rows=sized_nodes.rows.select(
            "node", initial_state, expr("size(needs) = 0 AS fresh")
        ),
    )
    keyed_edges = _materialize_edges(
        sized_nodes.rows.selectExpr("explode(needs) AS src", "node AS dst")
    )
    return _run_to_convergence(initial_nodes, keyed_edges, step).rows.select(
        "node", "state.own", "state.need_count", "state.value"
    )


def topological_levels(nodes: DataFrame) -> DataFrame:
    """Return `(node, need_count, wave)` for `(node, needs)` rows, where `wave` is the topological level.

    The level is 0 for a node without dependencies, and otherwise one more than its dependencies' highest level.
    It is null for a node that transitively depends on a cycle or an unknown node.
    """
    initial_df = nodes.selectExpr("node", "0 AS own", "needs")
    levels_df = evaluate_topologically(
        initial_df,
        lambda base_level, inputs: coalesce(array_max(inputs) + 1, base_level),
    )
    return levels_df.selectExpr("node", "need_count", "value AS wave")


def _init_hashed_labels(nodes: DataFrame, name: str, seed: int | str) -> DataFrame:
    """Initialize each node's label to `(hash, name)`, so that no ordering of names triggers the worst case."""
    label_expr = (
        f"named_struct('rank', xxhash64({name}, {seed}), 'name', {name}) AS state"
    )
    return (
        nodes.select("node").distinct().selectExpr("node", label_expr, "true AS fresh")
    )


def _join_endpoint_labels(edges: DataFrame, labels: Sized) -> DataFrame:
    """Add `src_label` and `dst_label` to the edges by joining to `(node, label)` rows."""
    for endpoint in ("src", "dst"):
        edges = join_many_to_one(
            edges,
            labels.select(f"node AS {endpoint}", f"label AS {endpoint}_label"),
            [endpoint],
        )
    return edges


def _assign_group_ids(members_df: DataFrame) -> DataFrame:
    """Convert `(node, label)` to `(node, group_id, group_size)`, using the smallest member as the group id."""
    groups_df = members_df.groupBy("label").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_many_to_one(members_df, sized(groups_df), ["label"]).drop("label")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node's connected component as `(node, group_id, group_size)`, treating edges as undirected."""
    members_df = nodes.select("node").join(_component_labels(edges, 0), "node", "left")
    return _assign_group_ids(
        checkpointed(members_df.selectExpr("node", "coalesce(label, node) AS label"))
    )


def _component_labels(edges: DataFrame, level: int) -> DataFrame:
    """Label components by contracting each neighbourhood into one node and recursing on the contracted graph.

    Each level shrinks a chain several-fold, so the recursion depth is logarithmic in its length.
    """
    bidirectional_expr = (
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    )
    keyed_edges = _materialize_edges(
        edges.where("src <> dst").selectExpr(bidirectional_expr)
    )
    if not keyed_edges.row_count:
        return keyed_edges.rows.selectExpr("node", "node AS label")
    checkpoint = next(
        _run(
            _init_hashed_labels(keyed_edges.rows, "node", level),
            keyed_edges,
            _min_propagation_step(),
        )
    )
    labels = checkpoint.select("node", "state.name AS label")
    if not checkpoint.metrics["fresh"]:
        return labels.rows
    labelled_edges = _join_endpoint_labels(
        keyed_edges.rows.where("node < dst").selectExpr("node AS src", "dst"), labels
    )
    parents_df = _component_labels(
        labelled_edges.selectExpr("src_label AS src", "dst_label AS dst"), level + 1
    )
    joined_df = join_many_to_one(
        labels, sized(parents_df.toDF("label", "parent")), ["label"], "left"
    )
    return joined_df.selectExpr("node", "coalesce(parent, label) AS label")


def _trim_sources_and_sinks(edges: DataFrame) -> DataFrame:
    """Iteratively remove nodes with zero in-degree or out-degree, and return the remaining edges."""
    bidirectional_expr = (
        "stack(2, src, dst, true, dst, src, false) AS (src, dst, outward)"
    )
    keyed_edges = _materialize_edges(edges.selectExpr(bidirectional_expr))
    degrees = expr(
        "struct(count_if(NOT outward) AS ins, count_if(outward) AS outs) AS state"
    )
    has_in_and_out_edges = "least(state.ins, state.outs) > 0"
    step = _Superstep(
        message=col("outward"),
        combine=expr("struct(count_if(message) AS ins, count_if(NOT message) AS outs)"),
        state=expr(
            "struct(state.ins - inbox.ins AS ins, state.outs - inbox.outs AS outs)"
        ),
        fresh=expr(
            f"{has_in_and_out_edges} AND (state.ins = inbox.ins OR state.outs = inbox.outs)"
        ),
    )
    initial_nodes = (
        keyed_edges.rows.groupBy("node")
        .agg(degrees)
        .selectExpr("*", f"NOT {has_in_and_out_edges} AS fresh")
    )
    remaining_nodes = (
        _run_to_convergence(initial_nodes, keyed_edges, step)
        .where(has_in_and_out_edges)
        .select("node", "true AS label")
    )
    return _join_endpoint_labels(
        keyed_edges.rows.where("outward").selectExpr("node AS src", "dst"),
        remaining_nodes,
    ).select("src", "dst")


def find_cycles(edges: DataFrame) -> DataFrame:
    """Return `(node, group_id, group_size)` for nodes on a cycle, grouped by strongly connected component (SCC).

    Trimming leaves only the cycles and the paths between them. Each remaining node then gets its minimum
    upstream and downstream labels. All nodes on a cycle share both, so an edge whose endpoints differ
    is not on a cycle. Where the two labels are equal, they identify a complete SCC; the
    remaining edges are retried with new labels.
    """
    # Self-loops need no search, and would prevent their whole chain from being trimmed.
    member_dfs = [edges.where("src = dst").selectExpr("src AS node", "NULL AS label")]
    edges = written(_trim_sources_and_sinks(edges.where("src <> dst")))
    for attempt in count():
        labelled_edges = _join_endpoint_labels(
            edges, sized(_min_reachable_labels(edges, attempt))
        ).where("src_label = dst_label")
        scc_label_expr = (
            "get(filter(src_label, lowest -> lowest.up = lowest.down), 0).up AS label"
        )
        candidate_edges = sized(
            labelled_edges.selectExpr("src", "dst", scc_label_expr),
            expr("count(label) AS grouped"),
            store=written,
        )
        member_dfs.append(
            candidate_edges.rows.where("label IS NOT NULL").select("src", "label")
        )
        if candidate_edges.metrics["grouped"] == candidate_edges.row_count:
            break
        edges = candidate_edges.rows.where("label IS NULL").select("src", "dst")
    members_df = (
        reduce(DataFrame.union, member_dfs)
        .groupBy("node")
        .agg(expr("coalesce(max(label), node) AS label"))
    )
    return _assign_group_ids(checkpointed(members_df))


def _min_reachable_labels(edges: DataFrame, attempt: int) -> DataFrame:
    """Return `(node, label)` with the minimum upstream (`up`) and downstream (`down`) node under several orderings.

    Each ordering and direction uses its own copy of the graph, so they all run in the same supersteps.
    """
    orderings = range(
        attempt * _ORDERINGS_PER_ATTEMPT, (attempt + 1) * _ORDERINGS_PER_ATTEMPT
    )
    replica_keys = ", ".join(
        f"({ordering} AS order, {upstream} AS up)"
        for ordering in orderings
        for upstream in ("true", "false")
    )
    replicated_edges = edges.selectExpr(
        "*", f"inline(array({replica_keys}))"
    ).selectExpr(
        "struct(IF(up, src, dst) AS name, order, up) AS src",
        "struct(IF(up, dst, src) AS name, order, up) AS dst",
    )
    keyed_edges = _materialize_edges(replicated_edges)
    nodes = keyed_edges.rows.selectExpr("explode(array(node, dst)) AS node")
    min_labels_df = _run_to_convergence(
        _init_hashed_labels(nodes, "node.name", "node.order"),
        keyed_edges,
        _min_propagation_step(),
    ).rows

    def min_label_expr(ordering: int, upstream: str) -> str:
        return f"max(IF(node.order = {ordering} AND node.up = {upstream}, state.name, NULL))"

    label_pairs = ", ".join(
        f"({min_label_expr(ordering, 'true')} AS up, {min_label_expr(ordering, 'false')} AS down)"
        for ordering in orderings
    )
    return (
        min_labels_df.groupBy("node.name")
        .agg(expr(f"array({label_pairs})"))
        .toDF("node", "label")
    )
