"""Graph algorithms implemented as joins and aggregations over an edge table with ``src`` and ``dst``.

No step collects a neighbourhood or component of unbounded size: high-degree nodes only go through partial
aggregations and joins that adaptive query execution (AQE) can split. Each step is materialized to the shared
workspace, which truncates lineage and limits recomputation after an executor loss to one step. Loops release
intermediate tables once they are no longer needed.
"""

from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.operators.joins import lookup_join, disable_broadcast, union_all
from tallylake.runtime.workspace import (
    materialize,
    materialize_result,
    passing_tables,
    release,
    replace_materialized,
)

_CHECKPOINT_INTERVAL = 5
_SUBGRAPH_KEY = ("ancestor", "descendant")


def assign_node_ids(nodes: DataFrame) -> DataFrame:
    """Assign a non-negative ``id`` to distinct rows, in hash order so that IDs are independent of graph topology."""
    hash_ordered = nodes.sortWithinPartitions(F.xxhash64(*nodes.columns))
    return materialize(hash_ordered.withColumn("id", F.monotonically_increasing_id()))


def components_by_shared_tags(tags: DataFrame) -> DataFrame:
    """Given ``id`` and ``tag`` rows, assign the same ``component`` to IDs transitively linked by shared tags.

    IDs that share no tag are omitted. Each ID is linked to one representative per tag instead of pairwise.
    """
    representatives = tags.groupBy("tag").agg(
        F.min_by("id", _priority("id", 0)).alias("dst")
    )
    return connected_components(
        lookup_join(tags, representatives, ["tag"]).select(
            F.col("id").alias("src"), "dst"
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` (a representative's ID) for every node with an edge to another node.

    Uses randomized contraction: each node merges into the first node of its neighbourhood in a random ordering,
    which shrinks the graph by a constant factor per step regardless of its diameter (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020).
    """
    edges = materialize(_simplify_edges(edges))
    mappings = []
    while not edges.isEmpty():
        # Use each ordering twice: the first step makes a hub's first neighbour the centre of its star,
        # and the second contracts the star.
        seed = len(mappings) // 2
        representative = F.when(
            _priority("src", seed) <= _priority("dst", seed), F.col("src")
        ).otherwise(F.col("dst"))
        messages = edges.select(
            F.explode(F.array("src", "dst")).alias("id"),
            representative.alias("component"),
        )
        mapping = messages.groupBy("id").agg(
            F.min_by("component", _priority("component", seed)).alias("component")
        )
        mappings.append(materialize(mapping))
        contracted = _join_node_attributes(edges, mappings[-1], ["component"]).select(
            "src_component", "dst_component"
        )
        edges = replace_materialized(
            edges, _simplify_edges(contracted.toDF("src", "dst"))
        )

    labels = mappings.pop() if mappings else edges.toDF("id", "component")
    for step, mapping in enumerate(reversed(mappings), start=1):
        joined = lookup_join(
            mapping, labels.toDF("component", "later"), ["component"], "left"
        )
        labels = joined.select(
            "id", F.coalesce("later", "component").alias("component")
        )
        if step % _CHECKPOINT_INTERVAL == 0:
            labels = materialize(labels)
    return labels


def strongly_connected_components(
    edges: DataFrame, task_edges: int = 200_000
) -> DataFrame:
    """Return ``id`` and ``component`` for every node on a multi-node cycle, and for some singleton components.

    A node whose minimum ancestor is also its minimum descendant belongs to that node's component. Nodes that
    differ in either label cannot share a component, which partitions the rest of the graph into subgraphs. Those
    with at most ``task_edges`` edges are solved in a single task; larger ones are split again (Slota, Rajamanickam
    and Madduri, "BFS and coloring-based parallel algorithms for strongly connected components", 2014).
    """
    results = [
        edges.select(F.col("src").alias("id"), F.col("dst").alias("component")).limit(0)
    ]
    edges = _trim_dangling_edges(edges.select("src", "dst"))
    while not edges.isEmpty():
        min_labels = _propagate_min_labels(edges)
        is_resolved = F.col("ancestor") == F.col("descendant")
        results.append(
            min_labels.where(is_resolved).select(
                "id", F.col("ancestor").alias("component")
            )
        )

        unresolved_nodes = min_labels.where(~is_resolved).select(
            "id", F.struct("ancestor", "descendant").alias("piece")
        )
        internal_edges = _join_node_attributes(
            edges, disable_broadcast(unresolved_nodes), ["piece"]
        ).where(F.col("src_piece") == F.col("dst_piece"))
        internal_edges = materialize(internal_edges.select("src", "dst", "src_piece.*"))
        edge_counts = internal_edges.groupBy(*_SUBGRAPH_KEY).agg(
            F.count("*").alias("edges")
        )
        subgraphs = lookup_join(
            internal_edges,
            disable_broadcast(edge_counts.where(F.col("edges") > 1)),
            _SUBGRAPH_KEY,
        )
        fits_in_task = F.col("edges") <= task_edges
        results.append(
            subgraphs.where(fits_in_task)
            .groupBy(*_SUBGRAPH_KEY)
            .applyInArrow(_find_local_sccs, results[0].schema)
        )
        edges = replace_materialized(
            edges, subgraphs.where(~fits_in_task).select("src", "dst")
        )
    return union_all(results)


@passing_tables()
def hop_counts(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``id`` and the minimum ``hops`` from any of the ``sources`` (``id``) for every reachable node.

    Uses pointer jumping: each step gives a node a shortcut from an ancestor ``via``, twice as long as the previous
    one. Shortcuts represent real paths, so distances stay exact, and a chain of n nodes takes about log n steps.
    Each step also prunes nodes with no remaining predecessors, and a shortcut from a pruned node restarts at a
    remaining parent.
    """
    edges = lookup_join(
        edges.select("src", "dst"),
        sources.select(F.col("id").alias("dst")),
        ["dst"],
        "left_anti",
    )
    null_node = F.lit(None).cast(edges.schema["src"].dataType)
    null_count = F.lit(None).cast("bigint")
    edges = materialize(edges.withColumn("length", F.lit(1).cast("bigint")))
    max_path_length = edges.count()
    state = sources.select("id", F.lit(0).cast("bigint"), null_node, null_count).union(
        edges.groupBy("dst").agg(null_count, F.min("src"), F.min("length"))
    )
    state = state.toDF("id", "hops", "via", "gap")
    changed = max_path_length > 0
    paths, last_saved_length = edges, 1
    while changed:
        shortcuts = state.where(F.col("gap") <= max_path_length).select(
            "via", "id", "gap"
        )
        augmented_edges = paths.withColumn("doubles", F.lit(False)).union(
            shortcuts.withColumn("doubles", F.lit(True))
        )
        can_extend = F.col("doubles") & F.col("via").isNotNull()
        messages = lookup_join(
            augmented_edges, state.withColumnRenamed("id", "src"), ["src"]
        ).select(
            F.col("dst").alias("id"),
            (F.col("hops") + F.col("length")).alias("hops"),
            F.when(can_extend, F.col("via")).otherwise(F.col("src")).alias("via"),
            (F.col("length") + F.when(can_extend, F.col("gap")).otherwise(0)).alias(
                "gap"
            ),
        )
        previous_hops = state.dropna(subset="hops").select(
            "id", "hops", F.col("hops").alias("known")
        )
        next_state = messages.unionByName(
            previous_hops, allowMissingColumns=True
        ).groupBy("id")
        next_state = next_state.agg(
            F.min("hops"), F.max_by("via", "gap"), F.max("gap"), F.min("known")
        )
        state = materialize(next_state.toDF("id", "hops", "via", "gap", "known"))
        changed, shortcut_length = state.agg(
            F.count_if(~F.equal_null("hops", "known")), F.zeroifnull(F.max("gap"))
        ).first()
        if 2 * last_saved_length <= shortcut_length <= max_path_length:
            paths = paths.union(
                state.where(F.col("gap") > 1).select("via", "id", "gap")
            )
            last_saved_length = shortcut_length
    return materialize_result(
        state.where(F.col("hops").isNotNull()).select("id", "hops")
    )


def propagate(
    edges: DataFrame, start: DataFrame, inflow: DataFrame, steps: int
) -> DataFrame:
    """Iterate ``value(dst) = inflow(dst) + sum(weight * value(src))`` synchronously over all nodes.

    ``edges`` must have a ``weight``. ``start``, ``inflow`` and the result have ``id`` and ``value`` columns;
    missing nodes have an implicit value of 0.
    """
    values, checkpoints = start, []
    for step in range(1, steps + 1):
        messages = lookup_join(edges, values.withColumnRenamed("id", "src"), ["src"])
        contributions = inflow.select("id", "value").union(
            messages.select("dst", F.col("weight") * F.col("value"))
        )
        values = contributions.groupBy("id").agg(F.sum("value").alias("value"))
        if step % _CHECKPOINT_INTERVAL == 0:
            values = materialize(values)
            release(*checkpoints)
            checkpoints = [values]
    return values


def page_rank(edges: DataFrame, steps: int, damping: float = 0.85) -> DataFrame:
    """Return ``id`` and ``rank`` after ``steps`` iterations from uniform ranks. Ranks sum to 1 per ``network``.

    ``edges`` must have a ``network``, a positive ``weight`` and non-negative node IDs. Rank from teleportation
    and dangling nodes is distributed uniformly across the network. This shared term is stored once in a virtual
    ``pool`` node, so each iteration is one join and one sum, with no totals collected in between.
    """
    endpoints = edges.select(
        "network", F.col("src").alias("id"), F.col("weight").cast("double")
    )
    endpoints = endpoints.union(edges.select("network", "dst", F.lit(0.0)))
    nodes = materialize(
        endpoints.groupBy("network", "id").agg(F.sum("weight").alias("outflow"))
    )
    pools = nodes.groupBy("network").agg(
        (-F.min("id") - 1).alias("pool"), F.count("*").alias("size")
    )
    pools = materialize(pools)
    nodes_with_pool = lookup_join(nodes, pools, ["network"])

    normalized_edges = lookup_join(
        edges, nodes.select(F.col("id").alias("src"), "outflow"), ["src"]
    ).select(
        "network",
        "src",
        "dst",
        (damping * F.col("weight").cast("double") / F.col("outflow")).alias("weight"),
    )
    edges_to_pool = nodes_with_pool.where(F.col("outflow") == 0).select(
        "network", "id", "pool", damping / F.col("size")
    )
    transitions = normalized_edges.union(edges_to_pool)
    # The pool node propagates the shared rank term on behalf of every source node.
    edges_from_pool = lookup_join(
        transitions.groupBy("network", "dst").agg(F.sum("weight").alias("weight")),
        pools,
        ["network"],
    )
    transitions = materialize(
        transitions.drop("network").union(
            edges_from_pool.select("pool", "dst", "weight")
        )
    )

    def build_pool_values(mass: float) -> DataFrame:
        return pools.select(
            F.col("pool").alias("id"), (mass / F.col("size")).alias("value")
        )

    values = propagate(
        transitions, build_pool_values(1.0), build_pool_values(1.0 - damping), steps
    )
    ranks = lookup_join(
        nodes_with_pool,
        values.toDF("pool", "common").where(F.col("pool") < 0),
        ["pool"],
    ).join(values, "id", "left")
    return ranks.select("id", (F.col("common") + F.zeroifnull("value")).alias("rank"))


def _priority(node: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), node)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and remove self-loops."""
    canonical_edges = edges.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    )
    return canonical_edges.where(F.col("src") != F.col("dst")).distinct()


def _join_node_attributes(
    edges: DataFrame, nodes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the edges between ``nodes``, with node attributes added as ``src_<column>`` and ``dst_<column>``."""
    for endpoint in ("src", "dst"):
        edges = lookup_join(
            edges,
            nodes.select("id", *columns).toDF(
                endpoint, *(f"{endpoint}_{c}" for c in columns)
            ),
            [endpoint],
        )
    return edges


def _trim_dangling_edges(edges: DataFrame) -> DataFrame:
    """Drop edges whose ``src`` has in-degree 0 or whose ``dst`` has out-degree 0, removing most of a sparse graph."""
    targets, sources = (
        disable_broadcast(edges.select(endpoint).distinct())
        for endpoint in ("dst", "src")
    )
    edges_with_predecessor = lookup_join(
        edges, targets.toDF("src"), ["src"], "left_semi"
    )
    return materialize(
        lookup_join(edges_with_predecessor, sources.toDF("dst"), ["dst"], "left_semi")
    )


def _find_local_sccs(edges: pa.Table) -> pa.Table:
    """Run Kosaraju's algorithm: a DFS to get the postorder, then a DFS of the reversed graph in reverse postorder."""
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for source, target in zip(edges["src"].to_pylist(), edges["dst"].to_pylist()):
        successors[source].append(target)
        predecessors[target].append(source)

    postorder, visited = [], set()
    stack = [(node, False) for node in successors]
    while stack:
        node, is_finished = stack.pop()
        if is_finished:
            postorder.append(node)
        elif node not in visited:
            visited.add(node)
            stack += [(node, True), *((target, False) for target in successors[node])]

    component_by_node = {}
    stack = [(node, node) for node in postorder]
    while stack:
        node, root = stack.pop()
        if node not in component_by_node:
            component_by_node[node] = root
            stack += [(source, root) for source in predecessors[node]]
    return pa.table(
        {"id": list(component_by_node), "component": list(component_by_node.values())}
    )


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Return each node's minimum ``ancestor`` and minimum ``descendant``, including the node itself.

    Labels propagate in both directions at once, along the edges and three shortcuts per node that represent real
    paths: from its label, from a node ``via`` whose distance doubles each step (pointer jumping), and to its
    previous label in the opposite direction. Chains and cycles of n nodes converge in about log n steps.
    """
    bidirectional_edges = edges.select(
        F.lit(True).alias("forward"), "src", "dst"
    ).union(edges.select(F.lit(False), "dst", "src"))
    endpoints = bidirectional_edges.select(
        "forward", F.explode(F.array("src", "dst")).alias("id"), "src"
    )
    labels = endpoints.groupBy("forward", "id").agg(
        F.min(F.least("id", "src")).alias("label"),
        F.min(F.nullif("src", "id")).alias("via"),
    )
    labels = labels.withColumn("known", F.col("label"))
    changed = True
    shortcuts = F.expr("""
        stack(3, forward,     label, id,    false,
                 forward,     via,   id,    true,
                 NOT forward, id,    known, false) AS (forward, src, dst, doubles)
    """)
    while changed:
        augmented_edges = (
            labels.select(shortcuts)
            .dropna()
            .union(bidirectional_edges.withColumn("doubles", F.lit(False)))
        )
        messages = lookup_join(
            augmented_edges,
            disable_broadcast(labels).withColumnRenamed("id", "src"),
            ["forward", "src"],
        ).select(
            "forward",
            F.col("dst").alias("id"),
            "label",
            F.when(F.col("doubles"), F.col("via")).alias("via"),
        )
        previous_labels = labels.select(
            "forward", "id", "label", F.col("label").alias("known")
        )
        grouped_messages = messages.unionByName(
            previous_labels, allowMissingColumns=True
        ).groupBy("forward", "id")
        labels = replace_materialized(
            labels,
            grouped_messages.agg(
                *(F.min(name).alias(name) for name in ("label", "via", "known"))
            ),
        )
        changed = not labels.where(F.col("label") != F.col("known")).isEmpty()
    return labels.groupBy("id").agg(
        F.min(F.when(F.col("forward"), F.col("label"))).alias("ancestor"),
        F.min(F.when(~F.col("forward"), F.col("label"))).alias("descendant"),
    )
