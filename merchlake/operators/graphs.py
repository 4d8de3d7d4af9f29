"""Graph algorithms implemented as iterative joins, with no depth limit.

Each iteration is materialized to the shared folder, so losing an executor costs at most one iteration. Materialized
tables also enter the next join directly from a shuffle, which lets adaptive query execution (AQE) split the rows of
high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
)

from merchlake.functions.numbers import or_zero
from merchlake.operators.frames import union_by_name
from merchlake.operators.skew import HotKeys, find_hot_keys, find_hot_values
from merchlake.sources.scratch import materialize, working_folder


def find_roots(edges: DataFrame) -> DataFrame:
    """Find each node's ``root`` and its distance in ``steps``, given one (``node``, ``parent``) edge per node.

    Both are null for a node whose ancestors include a cycle. Pointer jumping doubles the distance covered
    in every iteration, so a chain of n edges takes about log2(n) iterations.
    """
    with working_folder(edges.sparkSession) as folder:
        state = materialize(
            edges.selectExpr("node", "parent AS root", "1L AS steps", "false AS done"),
            folder,
        )
        prev_pending_count, pending_count = None, state.count()
        # Each iteration resolves at least one pending acyclic chain, so only cyclic ones remain once progress stops.
        while pending_count not in (0, prev_pending_count):
            next_hops = state.selectExpr(
                "node AS root", "root AS next", "steps AS more", "done AS arrived"
            )
            pending = state.filter("NOT done")
            hot_keys = find_hot_values(pending, ["root"], pending_count)[
                "root"
            ].renamed("root", ["node"])
            advanced = hot_keys.join(pending, next_hops, "left").select(
                "node",
                coalesce("next", "root").alias("root"),
                (col("steps") + or_zero("more")).alias("steps"),
                coalesce("arrived", lit(True)).alias("done"),
            )
            state = materialize(union_by_name([state.filter("done"), advanced]), folder)
            prev_pending_count, pending_count = (
                pending_count,
                state.filter("NOT done").count(),
            )
        return materialize(
            state.selectExpr(
                "node", "if(done, root, NULL) AS root", "if(done, steps, NULL) AS steps"
            )
        )


def connected_components(edges: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Label the nodes of undirected (``a``, ``b``) edges with their ``component``, identified by its minimum node.

    The minimum node of a component has no output row. Alternating large-star and small-star steps
    (Kiveris et al., SoCC 2014) turn every component into a star in a logarithmic number of iterations, without
    adding edges or collecting a node's neighbours. The result is written to ``scratch_dir`` or the shared folder.
    """
    with working_folder(edges.sparkSession) as folder:
        oriented_edges = edges.filter("a <> b").selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        )
        current_edges = materialize(oriented_edges.distinct(), folder)
        while not _is_star_forest(current_edges):
            hot_keys = find_hot_keys(
                current_edges.selectExpr("explode(array(high, low)) AS node"), "node"
            )
            current_edges = materialize(
                _small_star(_large_star(current_edges, hot_keys), hot_keys), folder
            )
        return materialize(
            current_edges.selectExpr("high AS node", "low AS component"), scratch_dir
        )


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    joined = hot_keys.renamed("low", ["high"]).join(edges, min_neighbours, "left")
    return joined.selectExpr("high", "coalesce(least, low) AS low").distinct()


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = hot_keys.renamed("high", ["low"]).join(edges, min_neighbours)
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(expr("any(is_high) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def expand_to_leaves(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Expand weighted (``parent``, ``child``, ``weight``) edges down to the leaf nodes.

    Returns two DataFrames. The first has one row per ``parent`` and reachable leaf ``child``, with the product of
    edge weights summed over all paths (``weight``), the number of ``paths`` and the longest path length (``depth``).
    The second lists the parents that reach a cycle, which are excluded from the first.

    Nodes are resolved bottom-up, one level per iteration, and paths are aggregated as they merge. Paths are
    therefore never enumerated, and the ancestors of a cycle are never expanded through it.
    """
    direct_paths = edges.selectExpr(
        "parent", "child", "weight", "1L AS paths", "1 AS depth"
    )
    parents = edges.selectExpr("parent AS child", "true AS waiting").distinct()
    paths = find_hot_keys(edges, "child", ["parent"]).join(
        direct_paths, parents, "left"
    )
    resolved_dfs, prev_pending_count = [], None

    with working_folder(edges.sparkSession) as folder:
        while True:
            state = materialize(_merge_paths(paths), folder)
            unresolved_parents = state.filter("waiting").select("parent").distinct()
            row_count, pending_count = state.select(
                count("*"), count_if("waiting")
            ).first()
            hot_keys = find_hot_values(state, ["parent", "child"], row_count)
            hot_parents, hot_children = hot_keys["parent"].renamed(
                "parent", ["child"]
            ), hot_keys["child"].renamed("child", ["parent"])
            resolved_dfs.append(
                hot_parents.join(state, unresolved_parents, "anti").drop("waiting")
            )
            if pending_count in (0, prev_pending_count):
                return materialize(union_by_name(resolved_dfs)), materialize(
                    unresolved_parents
                )
            leaf_paths = hot_parents.join(
                state.filter("waiting IS NOT TRUE"), unresolved_parents, "semi"
            )
            paths = union_by_name(
                [
                    leaf_paths,
                    _expand_finished_children(
                        state.filter("waiting"),
                        resolved_dfs[-1],
                        hot_parents,
                        hot_children,
                    ),
                ]
            )
            prev_pending_count = pending_count


def _expand_finished_children(
    pending: DataFrame, resolved: DataFrame, hot_parents: HotKeys, hot_children: HotKeys
) -> DataFrame:
    """Replace each resolved child with its leaves. The join is many-to-many, so either side may be skewed."""
    leaf_paths = resolved.select(
        col("parent").alias("child"), struct("*").alias("below")
    )
    expanded = hot_children.join(
        pending, leaf_paths, hot_in_lookup=hot_parents.renamed("child", ["below"])
    ).selectExpr(
        "parent",
        "below.child",
        "weight * below.weight AS weight",
        "paths * below.paths AS paths",
        "depth + below.depth AS depth",
        "false AS waiting",
    )
    return union_by_name(
        [
            expanded,
            hot_children.join(pending, leaf_paths.select("child").distinct(), "anti"),
        ]
    )


def _merge_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy("parent", "child").agg(
        F.sum("weight").alias("weight"),
        F.sum("paths").alias("paths"),
        F.max("depth").alias("depth"),
        bool_or("waiting").alias("waiting"),
    )
