"""Group near duplicates into connected components without enumerating all pairs in a component."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from merchlake.operators.graphs import connected_components
from merchlake.operators.skew import find_hot_keys
from merchlake.sources.scratch import materialize, working_folder


class UnionFind:
    """A vectorised union-find over ``range(size)``. Reduces any number of edges to fewer than ``size``."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing each pair of ``left`` and ``right`` nodes."""
        while True:
            left, right = self.roots[left], self.roots[right]
            roots_differ = left != right
            if not roots_differ.any():
                return
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all non-root nodes and their roots."""
        nodes = np.flatnonzero(self.roots != np.arange(len(self.roots)))
        return nodes, self.roots[nodes]


def propagate_component_min(
    nodes_df: DataFrame, edges_df: DataFrame, scratch_dir: str | None = None
) -> DataFrame:
    """Set ``least`` for each ``node`` to the minimum over its connected component, given (``a``, ``b``) edges."""
    with working_folder(nodes_df.sparkSession) as temp_dir:
        labelled_df = nodes_df.join(
            connected_components(edges_df, temp_dir), "node", "left"
        )
        labelled_df = materialize(
            labelled_df.withColumn("component", coalesce("component", "node")), temp_dir
        )
        component_min_df = materialize(
            labelled_df.groupBy("component").agg(F.min("least").alias("least")),
            temp_dir,
        )
        hot_keys = find_hot_keys(labelled_df, "component", ["node"])
        return materialize(
            hot_keys.join(labelled_df.drop("least"), component_min_df).drop(
                "component"
            ),
            scratch_dir,
        )
