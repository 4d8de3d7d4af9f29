"""A count-weighted decision diagram over failure masks, with variable reordering by adjacent level swaps.

Bit f of a mask is set if a document fails filter f. The diagram is zero-suppressed (Minato, DAC 1993): if a path
skips a filter, all documents on that path pass it. Identical subdiagrams are deduplicated.
"""

from collections.abc import Iterator, Mapping
from functools import cache
from operator import add
from typing import NamedTuple

Counts = tuple[int, ...]

EMPTY = 0


class Node(NamedTuple):
    """A node that holds its subdiagram's document ``counts`` and branches on ``variable`` (None for a terminal)."""

    counts: Counts
    variable: int | None = None
    passed: int = EMPTY
    failed: int = EMPTY


class DecisionDiagram:
    """Decision diagram for one subset of a corpus. ``order`` lists the filter at each level, from the root down."""

    def __init__(self, counts_by_mask: Mapping[int, Counts], num_filters: int) -> None:
        self.order = list(range(num_filters))
        self._nodes, self._numbers = [], {}
        self._store(Node((0,) * len(next(iter(counts_by_mask.values())))))
        level_nodes = {
            mask: self._store(Node(counts)) for mask, counts in counts_by_mask.items()
        }
        for variable in reversed(self.order):
            bit = 1 << variable
            level_nodes = {
                prefix: self._branch(
                    variable,
                    level_nodes.get(prefix, EMPTY),
                    level_nodes.get(prefix | bit, EMPTY),
                )
                for prefix in {mask & ~bit for mask in level_nodes}
            }
        self._root = level_nodes[0]

    def swap(self, level: int) -> None:
        """Swap the filters at ``level`` and ``level + 1``. Nodes below these levels are unchanged."""
        upper, lower = self.order[level : level + 2]

        @cache
        def rebuild(node_id: int) -> int:
            node = self._nodes[node_id]
            if node.variable in self.order[:level]:
                return self._branch(
                    node.variable, rebuild(node.passed), rebuild(node.failed)
                )
            if node.variable != upper:
                return node_id
            cofactors = zip(
                self._sides(node.passed, lower), self._sides(node.failed, lower)
            )
            return self._branch(
                lower, *(self._branch(upper, *children) for children in cofactors)
            )

        self._root = rebuild(self._root)
        self.order[level : level + 2] = lower, upper

    def all_pass_path(self) -> Iterator[tuple[Counts, Counts]]:
        """Yield the (kept, removed) document counts for each filter in `order`."""
        node_id = self._root
        for variable in self.order:
            node_id, failed_id = self._sides(node_id, variable)
            yield self._nodes[node_id].counts, self._nodes[failed_id].counts

    def _sides(self, node_id: int, variable: int) -> tuple[int, int]:
        node = self._nodes[node_id]
        return (
            (node.passed, node.failed)
            if node.variable == variable
            else (node_id, EMPTY)
        )

    def _branch(self, variable: int, passed_id: int, failed_id: int) -> int:
        if failed_id == EMPTY:
            return passed_id
        counts = tuple(
            map(add, self._nodes[passed_id].counts, self._nodes[failed_id].counts)
        )
        return self._store(Node(counts, variable, passed_id, failed_id))

    def _store(self, node: Node) -> int:
        if node not in self._numbers:
            self._numbers[node] = len(self._nodes)
            self._nodes.append(node)
        return self._numbers[node]


def permutation_swaps(size: int) -> list[int]:
    """Return adjacent swaps that generate each permutation of ``size`` elements once (Steinhaus-Johnson-Trotter)."""
    if size < 2:
        return []
    sweeps = list(reversed(range(size - 1))), list(range(size - 1))
    swaps = list(sweeps[0])
    # The last element moves from end to end; between sweeps, the other elements advance by one swap.
    for sweep_index, level in enumerate(permutation_swaps(size - 1), 1):
        swaps += [level + sweep_index % 2, *sweeps[sweep_index % 2]]
    return swaps
