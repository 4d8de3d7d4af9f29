"""Build page layouts and align them using simple tree matching (Yang, 1991).

A layout is a page's DOM tree without text, with siblings that share a signature merged into one repeated node.
Pages that differ only in their number of paragraphs or menu entries therefore share a layout. It is stored as a flat
list in document order, and all traversals are iterative, so nesting depth is unlimited.
"""

from collections import Counter, defaultdict
from itertools import product
from typing import NamedTuple

from xxhash import xxh64_intdigest

from merchlake.llm.dom import Element

# Tags that can contain a page's entire main text.
CONTAINER_TAGS = frozenset("article body div main section td".split())

BODY = 0


class Node(NamedTuple):
    """A layout node. ``parent`` is an index into the layout; the body is its own parent."""

    parent: int
    tag: str
    names: str
    role: str
    repeated: bool


Layout = list[Node]


def build_layout(body: Element) -> tuple[Layout, dict[Element, int]]:
    """Return a page's layout and a mapping from each element to the index of its layout node."""
    signatures = _element_signatures(body)
    layout = []
    node_indices = {}
    stack = [(BODY, [body])]
    while stack:
        parent, elements = stack.pop()
        index, first = len(layout), elements[0]
        layout.append(
            Node(
                parent,
                first.tag,
                _distinguishing_names(first),
                first.role,
                len(elements) > 1,
            )
        )
        child_groups = defaultdict(list)
        for element in elements:
            node_indices[element] = index
            for child in element.children:
                child_groups[signatures[child]].append(child)
        stack += ((index, group) for group in reversed(child_groups.values()))
    return layout, node_indices


def _element_signatures(body: Element) -> dict[Element, tuple]:
    """Compute each element's signature from its tag, names and role.

    Unnamed ``div`` and ``td`` elements are too generic to distinguish this way, so their subtree shape is included.
    """
    elements = [body]
    shape_ids = {}
    element_shapes = {}
    signatures = {}
    for element in elements:
        elements += element.children
    for element in reversed(elements):
        label = element.tag, _distinguishing_names(element), element.role
        element_shapes[element] = shape_ids.setdefault(
            (label, frozenset(map(element_shapes.get, element.children))),
            len(shape_ids),
        )
        is_generic_container = element.tag in ("div", "td") and not element.names
        signatures[element] = label, (
            element_shapes[element] if is_generic_container else None
        )
    return signatures


def _distinguishing_names(element: Element) -> str:
    """Return the names of container elements only, since headings and paragraphs often have unique ids."""
    return " ".join(element.names) if element.tag in CONTAINER_TAGS else ""


def match_trees(left: Layout, right: Layout) -> tuple[int, list[tuple[int, int]]]:
    """Return the weight and node pairs of the maximum-weight matching that preserves ancestry and order.

    Only nodes with the same tag can match. A pair has weight 1, or 2 if the names also match.
    """
    if left == right:
        return 2 * len(left), [(index, index) for index in range(len(left))]
    left_children = _child_indices(left)
    right_children = _child_indices(right)
    candidate_pairs = [(BODY, BODY)]
    for left_idx, right_idx in candidate_pairs:
        child_pairs = product(left_children[left_idx], right_children[right_idx])
        candidate_pairs += (
            pair for pair in child_pairs if left[pair[0]].tag == right[pair[1]].tag
        )

    weights, matched_children = {}, {}
    for left_idx, right_idx in reversed(candidate_pairs):
        weight, matched_children[left_idx, right_idx] = _match_siblings(
            left_children[left_idx], right_children[right_idx], weights
        )
        weights[left_idx, right_idx] = (
            weight + 1 + (left[left_idx].names == right[right_idx].names)
        )

    pairs = [(BODY, BODY)]
    for pair in pairs:
        pairs += matched_children[pair]
    return weights[BODY, BODY], pairs


def _match_siblings(
    left: list[int], right: list[int], weights: dict
) -> tuple[int, list[tuple[int, int]]]:
    """Find the maximum-weight common subsequence of two sibling lists."""
    dp = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for (i, left_idx), (j, right_idx) in product(enumerate(left), enumerate(right)):
        dp[i + 1][j + 1] = max(
            dp[i][j + 1], dp[i + 1][j], dp[i][j] + weights.get((left_idx, right_idx), 0)
        )

    pairs, i, j = [], len(left), len(right)
    while i and j:
        if dp[i][j] == dp[i - 1][j]:
            i -= 1
        elif dp[i][j] == dp[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((left[i], right[j]))
    return dp[-1][-1], pairs


def _child_indices(layout: Layout) -> list[list[int]]:
    children = [[] for _ in layout]
    for index in range(1, len(layout)):
        children[layout[index].parent].append(index)
    return children


def align_layout(layout: Layout, pattern: Layout) -> list[int]:
    """Assign each layout node a slot id that is consistent across all pages aligned with ``pattern``.

    An unmatched node's slot id is a hash of its parent's slot, its tag, role and names, and its position among
    unmatched siblings with the same values.
    """
    matches = dict(match_trees(layout, pattern)[1])
    slots = []
    unmatched_counts = Counter()
    for index, node in enumerate(layout):
        if index in matches:
            slots.append(matches[index])
        else:
            slot_key = f"{slots[node.parent]} {node.tag} {node.role} {node.names}"
            unmatched_counts[slot_key] += 1
            slots.append(
                xxh64_intdigest(slot_key.encode(), unmatched_counts[slot_key]) >> 1
            )
    return slots
