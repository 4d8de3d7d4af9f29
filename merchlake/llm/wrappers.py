"""Wrapper induction: use slot statistics across a site's pages to find the main content nodes of a layout.

Slots with prose that varies between pages are content. Constant slots are template text, link-only slots are
navigation, and slots with a few varying words are counters or similar; these three are kept only when they appear
within the content. Ads and reader comments vary just as articles do, so statistics alone cannot separate them from
the content. Headline position and markup roles break the tie.
"""

from itertools import accumulate
from typing import NamedTuple

from merchlake.llm.dom import HEADING_TAGS
from merchlake.llm.layouts import BODY, CONTAINER_TAGS, Layout
from merchlake.llm.markup import ARTICLE, HEADER, MAIN, SIDE

# Minimum length for a slot's text to count as prose rather than a label.
MIN_PROSE_CHARS = 50

# Pages are versions of the same page if they differ only in short text, and in less than this fraction of their prose.
VERSION_SHARE = 0.25

# The article core is the innermost container with more than this fraction of the varying prose.
CORE_SHARE = 0.6


class SlotStats(NamedTuple):
    """The number of ``pages`` with text in a slot, and its mean non-link character counts (total and ``varying``)."""

    pages: int = 0
    prose: float = 0
    varying: float = 0
    leads_its_site: bool = False


def find_content_nodes(layout: Layout, slots: list[SlotStats]) -> set[int]:
    """Return the indices of the nodes whose text belongs to the article, given each node's slot statistics."""
    boilerplate_depths = _count_boilerplate_ancestors(layout, slots)
    candidate_depths = [
        boilerplate_depths[index]
        for index in range(len(layout))
        if _is_article_candidate(layout, slots, boilerplate_depths, index)
    ]
    min_depth = min(candidate_depths, default=0)
    eligible = [
        slot if depth <= min_depth else SlotStats()
        for slot, depth in zip(slots, boilerplate_depths)
    ]
    varying = [slot.varying for slot in eligible]
    prose = [slot.prose for slot in eligible]
    are_near_duplicates = max(varying) < MIN_PROSE_CHARS and sum(
        varying
    ) < VERSION_SHARE * sum(prose)
    tree = _WeightedTree(layout, prose if are_near_duplicates else varying)

    content, visited_end = set(tree.title()), 0
    for root in sorted(tree.stated_parts() or tree.found_parts()):
        # Links among an article's paragraphs are content. In a subtree that may span the page, they are navigation.
        include_links = root != BODY and layout[root].role != MAIN
        nodes = range(max(root, visited_end), tree.ends[root])
        content.update(
            node
            for node in nodes
            if boilerplate_depths[node] <= min_depth
            and (include_links or slots[node].prose)
        )
        visited_end = max(visited_end, tree.ends[root])
    return content


def _is_article_candidate(
    layout: Layout, slots: list[SlotStats], boilerplate_depths: list[int], index: int
) -> bool:
    """Return whether a node may be article content. The site's most variable slot can qualify despite its markup."""
    node, slot = layout[index], slots[index]
    has_varying_prose = slot.varying >= MIN_PROSE_CHARS
    if boilerplate_depths[index]:
        return has_varying_prose and slot.leads_its_site and slot.pages > 1
    return (
        has_varying_prose
        or node.role in (ARTICLE, MAIN)
        or (node.tag == "h1" and slot.varying > 0)
    )


def _count_boilerplate_ancestors(layout: Layout, slots: list[SlotStats]) -> list[int]:
    """Count each node's ancestors, including itself, that are marked up as boilerplate.

    Wrappers around the page's main content are not counted, regardless of role. Header ancestors are not counted
    for an article's headings, or for a headline that varies between pages.
    """
    text_tree = _WeightedTree(layout, [slot.varying for slot in slots])
    main_tree = _WeightedTree(layout, [node.role == MAIN for node in layout])
    headline_tree = _WeightedTree(layout, [node.tag == "h1" for node in layout])
    side_depths = [0]
    header_depths = [0]
    in_content = [False]
    boilerplate_depths = [0]
    for index, (node, slot) in enumerate(zip(layout[1:], slots[1:]), 1):
        is_wrapper = main_tree.held(index) or (
            headline_tree.held(index) and text_tree.has_most(index)
        )
        side_depths.append(
            side_depths[node.parent] + (node.role == SIDE and not is_wrapper)
        )
        header_depths.append(
            header_depths[node.parent] + (node.role == HEADER and not is_wrapper)
        )
        in_content.append(in_content[node.parent] or node.role in (ARTICLE, MAIN))
        is_varying_headline = node.tag == "h1" and slot.pages > 1 and slot.varying > 0
        is_title = is_varying_headline or (
            node.tag in HEADING_TAGS and in_content[index]
        )
        boilerplate_depths.append(
            side_depths[index] + (0 if is_title else header_depths[index])
        )
    return boilerplate_depths


class _WeightedTree:
    """A layout with a weight per node. Nodes are in preorder, so the subtree of node i is ``range(i, ends[i])``."""

    def __init__(self, layout: Layout, weights: list[float]) -> None:
        self._layout = layout
        self._weights = weights
        self._before = [0, *accumulate(weights)]
        self.ends = list(range(1, len(layout) + 1))
        for index in reversed(range(len(layout))):
            parent = layout[index].parent
            self.ends[parent] = max(self.ends[parent], self.ends[index])
        # Map each node to its nearest non-repeated container. An unnamed, text-only div counts as a paragraph.
        self._homes = [BODY]
        for index, node in enumerate(layout[1:], 1):
            is_paragraph = (
                node.tag == "div" and not node.names and self.ends[index] == index + 1
            )
            is_container = (
                node.tag in CONTAINER_TAGS and not node.repeated and not is_paragraph
            )
            self._homes.append(index if is_container else self._homes[node.parent])

    def held(self, root: int) -> float:
        """Return the total weight of a node and its descendants."""
        return self._before[self.ends[root]] - self._before[root]

    def has_most(self, root: int) -> bool:
        """Return whether a subtree has more than `CORE_SHARE` of the total weight."""
        return self.held(root) > CORE_SHARE * self.held(BODY)

    def title(self) -> list[int]:
        """Return the first highest-ranking heading with nonzero weight in or before the core, if any."""
        indices = range(self.ends[self._core()])
        headings = (
            index
            for index in indices
            if self._layout[index].tag in HEADING_TAGS and self._weights[index]
        )
        return sorted(headings, key=lambda index: self._layout[index].tag)[:1]

    def stated_parts(self) -> list[int]:
        """Return the nodes marked up as the article, or else as main content, where the weights support that role."""
        core, headline = self._core(), self._headline()
        for role in (ARTICLE, MAIN):
            candidates = [
                index
                for index, node in enumerate(self._layout)
                if node.role == role and self.held(index)
            ]
            with_headline = [root for root in candidates if self._holds(root, headline)]
            # A small "article" is a teaser if it is in a list or next to a core that has its own headline.
            standalone = [
                root
                for root in candidates
                if not self._layout[root].repeated and not self._holds(core, headline)
            ]
            if (
                roots := with_headline
                or standalone
                or list(filter(self.has_most, candidates))
            ):
                return roots
        return []

    def found_parts(self) -> list[int]:
        """Return the core and the other prose subtrees in the smallest container it shares with the headline.

        Without a headline, search the core's parent container, unless that is the whole page.
        """
        core, headline = self._core(), self._headline()
        scope = core if headline else self._around(core) or core
        while headline and not self._holds(scope, headline):
            scope = self._around(scope)
        prose_nodes = (
            index
            for index in range(scope, self.ends[scope])
            if self._weights[index] >= MIN_PROSE_CHARS
        )
        title_containers = (
            self._homes[title]
            for title in self.title()
            if self._holds(self._homes[title], core)
        )
        other_roots = (
            *(self._homes[index] or index for index in prose_nodes),
            *title_containers,
        )
        return [core, *(root for root in other_roots if root != BODY)]

    def _core(self) -> int:
        return max(filter(self.has_most, self._homes), default=BODY)

    def _headline(self) -> int | None:
        return next(
            (title for title in self.title() if self._layout[title].tag == "h1"), None
        )

    def _around(self, index: int) -> int:
        return self._homes[self._layout[index].parent]

    def _holds(self, root: int, index: int | None) -> bool:
        return index is not None and root <= index < self.ends[root]
