"""Prune a page tree to its main content using site-level node importance scores."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from itertools import takewhile

from fleetlake.llm.page_tree import Container, PageTree

# Tags, and tokens in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright footer gdpr "
    "header masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo recommended related replies reply respond share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar undisplayed widget".split()
)
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_SECTION_TAGS = ("article", "div", "section")
_TABLE_TAGS = ("td", "th", "tr")

# Fraction of a subtree's importance that comes from its content rather than its own style.
_ATTENUATION = 0.9
_MAX_LINK_DENSITY = 0.7
# An article may appear on several pages, so repeated text still counts towards the content score.
_REPEATED_TEXT_WEIGHT = 0.1


class ScoredPage:
    """A page tree with site-level ratings for the containers it shares with other pages.

    Each rating holds the container's index (``place``), the number of pages containing it
    (``n_pages``), and the mean log count of pages sharing a style (``of_style``) or a text block
    (``of_block``).
    """

    def __init__(self, tree: PageTree, ratings: Iterable[dict]) -> None:
        self._nodes = tree.containers
        self._blocks = tree.blocks
        self._ratings = {rating["place"]: rating for rating in ratings}
        self._own, link_chars = Counter(), Counter()
        for block in self._blocks:
            self._own[block.container] += len(block.text)
            link_chars[block.container] += block.linked
        self._chars, self._linked = self._branch_sums(self._own), self._branch_sums(
            link_chars
        )
        self._unlinked = self._own - link_chars
        self._landmarks = {
            i for i, n in enumerate(self._nodes) if n.tag in ("article", "main")
        }

    def main_blocks(self, min_importance: float) -> list[str]:
        """Return the article's text blocks, excluding boilerplate and low-importance subtrees."""
        boilerplate = self._furniture()
        region = (
            self._with_descendants(self._landmarks - boilerplate or {0}) - boilerplate
        )
        headers = self._with_descendants(
            {i for i in region if _is_header(self._nodes[i])}
        )
        main_idx = max(sorted(region - headers or region), key=self._claim)
        main_path = self._path_to(main_idx)
        title_path = self._title_path(region)
        region &= self._extent(main_path, title_path)

        importance, subtree_max = self._importance(region, self._n_pages(main_idx))
        threshold = min_importance * min(
            importance[main_idx], self._entropy(main_idx, "of_block")
        )
        to_prune = {i for i in region if subtree_max[i] < threshold or self._is_menu(i)}
        to_prune |= self._appendices(main_idx, region, threshold)
        # Keep or drop each table as a whole, except layout tables around the main content node.
        cells = {i for i in to_prune if self._nodes[i].tag in _TABLE_TAGS}
        to_prune -= {i for i in cells if self._nodes[i].parent not in main_path}
        retained = region - self._with_descendants(
            to_prune.difference(main_path, title_path)
        )
        return [
            block.text
            for block in self._blocks
            if block.container in retained
            if block.container not in headers
            or block.tag in _HEADING_TAGS
            or main_idx in headers
        ]

    def _n_pages(self, idx: int) -> int:
        return self._ratings[idx]["n_pages"] if idx in self._ratings else 1

    def _entropy(self, idx: int, metric: str, min_pages: int = 1) -> float:
        """Return a node's style or text entropy, normalised to [0, 1] over at least ``min_pages``."""
        if idx not in self._ratings:
            return 1.0
        max_entropy = math.log(max(self._n_pages(idx), min_pages))
        return round(1 - self._ratings[idx][metric] / max_entropy, 6)

    def _claim(self, idx: int) -> float:
        return self._unlinked[idx] * (
            _REPEATED_TEXT_WEIGHT + self._entropy(idx, "of_block")
        )

    def _importance(self, region: set[int], min_pages: int) -> tuple[Counter, Counter]:
        """Return each subtree's composite importance and the maximum importance within it."""
        chars = Counter()
        weighted = Counter()
        importance = Counter()
        subtree_max = Counter()
        for idx in sorted(region, reverse=True):
            chars[idx] += self._own[idx]
            weighted[idx] += self._own[idx] * self._entropy(idx, "of_block", min_pages)
            if chars[idx]:
                content = weighted[idx] / chars[idx]
                style = self._entropy(idx, "of_style")
                importance[idx] = _ATTENUATION * content + (1 - _ATTENUATION) * style
                subtree_max[idx] = max(subtree_max[idx], importance[idx])
                parent = self._nodes[idx].parent
                chars[parent] += chars[idx]
                weighted[parent] += chars[idx] * importance[idx]
                subtree_max[parent] = max(subtree_max[parent], subtree_max[idx])
        return importance, subtree_max

    def _furniture(self) -> set[int]:
        """Find boilerplate subtrees, excluding article headers and wrappers of most of the text."""
        in_landmark = self._with_descendants(self._landmarks)
        content_markers = Counter(
            block.container for block in self._blocks if block.tag == "h1"
        )
        content_markers.update(
            i for i in self._landmarks if self._nodes[i].tag == "main"
        )
        marker_counts = self._branch_sums(
            content_markers or Counter(sorted(self._landmarks)[:1])
        )
        boilerplate = {
            idx
            for idx, node in enumerate(self._nodes)
            if node.tag in _BOILERPLATE_TAGS
            or not _BOILERPLATE_NAMES.isdisjoint(node.names)
            if not (_is_header(node) and idx in in_landmark)
            if node.tag not in (*_SECTION_TAGS, "form", "main")
            or not (marker_counts[idx] and 2 * self._chars[idx] > self._chars[0])
        }
        return self._with_descendants(boilerplate)

    def _title_path(self, region: set[int]) -> list[int]:
        """Return the path to the first ``h1`` in ``region`` that varies across pages."""
        for block in self._blocks:
            if block.tag == "h1" and block.container in region:
                if self._entropy(block.container, "of_block"):
                    return self._path_to(block.container)
        return []

    def _extent(self, main_path: list[int], title_path: list[int]) -> set[int]:
        """Return the nodes of the article that contains the main content node.

        Use the nearest enclosing ``article`` element if there is one. Otherwise use the smallest
        subtree that also covers the title and continuations, excluding unrelated sibling sections.
        """
        if articles := [idx for idx in main_path if self._nodes[idx].tag == "article"]:
            return self._with_descendants({articles[-1]})
        child_on_path = dict(zip(main_path[1:], main_path))
        siblings = {
            i for i, n in enumerate(self._nodes) if child_on_path.get(n.parent, i) != i
        }
        continuations = {
            i
            for i in siblings
            if self._continues(i, child_on_path[self._nodes[i].parent])
        }
        wrapper = next(
            i
            for i in main_path
            if not i or self._nodes[i].tag in (*_SECTION_TAGS, "main", "td")
        )
        common_ancestor = [idx for idx in main_path if idx in title_path][:1]
        root = min(
            [
                wrapper,
                *common_ancestor,
                *(self._nodes[idx].parent for idx in continuations),
            ]
        )
        unrelated = {
            i
            for i in siblings - continuations
            if self._nodes[i].tag in _SECTION_TAGS and i not in title_path
        }
        return self._with_descendants({root}) - self._with_descendants(unrelated)

    def _continues(self, idx: int, sibling: int) -> bool:
        """Return whether a node continues its sibling. Generic wrappers need substantial text."""
        node = self._nodes[idx]
        is_distinctive = node.names or node.tag not in ("div", *_TABLE_TAGS)
        has_text = 4 * self._claim(idx) > self._claim(sibling) > 0
        both_leaves = not node.child_labels and not self._nodes[sibling].child_labels
        return node.label == self._nodes[sibling].label and (
            is_distinctive or has_text or both_leaves
        )

    def _appendices(
        self, main_idx: int, region: set[int], threshold: float
    ) -> set[int]:
        """Find containers after the main text with template text and subsections, e.g. comments."""
        reversed_containers = (block.container for block in reversed(self._blocks))
        trailing = region.intersection(
            takewhile(lambda idx: idx != main_idx, reversed_containers)
        )
        section_parents = {
            self._nodes[i].parent for i in region if self._nodes[i].tag in _SECTION_TAGS
        }
        min_pages = self._n_pages(main_idx)
        return {
            i
            for i in trailing & section_parents
            if self._entropy(i, "of_block", min_pages) < threshold
        }

    def _is_menu(self, idx: int) -> bool:
        return self._linked[idx] > _MAX_LINK_DENSITY * self._chars[idx]

    def _branch_sums(self, node_counts: Counter) -> Counter:
        sums = node_counts.copy()
        for idx in range(len(self._nodes) - 1, 0, -1):
            sums[self._nodes[idx].parent] += sums[idx]
        return sums

    def _with_descendants(self, roots: set[int]) -> set[int]:
        indices = set(roots)
        for idx, node in enumerate(self._nodes):
            if node.parent in indices:
                indices.add(idx)
        return indices

    def _path_to(self, idx: int) -> list[int]:
        """Return the indices of a container and its ancestors, ending at the root."""
        path = [idx]
        while path[-1]:
            path.append(self._nodes[path[-1]].parent)
        return path


def _is_header(node: Container) -> bool:
    return node.tag == "header" or _BOILERPLATE_NAMES.intersection(node.names) == {
        "header"
    }
