"""Select a page's main content blocks, based on how often each block repeats across its host.

Repetition is the primary signal: the main content is the region with the most unique text. Markup identifies the
boilerplate that repetition cannot, such as comments, rotating adverts and anything on a single-page host. A region
that is marked as boilerplate but contains the main content is treated as a wrapper, and is not discarded.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence

from carbontally.llm.html_blocks import (
    ARTICLE,
    ASIDE,
    HEADING_TAGS,
    LAYOUT,
    MAIN,
    PAGE,
    Block,
    Page,
)

# Repetition levels of a block within its host, and the per-character weight of each level.
UNIQUE, REPEATED, WIDESPREAD, SITE_WIDE = range(4)
_REGION_WEIGHTS = (1, 1 / 4, 1 / 16, 1 / 256)
MIN_PAGES = 3
# Minimum count and fraction of the host's distinct pages that a block must appear on, for each level above UNIQUE.
_SUPPORT_THRESHOLDS = [(MIN_PAGES, 0.0), (5, 0.1), (5, 0.9)]
# Score multiplier applied for each content signal: a headline, <main> and <article>.
_SIGN = 8
_MARKED = 1 / 4
_HEADLINE = -1
_MIN_ARTICLE_WORDS = 25


def _is_headline(block: Block, repeat_level: int) -> bool:
    return block.markup.partition(".")[0] == "h1" and repeat_level < WIDESPREAD


class _ContentSelector:
    """Scores a page's regions by their text length, discounted for repetition."""

    def __init__(self, page: Page, repeat_levels: Sequence[int]):
        self.regions = page.regions
        self.weights = [0.0] * len(page.regions)
        self.has_headline = [False] * len(page.regions)
        for block, repeat_level in zip(page.blocks, repeat_levels):
            self.has_headline[block.region] |= _is_headline(block, repeat_level)
            if (
                not block.is_links
                and block.markup.partition(".")[0] not in HEADING_TAGS
            ):
                self.weights[block.region] += (
                    len(block.text) * _REGION_WEIGHTS[repeat_level]
                )

    def _wrappers(self) -> set[str]:
        """Return the markup of the LAYOUT and ASIDE regions that wrap the main content.

        A scope is one such region, excluding any others nested in it.
        """
        scopes = []
        weights = defaultdict(float)
        signals = defaultdict(set)
        is_aside = []
        for index, region in enumerate(self.regions):
            scope = scopes[region.parent] if region.kind in (MAIN, ARTICLE) else index
            scopes.append(scope)
            is_aside.append(
                region.kind == ASIDE or region.kind != PAGE and is_aside[region.parent]
            )
            weights[scope] += self.weights[index]
            signals[scope] |= {region.kind} & {MAIN, ARTICLE} | (
                {_HEADLINE} if self.has_headline[index] else set()
            )

        def score_scope(scope: int) -> float:
            if scope == 0:
                return (weights[0] + 1) * _SIGN ** len(signals[0])
            # Comments and teasers also use <article>, so that signal only counts when the page has nothing else.
            is_boilerplate = is_aside[scope] and not (
                signals[scope] - {ARTICLE}
                if weights[0] or signals[0]
                else signals[scope]
            )
            return (
                0
                if is_boilerplate
                else weights[scope] * _MARKED * _SIGN ** len(signals[scope])
            )

        index = max(list(weights), key=score_scope)
        wrappers = set()
        while index:
            wrappers.add(self.regions[index].markup)
            index = self.regions[index].parent
        return wrappers

    def parts(self) -> list[int | None]:
        """Map each region to its content container (the page, <main> or an article), or to None if it is boilerplate."""
        wrappers, containers = self._wrappers(), [0]
        for index, region in enumerate(self.regions[1:], 1):
            if region.kind in (LAYOUT, ASIDE):
                containers.append(
                    containers[region.parent] if region.markup in wrappers else None
                )
            else:
                containers.append(None if containers[region.parent] is None else index)
        return containers

    def chosen(self, containers: list[int | None]) -> tuple[set[int], set[int]]:
        """Return the containers that hold the main content, and their unselected ancestors.

        Traverse top-down, scoring each container's own text against its children. If it wins, the children are treated
        as teasers or comments. Otherwise descend into every child scoring near the best, such as the posts of a thread.
        """
        own_weights = defaultdict(float)
        has_headline = defaultdict(bool)
        children = defaultdict(list)
        for index, container in enumerate(containers):
            own_weights[container] += self.weights[index]
            has_headline[container] |= self.has_headline[index]
            if container == index > 0:
                children[containers[self.regions[index].parent]].append(index)
        subtree_weights = dict(own_weights)
        subtree_has_headline = dict(has_headline)
        for container in sorted(children, reverse=True):
            subtree_weights[container] += sum(
                subtree_weights[child] for child in children[container]
            )
            subtree_has_headline[container] |= any(
                subtree_has_headline[child] for child in children[container]
            )

        selected, ancestors, stack = set(), set(), [0]
        while stack:
            container = stack.pop()
            scores = {
                child: 2
                * (subtree_weights[child] + 1)
                * _SIGN ** subtree_has_headline[child]
                for child in children[container]
            }
            if own_weights[container] * _SIGN ** has_headline[container] >= sum(
                scores.values()
            ):
                selected.add(container)
                stack += [
                    child
                    for child in children[container]
                    if subtree_weights[child] > own_weights[container]
                ]
            else:
                ancestors.add(container)
                min_score = max(scores.values()) / 4
                stack += [
                    child for child, score in scores.items() if score >= min_score
                ]
        return selected, ancestors


def select_main_blocks(
    page: Page, supports: Sequence[int] | None = None, host_pages: int = 1
) -> list[int]:
    """Return the indices of the blocks to keep. ``supports`` gives how many of the ``host_pages`` contain each block.

    Outside an article, all repeated blocks are dropped. Articles quote each other and get republished, so they lose
    only site-wide blocks. A page that would lose most of its text is treated as a near-duplicate of other pages: it
    keeps the shared body text and any similarly rare blocks. Outside <main> and articles, a block only qualifies as
    body text if it is long and not site-wide.
    """
    supports = supports or [1] * len(page.blocks)
    thresholds = [
        max(min_pages, min_fraction * host_pages)
        for min_pages, min_fraction in _SUPPORT_THRESHOLDS
    ]
    repeat_levels = [bisect_right(thresholds, support) for support in supports]
    selector = _ContentSelector(page, repeat_levels)
    containers = selector.parts()
    selected, ancestors = selector.chosen(containers)
    kind = max(page.regions[container].kind for container in selected)

    def is_main_content(block: Block, repeat_level: int) -> bool:
        container = containers[block.region]
        if container in selected:
            return page.regions[container].kind == ARTICLE or not block.is_links
        return container in ancestors and _is_headline(block, repeat_level)

    word_counts = {
        i: block.text.count(" ") + 1
        for i, block in enumerate(page.blocks)
        if is_main_content(block, repeat_levels[i])
    }
    main_indices = [
        i
        for i in word_counts
        if repeat_levels[i] <= (WIDESPREAD if kind == ARTICLE else UNIQUE)
    ]
    body_candidates = sorted(word_counts.keys() - main_indices)
    if kind == PAGE:
        body_candidates = [
            i
            for i in body_candidates
            if word_counts[i] >= _MIN_ARTICLE_WORDS and repeat_levels[i] < SITE_WIDE
        ]
    if not body_candidates:
        return main_indices
    body_index = max(
        body_candidates,
        key=lambda i: word_counts[i] * _REGION_WEIGHTS[repeat_levels[i]],
    )
    max_support = 2 * supports[body_index]
    max_level = max(repeat_levels[body_index], WIDESPREAD)
    fallback_indices = [
        i
        for i in word_counts
        if supports[i] <= max_support and repeat_levels[i] <= max_level
    ]
    is_near_duplicate = sum(map(word_counts.get, fallback_indices)) > (
        2 if kind == ARTICLE else 3
    ) * sum(map(word_counts.get, main_indices))
    return fallback_indices if is_near_duplicate else main_indices
