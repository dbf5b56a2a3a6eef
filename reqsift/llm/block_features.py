"""Numeric features of HTML text blocks, used by the decision trees that classify them.

The base features are the word count and link density of each block and of the previous and next
blocks, followed by aggregates of those over its ancestor elements. Each markup hint is a separate
feature. This module only extracts features; it does not filter blocks.
"""

from collections.abc import Iterable

import numpy as np

from reqsift.llm import markup_hints
from reqsift.llm.arrays import offsets, owners
from reqsift.llm.html_blocks import (
    ITEM_TAGS,
    NO_HEADING,
    PARAGRAPH_TAGS,
    SECTION_TAGS,
    Page,
    flatten,
)
from reqsift.llm.markup_hints import CONTENT_HINTS, HINT_FLAGS, BOILERPLATE_HINTS

Features = dict[str, np.ndarray]

# Sentinel for the word share of a missing element; larger than any real share.
_MISSING_VALUE = 2.0
_NEIGHBOUR_OFFSETS = {"previous": -1, "next": 1}
# Exponent on the probability, so a short, high-confidence story outscores a long, uncertain one.
_CONFIDENCE_EXPONENT = 2
# Score a heading must exceed to be the headline; otherwise the core block is the fallback.
_NO_HEADLINE_SCORE = 0.06
_NEAR_BEST_RATIO = 0.8
_LONGEST_TITLE = 1_000


class PageLayout:
    """The concatenated blocks and elements of a batch of pages. *Plain* words are outside links.

    A block's *group* is its nearest section ancestor with more than one block, and its *box* is its
    nearest ancestor with a boilerplate hint. *Top* headings are a page's highest-ranked headings
    not followed by a link-only block. A block's *section* is the nearest enclosing group that
    starts with a heading, and its *topped* group is the nearest one containing a top heading.
    """

    def __init__(self, pages: Iterable[Page]):
        pages = [page for page in pages if page.blocks]
        self.blocks = [block for page in pages for block in page.blocks]
        self.elements = [element for page in pages for element in page.elements]
        block_counts, element_counts = (
            np.array([len(page[i]) for page in pages], int) for i in (0, 1)
        )
        self.page = owners(block_counts)
        self.element_page = owners(element_counts)
        self.page_start = offsets(block_counts)[:-1]
        self.roots = offsets(element_counts)[:-1]
        self.root = self.roots[self.page]
        self.titles = [page.title for page in pages]

        block_stats = [
            (b.words, b.link_density, b.heading_rank, b.element) for b in self.blocks
        ]
        self.words, self.link_density, self.rank, element = np.reshape(
            block_stats, (-1, 4)
        ).T
        self.plain = self.words * (1 - self.link_density)
        self.element, self.place = element.astype(int) + self.root, np.arange(
            len(self.blocks)
        )

        attrs = [
            (e.parent, e.style, e.first, e.end, e.hints, e.fields)
            for e in self.elements
        ]
        attrs = np.array(attrs, int).reshape(-1, 6).T
        self.parent, self.style = attrs[:2] + self.roots[self.element_page]
        self.first, self.end = attrs[2:4] + self.page_start[self.element_page]
        self.hints, self.fields = attrs[4:]
        is_section = np.array([e.tag in SECTION_TAGS for e in self.elements], bool)
        self.is_group = is_section & (self.end - self.first > 1)
        self.group = self._around(self.is_group)
        self.holders = {
            hint: self._around(self.hints & flag > 0)
            for hint, flag in HINT_FLAGS.items()
        }
        self.box = np.max([self.holders[hint] for hint in BOILERPLATE_HINTS], axis=0)

        text_rank = np.where(
            self._beside(self.link_density, 1) < 1, self.rank, NO_HEADING
        )
        self.top_rank = np.minimum(-self._page_max(-text_rank), NO_HEADING - 1)
        self.is_top, self.comments_cue = (
            text_rank == self.top_rank,
            self._comments_cues(),
        )

    def _around(self, mask: np.ndarray) -> np.ndarray:
        """Return each block's nearest ancestor in ``mask``, falling back to the page root."""
        ancestors = np.where(mask, np.arange(len(mask)), self.parent)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors[self.element]

    def _between(
        self, values: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        # Integer sums are exact, so earlier pages in the batch cannot affect a page's result.
        prefix_sums = offsets(np.rint(100 * values))
        return (prefix_sums[end] - prefix_sums[start]) / 100

    def _sum(self, values: np.ndarray, elements: np.ndarray | slice) -> np.ndarray:
        return self._between(values, self.first[elements], self.end[elements])

    def _share(self, elements: np.ndarray) -> np.ndarray:
        share = self._sum(self.plain, elements) / np.maximum(
            self._sum(self.plain, self.root), 1
        )
        return np.where(elements == self.root, _MISSING_VALUE, share)

    def _page_max(self, values: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(values, self.page_start)[self.page]

    def _best(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of each page's highest-scoring block, taking the first on ties."""
        return np.lexsort((-scores, self.page))[self.page_start]

    def _beside(self, values: np.ndarray, offset: int) -> np.ndarray:
        neighbour = self.place + offset
        in_bounds = (neighbour >= self.first[self.root]) & (
            neighbour < self.end[self.root]
        )
        return np.where(in_bounds, values[np.where(in_bounds, neighbour, 0)], 0)

    def _twins(self, elements: np.ndarray) -> np.ndarray:
        parent_style_keys = self.parent * len(self.parent) + self.style
        _, inverse, counts = np.unique(
            parent_style_keys, return_inverse=True, return_counts=True
        )
        return counts[inverse[elements]]

    def _described(self, prefix: str, elements: np.ndarray) -> Features:
        """Return size and structure features for the given ancestor of each block."""
        words = self._sum(self.words, elements)
        first_block = self.first[elements]
        return {
            f"{prefix}_words": words,
            f"{prefix}_words_before": self._between(
                self.plain, self.first[self.root], first_block
            ),
            f"{prefix}_opening_rank": self.rank[first_block],
            f"{prefix}_top_headings": self._sum(self.is_top, elements),
            f"{prefix}_fields": self.fields[elements] / np.maximum(words, 1),
        }

    def _comments_cues(self) -> np.ndarray:
        """Propagate a heading's cue until its section ends or an equal or higher heading starts."""
        is_large_enough = (self.end - self.first > 1) & (
            self._sum(self.words, slice(None)) > 12
        )
        ends = self.end[self._around(is_large_enough)]
        cues = np.zeros(len(self.blocks))
        next_heading = [len(self.blocks)] * NO_HEADING
        for idx in np.flatnonzero(self.rank < NO_HEADING)[::-1]:
            rank = self.blocks[idx].heading_rank
            if cue := markup_hints.comments_cue(self.blocks[idx].text):
                span = slice(idx, min(ends[idx], *next_heading[: rank + 1]))
                cues[span] = np.maximum(cues[span], cue)
            next_heading[rank] = idx
        return cues

    def own_features(self) -> Features:
        """Return the block features that do not depend on locating the page's main content."""
        features = {"words": self.words, "link_density": self.link_density}
        for side, offset in _NEIGHBOUR_OFFSETS.items():
            features[f"{side}_words"] = self._beside(self.words, offset)
            features[f"{side}_link_density"] = self._beside(self.link_density, offset)

        article = self.holders["article"]
        section = self._around(
            self.is_group & (np.append(self.rank, 0)[self.first] < NO_HEADING)
        )
        top_heading_group = self._around(
            self.is_group & (self._sum(self.is_top, slice(None)) > 0)
        )
        group_words = np.bincount(self.group, self.plain)[self.group]
        max_unboxed_words = self._page_max(group_words * (self.box == self.root))
        style_words = np.bincount(self.style[self.box], self.plain)[
            self.style[self.box]
        ]
        top_cumsum = offsets(self.is_top)
        page_words = np.maximum(self._sum(self.plain, self.root), 1)
        articles = np.bincount(self.element_page, self.hints & HINT_FLAGS["article"])
        in_title = [
            block.heading_rank < NO_HEADING
            and block.text in self.titles[page][:_LONGEST_TITLE]
            for block, page in zip(self.blocks, self.page.tolist(), strict=True)
        ]
        return features | {
            "links": np.array([block.links for block in self.blocks]),
            "group_share": group_words / np.maximum(self._page_max(group_words), 1),
            "group_share_of_unboxed": group_words
            / np.maximum(max_unboxed_words, group_words + 1),
            **self._described("group", self.group),
            "group_twins": self._twins(self.group),
            "heading_rank": self.rank,
            "section_rank": self.rank[self.first[section]] - self.top_rank,
            "section_share": self._share(section),
            **self._described("topped", top_heading_group),
            "top_headings_so_far": top_cumsum[1:] - top_cumsum[self.first[self.root]],
            "is_in_title": np.array(in_title),
            "is_paragraph": np.array(
                [block.tag in PARAGRAPH_TAGS for block in self.blocks]
            ),
            "is_item": np.array([block.tag in ITEM_TAGS for block in self.blocks]),
            "wording_cue": np.array(
                [markup_hints.wording_cue(b.text) for b in self.blocks]
            ),
            "comments_cue": self.comments_cue,
            **{
                f"{hint}_share": self._share(ancestor)
                for hint, ancestor in self.holders.items()
            },
            **{
                f"box_is_{hint}": self.hints[self.box] & HINT_FLAGS[hint] > 0
                for hint in BOILERPLATE_HINTS
            },
            "box_share": self._share(self.box),
            "box_style_share": np.where(
                self.box == self.root, _MISSING_VALUE, style_words / page_words
            ),
            **self._described("box", self.box),
            "content_inside_box": np.sign(
                np.maximum(article, self.holders["main"]) - self.box
            ),
            "article_top_headings": (article > self.root)
            * (1 + self._sum(self.is_top, article)),
            "page_has_article": articles[self.page] > 0,
        }

    def _holds(self, blocks: np.ndarray) -> np.ndarray:
        """Given one block index per page, return whether each element contains its page's block."""
        return (self.first <= blocks[self.element_page]) & (
            blocks[self.element_page] < self.end
        )

    def story_features(self, probs: np.ndarray) -> Features:
        """Return features locating each block relative to its page's main content (the story).

        ``probs`` is the first-pass probability that each block belongs to the story. The *core* is
        the block with the highest probability weighted by the words in it and its group. The
        *headline* is the heading at or before the core with the highest rank-weighted probability.
        The *sure* group is the smallest group around the core containing most words of similar
        probability, and the *headed* group also contains the headline.
        """
        weight = np.log1p(
            self.plain + np.bincount(self.group, probs * self.plain)[self.group]
        )
        confidence = probs**_CONFIDENCE_EXPONENT
        core = self._best(confidence * weight)
        is_heading = (self.rank < NO_HEADING) & (self.place <= core[self.page])
        is_core = self.place == core[self.page]
        headline = self._best(
            np.where(is_heading, confidence / self.rank, is_core * _NO_HEADLINE_SCORE)
        )
        has_core = self._holds(core)
        has_headline = self._holds(headline)

        def in_core_ancestor(elements: np.ndarray) -> np.ndarray:
            ancestor = elements[core][self.page]
            return (self.first[ancestor] <= self.place) & (
                self.place < self.end[ancestor]
            )

        is_confident = probs >= _NEAR_BEST_RATIO * probs[core][self.page]
        confident_words = self._sum(is_confident * self.plain, slice(None))
        has_majority = (
            3 * confident_words >= 2 * confident_words[self.roots][self.element_page]
        )
        headline_group = self._around(self.is_group & has_headline & has_majority)
        # A block's branch is its outermost ancestor that does not contain the core.
        branch = self._around(has_core[self.parent])
        story_styles = (
            np.bincount(self.style, has_core | has_headline, len(self.style)) > 0
        )
        core_sibling = np.full(len(self.parent), -1)
        core_path = np.flatnonzero(
            has_core & (self.parent != np.arange(len(self.parent)))
        )
        core_sibling[self.parent[core_path]] = core_path
        sibling = core_sibling[self.parent[branch]]
        outside_story = {
            hint: ~(has_core | has_headline)[idx] for hint, idx in self.holders.items()
        }
        return {
            "side_of_headline": np.sign(self.place - headline[self.page]),
            "side_of_core": np.sign(self.place - core[self.page]),
            "core_odds": probs[core][self.page].round(1),
            "headline_odds": probs[headline][self.page].round(1),
            "in_core_group": in_core_ancestor(self.group),
            "in_headed_group": in_core_ancestor(headline_group),
            "in_sure_group": in_core_ancestor(
                self._around(self.is_group & has_majority)
            ),
            "headed_group_lead": (headline - self.first[headline_group[core]])[
                self.page
            ],
            "group_holds_core": has_core[self.group],
            **{
                f"in_core_{hint}": in_core_ancestor(self.holders[hint])
                for hint in CONTENT_HINTS
            },
            **{f"{hint}_apart": mask for hint, mask in outside_story.items()},
            "box_like_story": story_styles[self.style[self.box]],
            "branch_like_core": (sibling >= 0)
            & (self.style[sibling] == self.style[branch]),
            **self._described("branch", branch),
        }


def to_feature_matrix(features: Features) -> np.ndarray:
    """Stack the features into a matrix with one row per block."""
    return np.array([*features.values()], np.float32).T


_SAMPLE_LAYOUT = PageLayout([flatten("a page")])
OWN_FEATURES = tuple(_SAMPLE_LAYOUT.own_features())
FEATURES = (*OWN_FEATURES, *_SAMPLE_LAYOUT.story_features(np.ones(1)))
