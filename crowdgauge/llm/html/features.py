"""Feature extraction for DOM nodes. All features depend only on the node's own page."""

from __future__ import annotations

from collections.abc import Iterable
from operator import attrgetter

import numpy as np

from crowdgauge.llm.arrays import counts_to_offsets, counts_to_group_ids, run_start_mask
from crowdgauge.llm.html.dom import CONTENT_HINTS, HINT_BITS, Node, parse

# Groups of tags with a similar role. Unlisted tags belong to no group.
_TAG_GROUPS = (
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "ul ol dl li dt dd",
    "table tr td th caption",
    "blockquote pre figure figcaption",
    "div",
    "section",
    "article",
    "main",
)
_GROUP_BY_TAG = {
    tag: group for group, tags in enumerate(_TAG_GROUPS) for tag in tags.split()
}
_BOILERPLATE_HINTS = ~(CONTENT_HINTS | HINT_BITS["header"])


def _title_coverage(node: Node, title: str) -> float:
    return len(node.text) / len(title) if node.text and node.text in title else 0.0


def _headline(nodes: list[Node], title: str) -> int:
    """Return the index of the text node most likely to be the headline, or 0 if there is none."""

    def score_heading(index: int) -> float:
        node = nodes[index]
        in_article = bool(node.hints_above & CONTENT_HINTS)
        in_boilerplate = (
            bool(nodes[node.noise].hints & _BOILERPLATE_HINTS)
            or node.noise > 0 == node.content
        )
        penalty = 2 * in_boilerplate + bool(node.link_chars)
        return (
            4 * _title_coverage(node, title)
            + 2 * (node.tag == "h1")
            + in_article
            - penalty
        )

    headings = (
        i for i, node in enumerate(nodes) if node.text and node.tag in ("h1", "h2")
    )
    return max(headings, key=score_heading, default=0)


class NodeBatch:
    """The nodes of several pages, flattened into one sequence for vectorized feature extraction."""

    def __init__(self, pages: Iterable[str]) -> None:
        parsed = [parse(html) for html in pages]
        self.nodes = [node for nodes, _ in parsed for node in nodes]
        sizes = np.array([len(nodes) for nodes, _ in parsed])
        self.page = counts_to_group_ids(sizes)
        self.roots = counts_to_offsets(sizes)[:-1]
        self._root, self._place = self.roots[self.page], np.arange(len(self.nodes))
        self.parent, self._end, self._noise, self._content = (
            self._root + self._field(name)
            for name in ("parent", "end", "noise", "content")
        )
        self._headline = (
            self._root + np.array([_headline(*page) for page in parsed])[self.page]
        )
        headlines = (self.nodes[index] for index in self._headline[self.roots])
        coverages = [
            _title_coverage(node, title) for node, (_, title) in zip(headlines, parsed)
        ]
        self._title_share = np.array(coverages)[self.page]
        self._chars = np.array([len(node.text) for node in self.nodes])
        self._link_chars = self._field("link_chars")
        self._text = self._below(self._chars)

    def labels(self) -> np.ndarray:
        """Return whether each node's subtree contains any text labeled as main text."""
        return self._below(self._field("is_main") * self._chars) > 0

    def features(self) -> np.ndarray:
        """Return the feature matrix, with shape (n_features, n_nodes)."""
        base_features = [*self._density(), *self._siblings()]
        ancestor_features = [
            values[ancestor]
            for ancestor in (self.parent, self.parent[self.parent])
            for values in base_features
        ]
        return np.array(
            [*base_features, *ancestor_features, *self._naming(), *self._position()],
            np.float32,
        )

    def _field(self, name: str) -> np.ndarray:
        return np.fromiter(map(attrgetter(name), self.nodes), np.int64, len(self.nodes))

    def _below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree."""
        prefix_sums = counts_to_offsets(values)
        return prefix_sums[self._end] - prefix_sums[:-1]

    def _holds(self, ancestor: np.ndarray, descendant: np.ndarray) -> np.ndarray:
        return (ancestor <= descendant) & (descendant < self._end[ancestor])

    def _density(self) -> list[np.ndarray]:
        text_len = self._text + 1
        n_text_nodes = self._below(self._chars > 0)
        n_punctuation = np.array(
            [node.text.count(".") + node.text.count(",") for node in self.nodes]
        )
        n_tags = (
            self._end
            - self._place
            - n_text_nodes
            + self._below(self._field("inline_tags"))
        )
        return [
            text_len,
            n_text_nodes,
            text_len / (n_text_nodes + 0.5),
            text_len / (n_tags + 1),
            self._below(self._link_chars) / text_len,
            self._below(n_punctuation) / text_len,
            text_len / text_len[self._root],
            text_len / text_len[self.parent],
        ]

    def _siblings(self) -> list[np.ndarray]:
        """Compute sibling features. Comments, teasers and sections repeat one tag and class."""
        group_ids: dict[tuple, int] = {}
        group = np.array(
            [
                group_ids.setdefault(
                    (parent, node.tag, node.style, bool(node.text)), len(group_ids)
                )
                for parent, node in zip(self.parent.tolist(), self.nodes)
            ]
        )
        group_size = np.bincount(group)[group]
        subtree_size = self._end - self._place
        is_child = self.parent != self._place
        n_siblings = np.bincount(self.parent, is_child)[self.parent] + 1
        max_child_len = np.ones(len(group), np.int64)
        np.maximum.at(max_child_len, self.parent, self._text * is_child)
        offsets = counts_to_offsets(self._chars)
        rel_offset = (offsets[:-1] - offsets[self.parent]) / (
            self._text[self.parent] + 1
        )
        n_repeats = group_size * (subtree_size > 3)
        group_text_ratio = np.bincount(group, self._text)[group] / (
            self._text[self._root] + 1
        )
        near_headline = np.bincount(group, self._holds(self._place, self._headline))[
            group
        ]
        rel_len = self._text / max_child_len[self.parent]
        return [
            n_siblings,
            group_size / n_siblings,
            n_repeats,
            group_text_ratio,
            near_headline,
            rel_len,
            rel_offset,
        ]

    def _naming(self) -> list[np.ndarray]:
        tag_group = np.array([_GROUP_BY_TAG.get(node.tag, -1) for node in self.nodes])
        hints = self._field("hints")
        depth = self._field("depth")
        nearest_hints = hints[self._noise] | hints[self._content]
        features = [tag_group == group_id for group_id in range(len(_TAG_GROUPS))]
        features += [
            self._chars > 0,
            hints & CONTENT_HINTS > 0,
            hints & ~CONTENT_HINTS > 0,
        ]
        features += [nearest_hints & bit > 0 for bit in HINT_BITS.values()]
        features.append(self._below(tag_group == _GROUP_BY_TAG["article"]))
        for ancestor in (self._noise, self._content):
            has_hint = ancestor != self._root
            features.append(np.where(has_hint, depth - depth[ancestor], 99))
            features.append(
                np.where(
                    has_hint, self._text[ancestor] / (self._text[self._root] + 1), 2
                )
            )
            features.append(self._holds(ancestor, self._headline))
        return [
            *features,
            np.sign(self._noise - self._content),
            depth,
            self._in_margin(),
        ]

    def _in_margin(self) -> np.ndarray:
        """Flag nodes within an element that has a boilerplate hint and excludes the headline."""
        is_boilerplate = (self._noise == self._place) & (self._place != self._root)
        starts = np.flatnonzero(
            is_boilerplate & ~self._holds(self._place, self._headline)
        )
        size = len(self.nodes) + 1
        opened, closed = (
            np.bincount(idx, minlength=size) for idx in (starts, self._end[starts])
        )
        return np.cumsum(opened - closed)[:-1] > 0

    def _position(self) -> list[np.ndarray]:
        """Compute position features relative to the headline and the element with most prose."""
        prose_chars = (self._chars - self._link_chars) * np.where(
            self._in_margin(), 0.02, 1
        )
        prose_score = np.bincount(
            self.parent[self.parent], prose_chars, len(self.nodes)
        )
        ranking = np.lexsort((-prose_score, self.page))
        densest = ranking[run_start_mask(self.page)][self.page]
        heading = self.parent[self._headline]
        section = self.parent[heading]
        features = [
            self._headline != self._root,
            np.clip(self._place - heading, -50, 50),
        ]
        for reference_node in (densest, section, self.parent[section]):
            features.append(self._holds(self._place, reference_node))
            features.append(self._holds(reference_node, self._place))
            features.append(self._place >= self._end[reference_node])
        depth = self._field("depth")
        return [
            *features,
            self._title_share,
            self._holds(section, densest),
            self._holds(self.parent[self.parent], densest),
            self._below(self._chars > 0)[section],
            depth - depth[heading],
            depth - depth[densest],
            prose_score / (prose_score[densest] + 1),
        ]
