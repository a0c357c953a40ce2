"""Classify a page's slots as article content or boilerplate using its host's wrapper (the induced page template).

Classification is based on the wrapper's statistics. Text that is identical across pages with different stories is
template text. Repeated records that start with a varying line, such as an author name, form a comment thread. The
article is the subtree with most of the remaining prose. Class names only act as weights and cannot exclude the
subtree that contains that prose.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from xxhash import xxh32_intdigest

from vitrine.llm.page_patterns import Node, align_nodes, outline
from vitrine.llm.page_reading import (
    BOILERPLATE_TAGS,
    HEADINGS,
    HIDDEN,
    HINTED,
    NAMED,
    CONTENT_TAGS,
)

# A slot with at least this fraction of its text inside links is treated as a link list.
LINK_DENSITY_THRESHOLD = 0.8
# Text outside content tags counts as a short line below LINE_CHARS, and as running text at RUNNING_CHARS or more.
LINE_CHARS, RUNNING_CHARS = 80, 300
# Share of the prose a subtree needs to be the article. TITLED_SHARE applies if it has the headline and paragraphs.
MAIN_SHARE, TITLED_SHARE = 0.6, 0.3
# Weight multipliers for prose under a headline or landmark, in repeated records, and under a boilerplate name.
LANDMARK_WEIGHT = 4.0
RECORD_WEIGHT = 0.25
NAME_WEIGHT = 0.25
CONTAINER_TAGS = {
    "article",
    "center",
    "div",
    "form",
    "main",
    "section",
    "table",
    "td",
    "tr",
}
BOX_TAGS = {"article", "div"}
LABEL_TAGS = {"caption", "dt", "td", "th", *HEADINGS}
STRIP_DIGITS_TABLE = str.maketrans("", "", "0123456789")


class Figures(NamedTuple):
    """Aggregate statistics for a slot: totals across its pages, and the min and max of three hashes.

    The hashes cover the slot's full text on a page (``text``), each block's text with digits stripped from short
    lines (``wording``), and each page's story (``story``).
    """

    pages: int
    blocks: int
    chars: int
    link_chars: int
    least_text: int
    least_wording: int
    least_story: int
    most_text: int
    most_wording: int
    most_story: int

    @classmethod
    def of(cls, blocks: list[tuple[str, int]], story_hash: int) -> "Figures":
        text = "\n".join(text for text, _ in blocks)
        normalised = (
            block.translate(STRIP_DIGITS_TABLE) if len(block) < LINE_CHARS else block
            for block, _ in blocks
        )
        block_hashes = [xxh32_intdigest(block.encode()) for block in normalised]
        text_hash = xxh32_intdigest(text.encode())
        link_chars = sum(chars + 1 for _, chars in blocks) - 1
        return cls(
            1,
            len(blocks),
            len(text),
            link_chars,
            text_hash,
            min(block_hashes),
            story_hash,
            text_hash,
            max(block_hashes),
            story_hash,
        )

    def __add__(self, other: "Figures") -> "Figures":
        sums = map(int.__add__, self[:4], other[:4])
        return Figures(
            *sums, *map(min, self[4:7], other[4:7]), *map(max, self[7:], other[7:])
        )

    @property
    def varies(self) -> bool:
        return self.least_text != self.most_text

    @property
    def fixed(self) -> bool:
        return not self.varies and self.least_story != self.most_story

    @property
    def is_links(self) -> bool:
        return self.link_chars >= LINK_DENSITY_THRESHOLD * self.chars


def classify_article_slots(layout: Node, wrapper: Node) -> list[bool]:
    """Return a flag for each slot in the layout indicating whether it belongs to the article."""
    _copy_wrapper_stats(layout, wrapper)
    page = Page(layout)
    article_slots = page.article()
    return [slot in article_slots for slot in page.slots]


class Page:
    """A layout annotated with its wrapper's statistics, with its nodes classified into sets by role."""

    def __init__(self, layout: Node):
        self.nodes = list(layout.walk())
        self.parent = {child: node for node in self.nodes for child in node.children}
        self.slots = [node for node in self.nodes if node.content is not None]
        self.in_article = self.under(
            node for node in self.nodes if node.tag == "article"
        )
        in_headings = self.under(node for node in self.nodes if node.tag in HEADINGS)
        running_text = {
            slot
            for slot in self.slots
            if slot not in in_headings and self._is_running(slot)
        }
        # If no article paragraph varies, the pages are duplicates with different titles.
        paragraphs = running_text & self.in_article
        duplicated = (
            paragraphs if all(slot.content.fixed for slot in paragraphs) else set()
        )
        self.fixed = {slot for slot in self.slots if slot.content.fixed} - duplicated
        self.headlines = self.under(
            node for node in self.nodes if node.tag == "h1"
        ).difference(self.fixed)
        self.headlines.intersection_update(self.slots)
        self.titled = self.above(self.headlines)

        excluded = [
            node
            for node in self.nodes
            if node.tag in BOILERPLATE_TAGS or node.label.endswith(HIDDEN)
        ]
        prose = (
            {slot for slot in self.slots if self._is_prose(slot)}
            - self.fixed
            - self.under(excluded)
        )
        self.threads = self.under(
            record for node in self.nodes for record in self._comments(node)
        )
        candidates = prose - self.threads
        excluded += self._ruled_out(
            candidates - in_headings,
            candidates & running_text,
            candidates & in_headings,
        )
        boilerplate = self.under(excluded)
        self.headlines -= self.under(
            node for node in excluded if "header" not in node.label
        )
        self.shown = set(self.slots) - boilerplate
        self.prose = prose - boilerplate
        self.body = (self.prose & running_text) - self.threads

    def under(self, roots: Iterable[Node]) -> set[Node]:
        """Return the given nodes and all their descendants."""
        if descendants := set(roots):
            for node in self.nodes:
                if node in descendants:
                    descendants.update(node.children)
        return descendants

    def above(self, leaves: Iterable[Node]) -> set[Node]:
        """Return the given nodes and all their ancestors."""
        ancestors = set()
        for node in leaves:
            while node and node not in ancestors:
                ancestors.add(node)
                node = self.parent.get(node)
        return ancestors

    def totals(self, values: Mapping[Node, float]) -> Counter:
        """Sum the values over each node's subtree."""
        sums = Counter(values)
        for node in self.nodes[:0:-1]:
            sums[self.parent[node]] += sums[node]
        return sums

    def article(self) -> set[Node]:
        main = self._main()
        main_nodes = self.under([main]) - self._trailing_threads(main)
        fallback_slots = [
            slot for slot in self.slots if slot.content.varies or slot in self.prose
        ]
        headlines = (
            slot
            for slot in [*filter(main_nodes.__contains__, self.slots), *fallback_slots]
            if slot in self.headlines
        )
        selected = (self.prose & main_nodes) | {next(headlines, None)} - {None}
        return selected.union(self._woven_in(selected, self.shown & main_nodes))

    def _is_running(self, slot: Node) -> bool:
        return (
            self.parent[slot].tag in CONTENT_TAGS
            or slot.content.chars >= RUNNING_CHARS * slot.content.pages
        )

    def _is_prose(self, slot: Node) -> bool:
        parent = self.parent[slot]
        return (
            parent.tag == "p"
            or parent.tag in HEADINGS
            and not parent.repeated
            or not slot.content.is_links
        )

    def _comments(self, node: Node) -> Iterator[Node]:
        """Yield the children that are comment records: a repeated multi-block container, or a group of containers."""
        for group, run in groupby(node.children, attrgetter("group")):
            run = [child for child in run if child.tag != "hr"]
            records = [
                ([child], child.children)
                for child in run
                if child.recurs and _is_box(child)
            ]
            if group and all(child.tag in BOX_TAGS for child in run):
                records.append((run, run))
            for roots, blocks in records:
                if self.titled.isdisjoint(roots) and _starts_with_varying_label(
                    [block for block in blocks if block.tag != "hr"]
                ):
                    yield from roots

    def _ruled_out(
        self, text_slots: set[Node], body_slots: set[Node], heading_slots: set[Node]
    ) -> list[Node]:
        """Return the forms and boilerplate-named nodes whose statistics do not identify them as content.

        A ``HINTED`` label that is a false positive on one node is ignored on every node.
        """
        flagged = [
            node
            for node in self.nodes
            if node.tag == "form" or node.label.endswith((NAMED, HINTED))
        ]
        if not flagged:
            return []
        unflagged_size = sum(map(_size, text_slots - self.under(flagged)))
        body_sizes = self.totals({slot: _size(slot) for slot in body_slots})
        landmarks = self.above(node for node in self.nodes if node.tag == "main")
        sections = self.above(heading_slots) | self.above(
            slot for slot in body_slots if self.parent[slot].recurs
        )

        def is_content(node: Node) -> bool:
            if node.label.endswith(HINTED):
                return node in self.titled or body_sizes[node] > (
                    0 if node in sections else unflagged_size
                )
            return body_sizes[node] * NAME_WEIGHT > (
                0 if node in self.titled else unflagged_size
            )

        retained = {node for node in flagged if node in landmarks or is_content(node)}
        false_positive_labels = {
            node.label for node in retained if node.label.endswith(HINTED)
        }
        return [
            node
            for node in flagged
            if node not in retained and node.label not in false_positive_labels
        ]

    def _weights(self) -> Counter:
        """Return each subtree's weighted prose length on an average page of the host.

        A comment thread counts as a single record.
        """
        records = (
            node for node in self.nodes if node.recurs and len(node.children) > 1
        )
        factors = [
            (LANDMARK_WEIGHT, self.in_article - self.threads),
            (
                LANDMARK_WEIGHT,
                self.under(node for node in self.nodes if node.tag == "main"),
            ),
            (
                LANDMARK_WEIGHT,
                self.under(
                    self.parent[node] for node in self._starts() if node.tag == "h1"
                ),
            ),
            (RECORD_WEIGHT, self.under(records) | self.threads),
            (
                NAME_WEIGHT,
                self.under(node for node in self.nodes if node.label.endswith(NAMED)),
            ),
        ]
        weights = {
            slot: _size(slot, per_block=slot in self.threads) for slot in self.prose
        }
        for factor, nodes in factors:
            weights |= {slot: factor * weights[slot] for slot in self.prose & nodes}
        return self.totals(weights)

    def _starts(self) -> set[Node]:
        """Return headlines and repeated paragraphs. The search for the article root stops at the parent of one."""
        return {
            node
            for node in self.above(self.prose)
            if node.tag == "h1" or node.tag == "p" and node.recurs
        }

    def _main(self) -> Node:
        """Find the article root by descending while one child dominates the weight. Ties go to the first child."""
        main = self.nodes[0]
        weights = self._weights()
        starts = self._starts()
        titled = self.titled & self.above(node for node in starts if node.tag == "p")
        while (
            main.tag != "article" and main.children and starts.isdisjoint(main.children)
        ):
            best_child = max(main.children, key=weights.__getitem__)
            min_share = (
                TITLED_SHARE
                if best_child in titled
                else 1 if best_child.group else MAIN_SHARE
            )
            if (
                best_child.tag not in CONTAINER_TAGS
                or weights[best_child] <= min_share * weights[main]
            ):
                break
            main = best_child
        return main

    def _trailing_threads(self, main: Node) -> set[Node]:
        """Return the subtrees with comment threads, headings included, that follow the last sibling with body text."""
        with_body = self.above(self.body)
        with_threads = self.above(self.threads)
        thread_roots = []
        for node in with_body & with_threads & self.under([main]):
            last_body_index = max(
                i for i, child in enumerate(node.children) if child in with_body
            )
            thread_roots += with_threads.intersection(
                node.children[last_body_index + 1 :]
            )
        return self.under(thread_roots)

    def _woven_in(self, selected: set[Node], candidates: set[Node]) -> Iterator[Node]:
        """Yield link lists embedded in the selected text, and template headings and labels that introduce part of it."""
        with_text = self.above(selected)
        article_started = False
        leading, following = set(), set()
        for node in with_text:
            positions = [
                i for i, child in enumerate(node.children) if child in with_text
            ]
            if positions:
                groups = {node.children[i].group for i in positions} - {0}
                leading.update(
                    node.children[: positions[-1]],
                    (child for child in node.children if child.group in groups),
                )
                following.update(
                    node.children[positions[0] :] if node in self.parent else ()
                )
        interleaved = self.under(leading - with_text)

        def is_embedded(slot: Node) -> bool:
            parent = self.parent[slot]
            grandparent = self.parent.get(parent, parent)
            if slot not in self.fixed:
                return (
                    parent.tag in ("li", "td")
                    and slot in interleaved
                    or parent.tag == "li"
                    and grandparent in following
                )
            is_label = parent.tag in LABEL_TAGS or grandparent.recurs
            return is_label and (
                parent in leading or grandparent.tag == "tr" and grandparent in leading
            )

        for slot in self.slots:
            article_started |= slot in selected
            if (
                slot in candidates
                and slot not in selected
                and (article_started or slot in self.in_article)
                and is_embedded(slot)
            ):
                yield slot


def _copy_wrapper_stats(layout: Node, wrapper: Node) -> None:
    """Add the wrapper's statistics to the aligned layout nodes in place.

    An unmatched node was folded into a sibling in the wrapper, so it uses that sibling's statistics.
    """
    pairs = [(layout, wrapper)]
    while pairs:
        layout_node, wrapper_node = pairs.pop()
        layout_node.repeated, layout_node.group = (
            layout_node.repeated or wrapper_node.repeated,
            wrapper_node.group or -layout_node.group,
        )
        if layout_node.content is not None:
            layout_node.content += wrapper_node.content
            continue
        candidates = wrapper_node.children_like(layout_node.children)
        alignment = [
            pair for pair in align_nodes(layout_node.children, candidates) if pair[0]
        ]
        if any(match is None for _, match in alignment):
            recurring_last = sorted(candidates, key=attrgetter("recurs"))
            lookup = {
                key: node
                for node in recurring_last
                for key in (node.label, outline(node))
            }
            alignment = [
                (node, match or lookup.get(outline(node)) or lookup.get(node.label))
                for node, match in alignment
            ]
        pairs += [pair for pair in alignment if pair[1]]


def _size(slot: Node, per_block: bool = False) -> float:
    return slot.content.chars / (
        slot.content.blocks if per_block else slot.content.pages
    )


def _is_box(node: Node) -> bool:
    """Return whether the node is a record container. A list item that only wraps a nested list does not count."""
    return (
        node.tag in BOX_TAGS
        or node.tag == "li"
        and any(child.tag in BOX_TAGS for child in node.children)
    )


def _starts_with_varying_label(blocks: list[Node]) -> bool:
    """Return whether a record starts with short lines of varying text outside content tags.

    Digits are ignored, so numbered steps do not count as varying.
    """
    for block in blocks[:-1]:
        node = block
        while node.children and node.tag not in CONTENT_TAGS:
            node = node.children[0]
        if node.content is None or _size(node, per_block=True) >= LINE_CHARS:
            return False
        if node.content.least_wording != node.content.most_wording:
            return True
    return False
