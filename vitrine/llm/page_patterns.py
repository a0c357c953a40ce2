"""Union-free regular expressions over the tokens of web pages (Crescenzi, Mecca and Merialdo, 2001).

An expression is a sequence of tags and text slots. Each may be optional or repeated, and consecutive ones may form
a repeated group. Because tags nest, expressions are stored as trees. A page starts as an expression that matches only
itself. ``folded`` collapses its repeats, and ``merge`` generalises one expression to also match another. All tree
traversals are iterative, so pages may nest to any depth.
"""

import heapq
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby, pairwise
from operator import attrgetter

SLOT, LINK_SLOT = "#text", "#links"
# Siblings that each occur at least this many times form a repeated group even without a strict order, such as the
# paragraphs, headings and lists of a long article.
MIN_RECURRENCES = 4
# During alignment, the n-th occurrence of a symbol may only match occurrences within n +/- BAND_WIDTH on the other side.
BAND_WIDTH = 16


@dataclass(eq=False, slots=True)
class Node:
    """A tag with its children, or a text slot. Merging slots sums their ``content``.

    Adjacent siblings with the same nonzero ``group`` repeat as a unit.
    """

    label: str
    children: list["Node"] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    group: int = 0
    content: object = None
    _places: dict[str, list[int]] | None = field(default=None, init=False, repr=False)

    @property
    def tag(self) -> str:
        return self.label.partition(".")[0]

    @property
    def recurs(self) -> bool:
        return self.repeated or bool(self.group)

    def walk(self) -> Iterator["Node"]:
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack.extend(reversed(node.children))

    def slots(self) -> list["Node"]:
        return [node for node in self.walk() if node.content is not None]

    def children_like(self, others: list["Node"]) -> list["Node"]:
        """Return the children that share a label with any of ``others``.

        A cached label index avoids scanning children that came from unrelated templates.
        """
        if self._places is None:
            self._places = _places(child.label for child in self.children)
        positions = (
            i
            for label in {other.label for other in others}
            for i in self._places.get(label, ())
        )
        return [self.children[i] for i in sorted(positions)]

    def to_rows(self) -> list[tuple]:
        """Serialise the tree as one row per node in document order, with ``content`` as the last field."""
        return [
            (n.label, len(n.children), n.optional, n.repeated, n.group, n.content)
            for n in self.walk()
        ]

    @classmethod
    def from_rows(cls, rows: Sequence[Sequence], convert: Callable) -> "Node":
        stack = []
        for label, num_children, *modifiers, content in reversed(rows):
            children = [stack.pop() for _ in range(num_children)]
            stack.append(
                cls(
                    label,
                    children,
                    *modifiers,
                    None if content is None else convert(content),
                )
            )
        return stack[0]

    def __str__(self) -> str:
        texts = {}
        for node in reversed(list(self.walk())):
            runs = groupby(node.children, attrgetter("group"))
            inner = " ".join(
                ("({})+" if group else "{}").format(" ".join(map(texts.pop, run)))
                for group, run in runs
            )
            texts[node] = f"<{node.label}>{inner}</>" if inner else node.label
            texts[node] += ["", "?", "+", "*"][node.optional + 2 * node.repeated]
        return texts[self]


def folded(nodes: list[Node]) -> list[Node]:
    """Collapse repeating siblings, with a period of any length, into repeated nodes and groups."""
    if len(nodes) < 2:
        return nodes
    collapsed, outlines = [], []
    for (node_outline, _), (first, *duplicates) in groupby(
        nodes, lambda node: (outline(node), node.group)
    ):
        first.repeated |= bool(duplicates)
        _merge_node_pairs([(first, duplicate) for duplicate in duplicates])
        collapsed.append(first)
        outlines.append(node_outline)
    if len(set(outlines)) < len(outlines):
        for find_links in (_find_recurring_positions, _find_tandem_repeats):
            collapsed = _regroup_runs(
                collapsed, find_links(collapsed), pending_merges := []
            )
            _merge_node_pairs(pending_merges)
    return collapsed


def merge(ours: Node, theirs: Node) -> Node:
    """Generalise ``ours`` in place to also match everything ``theirs`` matches.

    Nodes present on only one side become optional, and nodes repeated on either side stay repeated.
    """
    _merge_node_pairs([(ours, theirs)])
    return ours


def align_nodes(
    ours: list[Node], theirs: list[Node]
) -> Iterable[tuple[Node | None, Node | None]]:
    """Align two node sequences in order, pairing each unmatched node with None."""
    if [node.label for node in ours] == [node.label for node in theirs]:
        return zip(ours, theirs)
    return _align_by_keys(ours, theirs, [outline, attrgetter("label")])


def outline(node: Node) -> tuple:
    return node.label, frozenset([child.label for child in node.children])


def _merge_node_pairs(pending_merges: list[tuple[Node, Node]]) -> None:
    while pending_merges:
        ours, theirs = pending_merges.pop()
        ours.optional |= theirs.optional
        ours.repeated |= theirs.repeated
        if ours.content is not None:
            ours.content += theirs.content
            continue
        alignment = list(align_nodes(ours.children, theirs.children))
        children = [our_child or their_child for our_child, their_child in alignment]
        for child, pair in zip(children, alignment):
            child.optional |= None in pair
        if any(None in pair or pair[0].group != pair[1].group for pair in alignment):
            _merge_groups(
                children,
                [
                    [node.group if node else 0 for node in side]
                    for side in zip(*alignment)
                ],
            )
            children = _regroup_runs(
                children, _find_recurring_positions(children), pending_merges
            )
        # Push these last so each child is merged with its match before being folded into a sibling.
        pending_merges += [pair for pair in alignment if None not in pair]
        ours.children, ours._places = children, None


def _align_by_keys(
    ours: list[Node], theirs: list[Node], keys: list[Callable]
) -> Iterator[tuple]:
    """Align nodes by the first key, then align the gaps between matches by the remaining keys.

    Unmatched nodes are interleaved by label, so expressions that merged the same templates in a different order
    still align.
    """
    if not (keys and ours and theirs):
        unmatched = [(node, None) for node in ours], [(None, node) for node in theirs]
        yield from heapq.merge(*unmatched, key=lambda pair: (pair[0] or pair[1]).label)
        return
    anchors = _longest_common_subsequence(
        list(map(keys[0], ours)), list(map(keys[0], theirs))
    )
    for (start, their_start), (end, their_end) in pairwise(
        [(-1, -1), *anchors, (len(ours), len(theirs))]
    ):
        yield from _align_by_keys(
            ours[start + 1 : end], theirs[their_start + 1 : their_end], keys[1:]
        )
        yield from zip(ours[end : end + 1], theirs[their_end : their_end + 1])


def _longest_common_subsequence(
    ours: list[Hashable], theirs: list[Hashable]
) -> list[tuple[int, int]]:
    """Return the index pairs of a longest common subsequence within ``BAND_WIDTH`` (Hunt and Szymanski, 1977)."""
    positions = _places(theirs)
    counts = Counter()
    thresholds = []
    backpointers = [None]
    for i, symbol in enumerate(ours):
        counts[symbol] += 1
        for j in reversed(
            positions[symbol][
                max(0, counts[symbol] - 1 - BAND_WIDTH) : counts[symbol] + BAND_WIDTH
            ]
        ):
            length = bisect_left(thresholds, j)
            if thresholds[length : length + 1] != [j]:
                thresholds[length : length + 1] = [j]
                backpointers[length + 1 : length + 2] = [((i, j), backpointers[length])]
    pairs, backpointer = [], backpointers[-1]
    while backpointer:
        pair, backpointer = backpointer
        pairs.append(pair)
    return pairs[::-1]


def _places(symbols: Iterable[Hashable]) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for i, symbol in enumerate(symbols):
        positions[symbol].append(i)
    return positions


def _find_recurring_positions(nodes: list[Node]) -> set[int]:
    """Return the positions of recurring nodes that directly follow another recurring node.

    A node counts as recurring if its outline is frequent or matches that of a grouped node.
    """
    if len(nodes) < MIN_RECURRENCES:
        return set()
    outlines = list(map(outline, nodes))
    counts = Counter(outlines)
    grouped_outlines = {key for key, node in zip(outlines, nodes) if node.group}
    is_recurring = [
        counts[key] >= MIN_RECURRENCES or key in grouped_outlines for key in outlines
    ]
    has_duplicate = [counts[key] > 1 for key in outlines]
    return {
        i
        for i in range(1, len(nodes))
        if is_recurring[i - 1]
        and is_recurring[i]
        and (has_duplicate[i - 1] or has_duplicate[i])
    }


def _find_tandem_repeats(nodes: list[Node]) -> set[int]:
    """Return the positions that continue a tandem repeat. Checking one position per period is sufficient."""
    outlines, links = list(map(outline, nodes)), set()
    for period in range(2, len(nodes) // 2 + 1):
        repeat_end = 0
        for i in range(period - 1, len(nodes) - period, period):
            if i >= repeat_end and outlines[i] == outlines[i + period]:
                start, end = i, i + 1
                while (
                    start > repeat_end
                    and outlines[start - 1] == outlines[start - 1 + period]
                ):
                    start -= 1
                while (
                    end + period < len(nodes)
                    and outlines[end] == outlines[end + period]
                ):
                    end += 1
                if end - start >= period:
                    repeat_end = end + period - (end - start) % period
                    links.update(range(start + 1, repeat_end))
    return links


def _iter_linked_runs(count: int, links: set[int]) -> Iterator[slice]:
    """Split ``range(count)`` into slices, starting a new slice at each position not in ``links``."""
    return (
        slice(*bounds)
        for bounds in pairwise(i for i in range(count + 1) if i not in links)
    )


def _group_links(groups: list[int]) -> set[int]:
    spans = (positions for group, positions in _places(groups).items() if group)
    return {
        i for positions in spans for i in range(positions[0] + 1, positions[-1] + 1)
    }


def _mark_ungrouped_optional(nodes: list[Node], groups: list[int]) -> None:
    """Mark nodes that fall outside any one of the existing groups as optional, before combining them into one group."""
    existing_groups = set(groups) - {0}
    for node, group in zip(nodes, groups):
        node.optional |= len(existing_groups) > (group in existing_groups)


def _merge_groups(nodes: list[Node], groups_by_side: list[list[int]]) -> None:
    """Assign the groups from both sides to the aligned nodes, merging groups that overlap."""
    for group_id, run in enumerate(
        _iter_linked_runs(len(nodes), set().union(*map(_group_links, groups_by_side))),
        1,
    ):
        for groups in groups_by_side:
            _mark_ungrouped_optional(nodes[run], groups[run])
        for node in nodes[run]:
            node.group = group_id * (run.stop - run.start > 1)


def _regroup_runs(
    nodes: list[Node], links: set[int], pending_merges: list[tuple[Node, Node]]
) -> list[Node]:
    """Collapse each linked run into one group of distinct outlines, adding duplicates to ``pending_merges``."""
    result, group_id = [], 0
    for run in _iter_linked_runs(
        len(nodes), links | _group_links([node.group for node in nodes])
    ):
        if len(run := nodes[run]) > 1:
            _mark_ungrouped_optional(run, [node.group for node in run])
            run = _collapse_to_one_period(run, pending_merges)
        group_id += len(run) > 1
        for node in run:
            node.group = group_id * (len(run) > 1)
        result += run
    return result


def _collapse_to_one_period(
    run: list[Node], pending_merges: list[tuple[Node, Node]]
) -> list[Node]:
    """Deduplicate a run by outline, keeping the first node of each.

    A new period starts wherever the outlines stop advancing in order of first occurrence.
    """
    outlines = list(map(outline, run))
    positions = _places(outlines)
    num_periods = 1 + sum(
        positions[current][0] <= positions[previous][0]
        for previous, current in pairwise(outlines)
    )
    for first, *duplicates in positions.values():
        run[first].optional |= 1 + len(duplicates) < num_periods
        run[first].repeated |= len(positions) == 1
        pending_merges += [(run[first], run[duplicate]) for duplicate in duplicates]
    return [run[indices[0]] for indices in positions.values()]
