"""Find the minimum-cost edits that make a conversation's roles match ``(system? (user assistant)+)?``.

Uses the lightest derivation algorithm (Knuth, 1977). An item (``EditSpan``) states that a range of turns can be
edited to move from one state of the pattern to another. Its weight is (cost, audit), where the audit is the edit
script. Single edits are axioms, and each deduction joins a repaired prefix with a span that starts where it ends.
An axiom can also represent a whole segment solved separately, which allows long conversations to be split.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

# A turn's kind is the first letter of its role (uppercase if its text is truncated) or one of these codes.
OTHER_ROLE, UNUSABLE, END = "o", "-", "$"

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, DONE = range(5)
# Maps each state to the role an edit assigns in that state and the next state.
TRANSITIONS = {
    START: ("user", AFTER_USER),
    AFTER_SYSTEM: ("user", AFTER_USER),
    AFTER_USER: ("assistant", AFTER_ASSISTANT),
    AFTER_ASSISTANT: ("user", AFTER_USER),
}

# A prefix's edit script starts with this marker, which sorts after all letters. A joined span therefore never weighs
# less than either of its parts, which lets the agenda finalise spans in weight order.
START_MARKER = "~"


class EditCosts(NamedTuple):
    """The cost of each edit, plus a penalty for a truncated turn that is not deleted. Keeping a turn is free."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


class EditSpan(NamedTuple):
    """An edit script (``audit``) over turns ``[start, end)`` that moves from state ``entry`` to state ``exit``."""

    cost: int
    audit: str
    start: int
    entry: int
    end: int
    exit: int


def find_min_cost_spans(
    axioms: Iterable[EditSpan], length: int, entry: int
) -> Iterator[EditSpan]:
    """Yield the minimum-cost span over all ``length`` turns from ``entry`` to each reachable state, in weight order."""
    agenda = [EditSpan(0, START_MARKER, 0, entry, 0, entry), *axioms]
    heapq.heapify(agenda)
    prefixes, continuations = {}, defaultdict(list)
    while agenda:
        span = heapq.heappop(agenda)
        if not span.audit.startswith(START_MARKER):
            continuations[node := (span.start, span.entry)].append(span)
            premises = [(prefixes[node], span)] if node in prefixes else []
        elif (node := (span.end, span.exit)) not in prefixes:
            prefixes[node] = span
            premises = [(span, continuation) for continuation in continuations[node]]
            if span.end == length:
                yield span._replace(audit=span.audit.removeprefix(START_MARKER))
        else:
            continue
        for prefix, suffix in premises:
            if (suffix.end, suffix.exit) not in prefixes:
                weight = prefix.cost + suffix.cost, prefix.audit + suffix.audit
                heapq.heappush(
                    agenda, EditSpan(*weight, 0, entry, suffix.end, suffix.exit)
                )


def generate_edit_axioms(kinds: str, costs: EditCosts) -> Iterator[EditSpan]:
    """Yield axioms to keep (K), rerole (R), delete (D) or insert before (I) each turn, and to end in an accepting state."""
    for position, kind in enumerate(kinds):
        truncation_penalty = costs.truncated * kind.isupper()
        for state, (role, next_state) in TRANSITIONS.items():
            yield EditSpan(costs.insert, "I", position, state, position, next_state)
            if kind == END:
                yield from (
                    [EditSpan(0, "", position, state, position + 1, DONE)]
                    if state in (START, AFTER_ASSISTANT)
                    else []
                )
                continue
            yield EditSpan(costs.delete, "D", position, state, position + 1, state)
            if kind.lower() == role[0]:
                yield EditSpan(
                    truncation_penalty, "K", position, state, position + 1, next_state
                )
            elif kind != UNUSABLE:
                yield EditSpan(
                    costs.rerole + truncation_penalty,
                    "R",
                    position,
                    state,
                    position + 1,
                    next_state,
                )
            if kind.lower() == "s" and state == START:
                yield EditSpan(
                    truncation_penalty, "K", position, state, position + 1, AFTER_SYSTEM
                )


@lru_cache(maxsize=4096)
def repair(
    kinds: str, entry: int, exit: int, costs: EditCosts
) -> tuple[int, str, list[tuple[int | None, str | None]]]:
    """Return the optimal repair's cost, its edit script, and each output turn's optional source index and new role."""
    best_span = next(
        span
        for span in find_min_cost_spans(
            generate_edit_axioms(kinds, costs), len(kinds), entry
        )
        if span.exit == exit
    )
    turns = []
    source_indices = iter(range(len(kinds)))
    state = entry
    for edit in best_span.audit:
        source_index = None if edit == "I" else next(source_indices)
        if edit != "D":
            role, next_state = TRANSITIONS[state]
            turns.append((source_index, None if edit == "K" else role))
            state = (
                AFTER_SYSTEM
                if edit == "K" and kinds[source_index].lower() == "s"
                else next_state
            )
    return best_span.cost, best_span.audit, turns


def min_cost_transitions(
    axioms: Iterable[EditSpan], length: int
) -> list[tuple[int, int, int]]:
    """Return (entry, exit, cost) for the minimum-cost span between each pair of states, sorted by edit script.

    No script is a prefix of another with the same entry state, so combining segments only needs their relative order.
    """
    axioms = list(axioms)
    spans = [
        span
        for entry in TRANSITIONS
        for span in find_min_cost_spans(axioms, length, entry)
    ]
    return [
        (span.entry, span.exit, span.cost)
        for span in sorted(spans, key=lambda span: span.audit)
    ]


def generate_segment_axioms(
    ways: Sequence[Sequence[Sequence[int]]],
) -> Iterator[EditSpan]:
    """Yield axioms for the ``min_cost_transitions`` of consecutive segments, using a rank letter as each edit script."""
    for position, transitions in enumerate(ways):
        for rank, (entry, exit, cost) in enumerate(transitions):
            yield EditSpan(
                cost, chr(ord("A") + rank), position, entry, position + 1, exit
            )


def chosen_ways(
    ways: Sequence[Sequence[Sequence[int]]], entry: int, exit: int
) -> list[Sequence[int]]:
    """Return each segment's transition on the minimum-cost path from ``entry`` to ``exit``."""
    best_span = next(
        span
        for span in find_min_cost_spans(generate_segment_axioms(ways), len(ways), entry)
        if span.exit == exit
    )
    return [
        transitions[ord(letter) - ord("A")]
        for transitions, letter in zip(ways, best_span.audit, strict=True)
    ]
