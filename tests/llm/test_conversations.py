"""Tests for conversation repair. All chat turns and their faults are synthetic."""

import random
import re
from itertools import groupby, pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import prose, unordered, with_conflicting_columns
from vitrine.llm import turn_edits
from vitrine.llm.conversations import (
    repair_conversations,
    repair_report,
    repaired_turns,
)
from vitrine.llm.corpus import read
from vitrine.llm.queries import conversation_faults, repaired_conversations
from vitrine.llm.turn_edits import DONE, END, START, EditCosts

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["user", "assistant"]


def detect_turn_faults(turns: list[tuple]) -> list[str | None]:
    faults = []
    for i, (_, role, text) in enumerate(turns):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        checks = {
            "blank": not non_whitespace,
            "duplicate": (role, text) in [turn[1:] for turn in turns[:i]],
            "truncated": non_whitespace and non_whitespace[-1] not in ".!?",
        }
        faults.append(
            next((fault for fault, detected in checks.items() if detected), None)
        )
    return faults


def find_min_cost_repair(turns: list[tuple], faults: list[str | None]) -> tuple:
    """Return (cost, audit, turns) for the minimum-cost repair, keeping only the best edit script per last role."""

    def prune_scripts(scripts: list[tuple]) -> list[tuple]:
        best_by_last_role = {}
        for script in sorted(scripts, key=lambda script: script[:2]):
            initials = "".join(role[:1] or "?" for role, *_ in script[2])
            if re.fullmatch("s?(ua)*u?", initials):
                best_by_last_role.setdefault(initials[-1:], script)
        return list(best_by_last_role.values())

    def extend_scripts(scripts: list[tuple], edits: list[tuple]) -> list[tuple]:
        return prune_scripts(
            [
                tuple(acc + x for acc, x in zip(script, edit))
                for script in scripts
                for edit in edits
            ]
        )

    role_sequences = [
        roles for count in range(3) for roles in product(ROLES, repeat=count)
    ]
    insertions = [
        (2 * len(roles), "I" * len(roles), [(role, "", None) for role in roles])
        for roles in role_sequences
    ]
    scripts = prune_scripts(insertions)
    for (turn, role, text), fault in zip(turns, faults):
        edits, penalty = [(3, "D", [])], int(fault == "truncated")
        if fault not in ("blank", "duplicate"):
            edits += [
                (penalty, "K", [(role, text, turn)]),
                *((2 + penalty, "R", [(new_role, text, turn)]) for new_role in ROLES),
            ]
        scripts = extend_scripts(extend_scripts(scripts, edits), insertions)
    return next(
        script for script in scripts if not script[2] or script[2][-1][0][0] == "a"
    )


def brute_force_repair(rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Compute the expected repair report and repaired turns in plain Python."""
    report, repaired = [], []
    for conv_id, conv_rows in groupby(
        sorted(rows, key=lambda row: repr(row[0])), lambda row: row[0]
    ):
        turns = [(turn, role or "", text or "") for _, turn, role, text in conv_rows]
        turns.sort(
            key=lambda turn: (
                turn[0] is not None,
                turn[0],
                turn[1].encode(),
                turn[2].encode(),
            )
        )
        faults = detect_turn_faults(turns)
        turn_numbers = {turn for turn, *_ in turns} - {None}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        invalid_transitions = sum(
            prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(turns)
        )
        cost, audit, output_turns = find_min_cost_repair(turns, faults)
        fault_counts = map(faults.count, ["blank", "duplicate", "truncated"])
        report.append(
            (
                conv_id,
                gaps if gaps < 2**63 else None,
                *fault_counts,
                invalid_transitions,
                cost,
                audit,
            )
        )
        repaired += [
            (conv_id, position, *turn) for position, turn in enumerate(output_turns)
        ]
    return unordered(report), unordered(repaired)


def make_random_conversation(
    conv_id: int | None, num_turns: int, seed: int
) -> list[tuple]:
    rng = random.Random(seed)
    roles = [*ROLES * 6, "system", "system", "tool", "User", "agent", "", None]
    endings = [".", "!", "? \n", "", ". ", "…"]

    def generate_text() -> str | None:
        text = prose(rng.randrange(2 * num_turns), 2) + rng.choice(endings)
        return rng.choice([text] * 8 + [None, "", " \t\x0b"])

    turn_numbers = [None, *range(-1, num_turns + 2)]
    return [
        (conv_id, rng.choice(turn_numbers), rng.choice(roles), generate_text())
        for _ in range(num_turns)
    ]


def repair(spark, rows, **settings) -> tuple[list[tuple], list[tuple]]:
    chunks_df = repair_conversations(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)), **settings
    )
    return unordered(repair_report(chunks_df)), unordered(repaired_turns(chunks_df))


def test_sample_repairs_match_brute_force(spark, sample_dir):
    expected = brute_force_repair(
        list(map(tuple, read(spark, sample_dir, "conversations").collect()))
    )
    actual = conversation_faults(spark, sample_dir), repaired_conversations(
        spark, sample_dir
    )
    assert tuple(map(unordered, actual)) == expected


@pytest.mark.parametrize(
    "kinds, cost, audit",
    [
        ("", 0, ""),
        ("suaua", 0, "KKKKK"),
        ("s", 3, "D"),
        ("u", 2, "KI"),
        ("U", 3, "D"),
        ("a", 2, "IK"),
        ("uu", 2, "KR"),
        ("uua", 2, "KIKK"),
        ("u-a", 3, "KDK"),
        ("uasa", 2, "KKRK"),
        ("u-", 5, "KDI"),
    ],
)
def test_repair_returns_expected_cost_and_audit(kinds, cost, audit):
    assert turn_edits.repair(kinds + END, START, DONE, EditCosts())[:2] == (cost, audit)


@given(st.text("suaoSUAO-", max_size=3), st.builds(EditCosts, *[st.integers(1, 4)] * 4))
@settings(max_examples=60, deadline=None, database=None, derandomize=True)
def test_repair_finds_min_cost_edit_script(kinds, costs):
    insertions = [
        (costs.insert * len(roles), "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]
    choices = [insertions]
    for kind in kinds:
        penalty = costs.truncated * kind.isupper()
        non_delete_edits = [
            (penalty, "K", kind.lower()),
            *((costs.rerole + penalty, "R", role) for role in "ua"),
        ]
        choices += [
            [(costs.delete, "D", ""), *non_delete_edits * (kind != "-")],
            insertions,
        ]
    columns = (zip(*edits) for edits in product(*choices))
    scripts = (
        (sum(cost), "".join(audit), "".join(roles)) for cost, audit, roles in columns
    )
    expected = min(
        script[:2] for script in scripts if re.fullmatch("(s?(ua)+)?", script[2])
    )
    assert turn_edits.repair(kinds + END, START, DONE, costs)[:2] == expected


@pytest.mark.parametrize("piece_turns", [512, 3])
def test_random_conversations_match_brute_force_for_any_chunk_size(
    spark, either_limits, piece_turns
):
    rows = [
        row for i in range(120) for row in make_random_conversation(i, 1 + i % 9, i)
    ] + make_random_conversation(None, 70, -1)
    assert repair(
        spark, rows + rows[::7], piece_turns=piece_turns
    ) == brute_force_repair(rows + rows[::7])


def test_skewed_conversation_respects_max_chunk_size(spark, tight_limits):
    rows = [(1, 5, "user", "Again.")] * 600 + [(1, 6, "assistant", "Yes.")]
    chunks_df = repair_conversations(
        spark.createDataFrame(rows, SCHEMA), piece_turns=50
    )
    assert chunks_df.selectExpr("max(size(found))").first()[0] == 50
    assert unordered(repair_report(chunks_df)) == [
        (1, 0, 0, 599, 0, 599, 3 * 599, "K" + "D" * 599 + "K")
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None, None, None),
        (2, -(2**63), "user", prose(1, 60_000) + "."),
        (2, 2**63 - 1, "assistant", "x" * 30_000 + " " * 30_000),
        (3, 0, "system", "Alone."),
        (-(2**63), 4, "assistant", "😀 \x00!"),
    ]
    assert repair(spark, rows) == brute_force_repair(rows)
    assert repair(spark, []) == ([], [])
