"""Repair conversation structure with minimum-cost edits (see ``turn_edits``).

Spark sorts the turns, detects faults and rebuilds the conversations. The agenda-based solver sees only one character
per turn. Conversations are processed in *pieces* of bounded length, and most fit in one piece. For longer ones, each
piece is solved for every pair of states, the results are merged hierarchically, and the chosen entry and exit states
are propagated back to each piece.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType

from vitrine.llm import turn_edits
from vitrine.llm.corpus import sanitise_text
from vitrine.llm.turn_edits import DONE, END, OTHER_ROLE, START, UNUSABLE, EditCosts
from vitrine.operators.joins import lookup_join
from vitrine.operators.ranking import running_sum
from vitrine.operators.staging import stage_with_stats, stage
from vitrine.schemas import INT, LONG, STRING, struct_schema

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = [".", "!", "?"]
# Allowed pairs of consecutive roles, identified by their initials.
VALID_ROLE_TRANSITIONS = ["su", "ua", "au"]
FAULT_TYPES = ["blank", "duplicate", "truncated"]

PIECE_KEYS = ["key", "piece"]
TURN_SORT_COLUMNS = ["turn", "role", "text"]
COST_MATRIX_TYPE = ArrayType(ArrayType(LONG))
REPAIR_TYPE = struct_schema(
    cost=LONG, audit=STRING, turns=ArrayType(struct_schema(source=INT, role=STRING))
)


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), piece_turns: int = 512
) -> DataFrame:
    """Edit each conversation, at minimum cost, into an optional system turn followed by user-assistant pairs.

    Returns one row per ``conv_id`` and ``piece`` (at most ``piece_turns`` turns) with an ``is_whole`` flag, the input
    turns and their faults (``found``), the ``cost`` and ``audit`` trail of the edits, and the ``repaired`` turns.
    Pass the result to ``repaired_turns`` or ``repair_report`` for output that is independent of ``piece_turns``.

    A turn is labelled with the first fault that applies: blank, duplicate (same role and text as an earlier turn) or
    truncated (no sentence-ending punctuation). Blank and duplicate turns are deleted. Roles are identified by their
    initial. Ties on cost are broken by the lexicographically smallest audit string.

    Turns are ordered by ``turn``, nulls first, then by role and text. A null role or text is treated as empty, and
    rows with a null ``conv_id`` form one conversation. Repeated rows count as duplicates. Texts and conversations are
    never truncated, extra columns are ignored, and empty input returns no rows.
    """
    if piece_turns < 2 or costs.insert < 1 or min(costs) < 0:
        raise ValueError(
            "a piece needs room for two turns, an insertion must cost something, and no edit may gain"
        )
    key = F.struct(F.col("conv_id").cast("long").alias("id")).alias("key")
    keyed_turns = turns.select(
        key,
        F.col("turn").cast("long"),
        *(sanitise_text(name).alias(name) for name in ("role", "text")),
    )
    long_convs = stage_with_stats(
        keyed_turns.groupBy("key").count().where(F.col("count") > piece_turns),
        most=F.max("count"),
    )
    short_conv_turns = (
        lookup_join(keyed_turns, long_convs, ["key"], "left_anti")
        if long_convs.count
        else keyed_turns
    )
    short_convs = _aggregate_turns(
        short_conv_turns.selectExpr("*", "false AS came_earlier", "true AS is_last"),
        ["key"],
    )
    pieces = short_convs.withColumns(
        {"piece": F.lit(0).cast("long"), "entry": F.lit(START), "exit": F.lit(DONE)}
    )
    if long_convs.count:
        split_pieces = stage(
            _aggregate_turns(
                _split_long_conversations(
                    lookup_join(keyed_turns, long_convs, ["key"], "left_semi"),
                    piece_turns,
                ),
                PIECE_KEYS,
            )
        )
        transitions = _apply_rowwise_udf(
            lambda kinds: turn_edits.min_cost_transitions(
                turn_edits.generate_edit_axioms(kinds, costs), len(kinds)
            ),
            COST_MATRIX_TYPE,
            "kinds",
        )
        boundary_states = _resolve_boundary_states(
            split_pieces.select(*PIECE_KEYS, transitions.alias("ways")),
            -(-long_convs.figures["most"] // piece_turns),
            piece_turns,
        )
        pieces = pieces.unionByName(
            lookup_join(split_pieces, boundary_states, PIECE_KEYS, spread_by=["piece"])
        )

    def rebuild_turn(edited_turn: Column) -> Column:
        source_turn = F.get("found", edited_turn["source"])
        role = F.coalesce(edited_turn["role"], source_turn["role"])
        text = F.coalesce(source_turn["text"], F.lit(""))
        return F.struct(
            role.alias("role"),
            text.alias("text"),
            source_turn["turn"].alias("source_turn"),
        )

    repair = _apply_rowwise_udf(
        lambda *args: turn_edits.repair(*args, costs),
        REPAIR_TYPE,
        "kinds",
        "entry",
        "exit",
    )
    return pieces.withColumn("repair", repair).select(
        F.col("key.id").alias("conv_id"),
        "piece",
        F.expr(f"piece = 0 AND exit = {DONE} AS is_whole"),
        "found",
        "repair.cost",
        "repair.audit",
        F.transform("repair.turns", rebuild_turn).alias("repaired"),
    )


def repaired_turns(pieces: DataFrame) -> DataFrame:
    """Return one row per repaired turn: ``conv_id``, 0-based ``turn``, ``role``, ``text`` and nullable ``source_turn``."""
    keyed_pieces = pieces.select(F.struct("conv_id").alias("key"), "piece", "repaired")
    with_offsets = running_sum(
        keyed_pieces, ["key"], ["piece"], F.array_size("repaired")
    )
    turns = with_offsets.select(
        "key.conv_id", "before", F.posexplode("repaired").alias("place", "new")
    )
    return turns.selectExpr("conv_id", "coalesce(before, 0) + place AS turn", "new.*")


def repair_report(pieces: DataFrame) -> DataFrame:
    """Return the fault counts, repair ``cost`` and ``audit`` trail for each ``conv_id``.

    ``gaps`` counts the missing turn numbers between the first and last turn, and is null if it overflows a long.
    ``illegal`` counts invalid role transitions between adjacent turns. The audit has one letter per edit: Keep,
    Rerole, Delete or Insert.
    """

    def count_matching(values: Column | str, predicate: Callable) -> Column:
        return F.array_size(F.filter(values, predicate))

    def count_faults(fault: str) -> Column:
        return count_matching(
            "found.fault", lambda turn_fault: turn_fault == fault
        ).alias(fault)

    def is_illegal_transition(prev_role: Column, role: Column) -> Column:
        return ~F.concat(F.substring(prev_role, 1, 1), F.substring(role, 1, 1)).isin(
            VALID_ROLE_TRANSITIONS
        )

    def lag_by_piece(column: str) -> Column:
        return F.lag(column).over(Window.partitionBy("conv_id").orderBy("piece"))

    piece_stats = pieces.select(
        *("conv_id", "piece", "cost", "audit", *map(count_faults, FAULT_TYPES)),
        count_matching(
            "found.role",
            lambda role, i: is_illegal_transition(F.get("found", i - 1)["role"], role),
        ).alias("illegal"),
        F.array_size(F.array_distinct(F.array_compact("found.turn"))).alias("numbers"),
        F.array_min("found.turn").alias("first_turn"),
        F.array_max("found.turn").alias("last_turn"),
        F.element_at("found", 1)["role"].alias("first_role"),
        F.element_at("found", -1)["role"].alias("last_role"),
    )
    boundary_checks = {
        "is_illegal": is_illegal_transition(
            lag_by_piece("last_role"), F.col("first_role")
        ),
        "shares_number": lag_by_piece("last_turn") == F.col("first_turn"),
    }
    gaps_sql = "max(CAST(last_turn AS DECIMAL(20))) - min(first_turn) + 1 - sum(numbers) + count_if(shares_number)"
    return (
        piece_stats.withColumns(boundary_checks)
        .groupBy("conv_id")
        .agg(
            F.expr(f"try_cast(coalesce({gaps_sql}, 0) AS BIGINT) AS gaps"),
            *(F.sum(fault).alias(fault) for fault in FAULT_TYPES),
            (F.sum("illegal") + F.count_if("is_illegal")).alias("illegal"),
            F.sum("cost").alias("cost"),
            F.array_join(
                F.sort_array(F.collect_list(F.struct("piece", "audit")))["audit"], ""
            ).alias("audit"),
        )
    )


def _split_long_conversations(df: DataFrame, piece_turns: int) -> DataFrame:
    """Assign each turn to a piece and flag turns whose role and text appear in an earlier piece."""
    with_row_ids = df.withColumn("row", F.monotonically_increasing_id())
    content_hash = F.unhex(
        F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    ).alias("words")
    ranked = running_sum(with_row_ids, ["key"], [*TURN_SORT_COLUMNS, "row"], F.lit(1))
    piece = F.expr(f"(through - 1) div {piece_turns} AS piece")
    is_last = F.expr("through = overall AS is_last")
    assigned = ranked.select(*df.columns, content_hash, piece, is_last)
    first_occurrences = assigned.groupBy("key", "words").agg(
        F.min("piece").alias("first")
    )
    joined = lookup_join(
        assigned, first_occurrences, ["key", "words"], spread_by=["piece"]
    )
    return joined.withColumn("came_earlier", F.col("first") < F.col("piece"))


def _aggregate_turns(df: DataFrame, keys: list[str]) -> DataFrame:
    """Group by ``keys`` and collect the sorted turns (``found``) and their ``kinds``, using a single shuffle."""
    occurrence = F.row_number().over(
        Window.partitionBy(*keys, "role", "text").orderBy("turn")
    )
    last_character = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    annotated = df.repartition(*keys).withColumns(
        {"repeat": occurrence, "last_character": last_character}
    )
    fault = (
        F.when(F.col("last_character") == "", "blank")
        .when(F.col("came_earlier") | (F.col("repeat") > 1), "duplicate")
        .when(~F.col("last_character").isin(SENTENCE_ENDS), "truncated")
    )

    def encode_kind(turn: Column) -> Column:
        initial = F.substring(turn["role"], 1, 1)
        role_code = F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER_ROLE)
        return F.when(turn["fault"].isNull(), role_code).when(
            turn["fault"] == "truncated", F.upper(role_code)
        )

    turns = F.sort_array(
        F.collect_list(F.struct(*TURN_SORT_COLUMNS, "repeat", fault.alias("fault")))
    )
    pieces = annotated.groupBy(*keys).agg(
        turns.alias("found"), F.max("is_last").alias("is_last")
    )
    end_marker = F.when(F.col("is_last"), END).otherwise("")
    kinds = F.concat(
        F.array_join(F.transform("found", encode_kind), "", UNUSABLE), end_marker
    )
    source_turns = F.transform("found", lambda turn: turn.dropFields("repeat"))
    return pieces.select(*keys, source_turns.alias("found"), kinds.alias("kinds"))


def _resolve_boundary_states(
    pieces: DataFrame, max_pieces: int, fan_in: int
) -> DataFrame:
    """Find each piece's ``entry`` and ``exit`` state in the optimal repair, given all pieces' transitions (``ways``)."""
    ordered_transitions = F.sort_array(F.collect_list(F.struct("piece", "ways")))[
        "ways"
    ].alias("parts")
    groups = stage(
        pieces.groupBy("key", F.expr(f"piece div {fan_in} AS run")).agg(
            ordered_transitions
        )
    ).toDF(*PIECE_KEYS, "parts")
    if max_pieces <= fan_in:
        groups = groups.withColumns({"entry": F.lit(START), "exit": F.lit(DONE)})
    else:
        transitions = _apply_rowwise_udf(
            lambda segments: turn_edits.min_cost_transitions(
                turn_edits.generate_segment_axioms(segments), len(segments)
            ),
            COST_MATRIX_TYPE,
            "parts",
        )
        groups = groups.join(
            _resolve_boundary_states(
                groups.select(*PIECE_KEYS, transitions.alias("ways")),
                -(-max_pieces // fan_in),
                fan_in,
            ),
            PIECE_KEYS,
        )
    best_paths = groups.select(
        *PIECE_KEYS,
        _apply_rowwise_udf(
            turn_edits.chosen_ways, COST_MATRIX_TYPE, "parts", "entry", "exit"
        ).alias("ways"),
    )
    return best_paths.select(
        *PIECE_KEYS, F.posexplode("ways").alias("place", "way")
    ).selectExpr(
        "key",
        f"piece * {fan_in} + place AS piece",
        "int(way[0]) AS entry",
        "int(way[1]) AS exit",
    )


def _apply_rowwise_udf(func: Callable, return_type: DataType, *columns: str) -> Column:
    """Apply ``func`` to each row through an Arrow UDF. Intended for small values."""

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(array.to_pylist() for array in arrays))),
            to_arrow_type(return_type),
        )

    return F.arrow_udf(apply, return_type)(*columns)
