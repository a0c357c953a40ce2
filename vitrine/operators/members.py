"""Maintain each cluster's member: the representative image nearest to its centre.

The *state* has one row per cluster: ``keyword``, ``batch_version``, ``cluster_index``, the packed ``centre``
and ``member``, ``member_id``, and ``member_emitted_at``, which is null unless the member came from the stream.
The member is the minimum under a total order (distance, then time, then id), so it is independent of
event order, micro-batch boundaries and duplicate events.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.codec import pack
from vitrine.functions.vectors import squared_distance
from vitrine.operators.nearest import assign
from vitrine.operators.ranking import first_per_key, running_min

STATE_KEY = ["keyword", "batch_version", "cluster_index"]
CANDIDATE_COLUMNS = ["squared_distance", "emitted_at", "id"]


def label_events(events: DataFrame, state: DataFrame) -> DataFrame:
    """Assign each event to its nearest cluster in the state, also matching on ``batch_version`` if present."""
    join_keys = [key for key in ("keyword", "batch_version") if key in events.columns]
    centres = state.select(
        *join_keys,
        F.struct("cluster_index", "batch_version").alias("cluster_id"),
        "centre",
    )
    return assign(events, centres, join_keys, keep_vector=True).select(
        "keyword", "cluster_id.*", *CANDIDATE_COLUMNS, "vector"
    )


def update_nearest_members(state: DataFrame, labelled_events: DataFrame) -> DataFrame:
    """Set each cluster's member to its best labelled event if the current member is missing or ranks after it."""
    best_candidates = first_per_key(labelled_events, STATE_KEY, CANDIDATE_COLUMNS)
    current_member = F.struct(
        squared_distance("member", "centre").alias("squared_distance"),
        F.col("member_emitted_at").alias("emitted_at"),
        F.col("member_id").alias("id"),
    )
    should_replace = F.col("id").isNotNull() & (
        F.isnull("member") | (F.struct(*CANDIDATE_COLUMNS) < current_member)
    )
    joined = state.join(best_candidates, STATE_KEY, "left").withColumn(
        "_wins", should_replace
    )
    new_values = {
        "member_id": F.col("id"),
        "member": pack("vector"),
        "member_emitted_at": F.col("emitted_at"),
    }
    updates = {
        name: F.when(F.col("_wins"), value).otherwise(F.col(name))
        for name, value in new_values.items()
    }
    return joined.withColumns(updates).select(state.columns)


def with_member_distance(state: DataFrame) -> DataFrame:
    """Add the member's ``distance`` and ``from_snapshot`` (true if not streamed). Both are null without a member."""
    return state.withColumns(
        {
            "distance": F.sqrt(squared_distance("member", "centre")),
            "from_snapshot": F.when(
                F.col("member").isNotNull(), F.isnull("member_emitted_at")
            ),
        }
    )


def as_candidates(state: DataFrame) -> DataFrame:
    """Convert the current members to candidate rows that can be compared with labelled events."""
    return state.filter(F.col("member").isNotNull()).select(
        *STATE_KEY,
        squared_distance("member", "centre").alias("squared_distance"),
        F.col("member_emitted_at").alias("emitted_at"),
        F.col("member_id").alias("id"),
    )


def find_member_changes(candidates: DataFrame) -> DataFrame:
    """Return the candidates strictly nearer than all earlier ones, each with the ``previous_id`` it replaced.

    A rejected candidate can never qualify later, so the result can replace the full candidate history.
    """
    candidates = candidates.select(*STATE_KEY, *CANDIDATE_COLUMNS).distinct()
    with_running_min = running_min(
        candidates, STATE_KEY, ["emitted_at", "id"], F.struct(*CANDIDATE_COLUMNS)
    )
    changes = with_running_min.filter(
        "before IS NULL OR squared_distance < before.squared_distance"
    )
    return changes.select(
        *STATE_KEY, *CANDIDATE_COLUMNS, F.col("before.id").alias("previous_id")
    )
