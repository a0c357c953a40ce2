"""Distributed k-means for groups too large for one task. Each step is one Spark pass over blocks of points.

Points are range-partitioned by key and id (the ``part`` column), packed into compressed blocks and cached,
so they are never shuffled again. Each pass sends every model to the partitions that hold its group, then
shuffles one small partial aggregate (a *report*) per partition. Models are checkpointed every few passes,
which truncates their lineage and lets an interrupted run resume.

A centroid update takes one pass. A weighted draw takes two: one sums the weights in each partition, and
the next finds the sampled point in the selected partition.
"""

import operator
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StructType

from vitrine.kernels.batches import (
    compress_block,
    decompress_block,
    find_group_starts,
    to_matrix,
    drop_null_vectors,
)
from vitrine.kernels.lloyd import DONE, DRAW, KMeans, Model, Tally
from vitrine.operators.ranking import with_range_bucket
from vitrine.operators.staging import stage
from vitrine.schemas import BINARY, DOUBLE, INT, LONG, VECTOR, struct_schema
from vitrine.session import get_partition_count
from vitrine.sinks.commits import CommitLog

# Values per block: 2 MB before compression.
BLOCK_VALUES = 1 << 18
BLOCK_ORDER = ("part", "key", "first_id")

# Location of a weighted draw: the partition, the target cumulative weight within it, and the group's total weight.
HIT_SCHEMA = struct_schema(part=INT, rest=DOUBLE, total=DOUBLE)


def fit_in_passes(
    points: DataFrame,
    count: int,
    models: DataFrame,
    settings: KMeans,
    folder: str,
    passes_per_save: int,
) -> DataFrame:
    """Fit ``models`` on ``count`` points until all are done, checkpointing to ``folder``, and return them."""
    parts = get_partition_count(points.sparkSession, count)
    blocks = split_into_blocks(points, count, parts).persist()
    try:
        state = locate_models(models.select(F.struct("*").alias("model")), blocks)
        commit_log = CommitLog(points.sparkSession, folder, state.schema)
        is_unfinished = F.col("model.step") != DONE
        num_prior_commits = len(commit_log.commits())
        while True:
            for _ in range(passes_per_save):
                state = run_pass(state, blocks, settings, parts)
            state, metrics = commit_log.write_and_count(
                state, unfinished=F.count_if(is_unfinished)
            )
            if not metrics["unfinished"]:
                return (
                    commit_log.read(commit_log.commits()[num_prior_commits:])
                    .where(~is_unfinished)
                    .select("model.*")
                )
            state = state.where(is_unfinished)
    finally:
        blocks.unpersist()


def split_into_blocks(points: DataFrame, count: int, parts: int) -> DataFrame:
    """Pack ``count`` points into sorted (``part``, ``key``, ``first_id``, ``block``) rows, partitioned by ``part``.

    The blocks are staged, so recovering from a lost executor rereads its blocks instead of re-sorting the points.
    """
    schema = struct_schema(
        part=INT,
        key=points.schema["key"].dataType,
        first_id=points.schema["id"].dataType,
        block=BINARY,
    )
    bucketed_df = with_range_bucket(points, "part", ["key", "id"], count, parts)
    blocks = (
        bucketed_df.repartitionById(parts, "part")
        .sortWithinPartitions("key", "id")
        .mapInArrow(_build_blocks, schema)
    )
    return (
        stage(blocks).repartitionById(parts, "part").sortWithinPartitions(*BLOCK_ORDER)
    )


def locate_models(models: DataFrame, blocks: DataFrame) -> DataFrame:
    """Build the initial state: each ``model`` with its group's partition range and its draw location (``hit``)."""
    partition_ranges = blocks.groupBy("key").agg(
        F.min("part").alias("first_part"), F.max("part").alias("last_part")
    )
    joined_df = models.select("model.key", "model").join(
        partition_ranges.hint("merge"), "key"
    )
    # A model with no centroids starts from its group's first point, so it can skip the weighting pass.
    hit = F.expr(
        "if(forall(model.clusters.centre, centre -> centre IS NULL), struct(first_part, 0, 1), null)"
    )
    return joined_df.select(
        "model", "first_part", "last_part", hit.cast(HIT_SCHEMA).alias("hit")
    )


def run_pass(
    state: DataFrame, blocks: DataFrame, settings: KMeans, parts: int
) -> DataFrame:
    """Advance each model one step and return the new state. Finished models pass through one partition unchanged."""
    first_part_expr = "coalesce(hit.part, first_part)"
    last_part_expr = (
        f"coalesce(hit.part, if(model.step = '{DONE}', first_part, last_part))"
    )
    partition_states = (
        state.selectExpr(
            f"explode(sequence({first_part_expr}, {last_part_expr})) AS part",
            "model.key",
            "struct(*) AS state",
        )
        .repartitionById(parts, "part")
        .groupBy("part", "key")
        .agg(F.expr("collect_list(state) AS states"))
    )
    report_schema = _report_schema(
        state.schema, blocks.schema["key"].dataType, blocks.schema["first_id"].dataType
    )
    return (
        blocks.join(partition_states.hint("shuffle_hash"), ["part", "key"])
        .sortWithinPartitions(*BLOCK_ORDER)
        .mapInArrow(
            partial(_summarise_partition, schema=to_arrow_schema(report_schema)),
            report_schema,
        )
        .repartition("key", "run")
        .sortWithinPartitions("key", "run", "part")
        .mapInArrow(
            partial(
                _advance_models, settings=settings, schema=to_arrow_schema(state.schema)
            ),
            state.schema,
        )
    )


def _build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in drop_null_vectors(batches):
        block_starts, blocks = [], []
        for start, end in pairwise([*find_group_starts(batch, ["key"]), len(batch)]):
            ids = batch["id"][start:end]
            points = to_matrix(batch["vector"][start:end])
            block_size = max(1, BLOCK_VALUES // points.shape[1])
            for offset in range(0, len(ids), block_size):
                block_starts.append(start + offset)
                blocks.append(
                    compress_block(
                        ids[offset : offset + block_size],
                        points[offset : offset + block_size],
                    )
                )
        first_rows = batch.select(["part", "key", "id"]).take(block_starts)
        yield pa.record_batch(
            [*first_rows.columns, pa.array(blocks)], [*BLOCK_ORDER, "block"]
        )


class _PartitionAccumulator:
    """Aggregates one partition for one model: a tally for a centroid update, or the weight and sampled point for a draw."""

    def __init__(self, state: dict):
        self.state = state
        self.model = Model.from_row(state["model"])
        self.tally: Tally | None = None
        self.weight = 0.0
        self.drawn: dict | None = None

    def look(self, ids: pa.Array, points: np.ndarray) -> None:
        if self.model.step != DRAW:
            tally = Tally.of(ids, points, self.model.centres())
            self.tally = self.tally + tally if self.tally else tally
            return
        cumulative_weights = self.weight + self.model.running_weights(points)
        self.weight, hit = cumulative_weights[-1], self.state["hit"]
        if hit and not self.drawn and self.weight >= hit["rest"]:
            index = cumulative_weights.searchsorted(hit["rest"])
            self.drawn = {"id": ids[index].as_py(), "vector": points[index]}

    def report(self, part: int) -> dict:
        metadata = {
            "key": self.model.key,
            "run": self.model.run,
            "part": part,
            "state": self.state,
        }
        return metadata | {
            "tally": self.tally and self.tally.to_row(),
            "weight": self.weight,
            "drawn": self.drawn,
        }


def _report_schema(state: StructType, key: DataType, id_type: DataType) -> StructType:
    nearest_type = ArrayType(struct_schema(squared=DOUBLE, id=id_type))
    tally_schema = struct_schema(
        counts=ArrayType(LONG),
        costs=VECTOR,
        sums=BINARY,
        lows=BINARY,
        highs=BINARY,
        nearest=nearest_type,
    )
    point_schema = struct_schema(id=id_type, vector=VECTOR)
    return struct_schema(
        key=key,
        run=INT,
        part=INT,
        state=state,
        tally=tally_schema,
        weight=DOUBLE,
        drawn=point_schema,
    )


def _summarise_partition(
    batches: Iterator[pa.RecordBatch], *, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    reports = []
    rows = chain.from_iterable(batch.to_struct_array() for batch in batches)
    for (part, _), blocks in groupby(
        rows, key=lambda row: (row["part"].as_py(), row["key"].as_py())
    ):
        first_row = next(blocks)
        accumulators = [
            _PartitionAccumulator(state) for state in first_row["states"].as_py()
        ]
        if active := [acc for acc in accumulators if acc.model.step != DONE]:
            for row in chain([first_row], blocks):
                block = decompress_block(row["block"].as_buffer())
                for acc in active:
                    acc.look(*block)
        reports += [acc.report(part) for acc in accumulators]
    yield pa.RecordBatch.from_pylist(reports, schema)


def _advance_models(
    batches: Iterator[pa.RecordBatch], *, settings: KMeans, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    reports_by_model = groupby(
        chain.from_iterable(batch.to_pylist() for batch in batches),
        operator.itemgetter("key", "run"),
    )
    states = [
        state
        for _, reports in reports_by_model
        for state in _advance_model(reports, settings)
    ]
    yield pa.RecordBatch.from_pylist(states, schema)


def _advance_model(reports: Iterator[dict], settings: KMeans) -> list[dict]:
    """Compute a model's next states from its reports, which must be sorted by partition."""
    first_report = next(reports)
    state, reports = first_report["state"], chain([first_report], reports)
    model, hit = Model.from_row(state["model"]), None
    if model.step == DONE:
        return [state]
    if model.step != DRAW:
        model.move(
            reduce(
                operator.add, (Tally.from_row(report["tally"]) for report in reports)
            ),
            settings,
        )
    elif state["hit"] is None:
        hit = _locate_weighted_draw(
            map(operator.itemgetter("part", "weight"), reports), model.factor(settings)
        )
    else:
        model.place(
            first_report["drawn"]["id"],
            np.array(first_report["drawn"]["vector"]),
            state["hit"]["total"],
            settings,
        )
    return [
        state | {"model": next_model.to_row(), "hit": hit}
        for next_model in (model, *model.successors(settings))
    ]


def _locate_weighted_draw(
    partition_weights: Iterable[tuple[int, float]], fraction: float
) -> dict:
    parts, weights = zip(*partition_weights)
    cumulative = np.cumsum(weights)
    target = fraction * cumulative[-1]
    index = cumulative.searchsorted(target)
    return {
        "part": parts[index],
        "rest": min(target - (cumulative[index - 1] if index else 0), weights[index]),
        "total": cumulative[-1],
    }
