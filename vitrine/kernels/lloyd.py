"""K-means for a single group, implemented as steps that process one block of points at a time.

A *draw* step samples a centre weighted by squared distance (k-means++) and a *move* step is one Lloyd iteration.
Both only need statistics that can be merged across blocks, so a group can span one task or thousands.
"""

import hashlib
from dataclasses import dataclass, field, replace
from typing import Any

import numpy as np
import pyarrow as pa

from vitrine.kernels.batches import PACKED_DTYPE
from vitrine.kernels.distances import squared_row_norms, distances_to_centres

TOLERANCE = 0.001
# Fractions of the total weight for deterministic sampling: reseeding an empty cluster, and the second and third seeds.
DEFAULT_FACTOR = 0.37
SEEDING_FACTORS = (0.37, 0.73)

# A model's possible next steps. SCORE finds each centre's nearest point after the final centre update.
DRAW = "draw"
MOVE = "move"
SCORE = "score"
DONE = "done"

LARGEST = np.finfo(np.float64).max


@dataclass(frozen=True)
class KMeans:
    """Settings for grouped k-means.

    Attributes:
        k: Number of clusters per group, capped at the group's number of distinct points.
        max_iterations: Maximum number of Lloyd iterations. If 0, centres are only initialised.
        tolerance: A group has converged when no cluster is empty and every centre moves less than this distance.
        factors: Sampling positions, as fractions of the total weight in (0, 1]; the last one repeats.
            If empty, each position is derived from a hash of the seed, group, run and draw number.
        runs: Number of independent initialisations per group. All runs share the same passes over the points.
        grow_to: After convergence, continue as the next run with one more centre, up to this many centres.
        min_gain: Stop early once an iteration would reduce the cost by no more than this fraction.
        apply_last_move: Report the centres after the final, below-tolerance update instead of before it.
            Cardinalities always reflect the assignments before that update.
    """

    k: int = 3
    max_iterations: int = 100_000
    tolerance: float = TOLERANCE
    factors: tuple[float, ...] = ()
    seed: int = 0
    runs: int = 1
    grow_to: int = 0
    min_gain: float = 0.0
    apply_last_move: bool = False

    def __post_init__(self):
        if self.k < 1 or self.runs < 1 or self.max_iterations < 0:
            raise ValueError(
                "k and runs must be positive, and max_iterations not negative"
            )
        if not all(0 < factor <= 1 for factor in self.factors):
            raise ValueError("a draw factor must be above 0 and at most 1")
        if self.runs > 1 and self.grow_to:
            raise ValueError("runs and grow_to both number the runs; use one of them")


@dataclass
class Tally:
    """Partial aggregates over a subset of a group's points. Every field has one entry per centre.

    ``lows`` and ``highs`` bound a cluster's points. The bounds are tight when those points may all be identical.
    """

    counts: np.ndarray
    costs: np.ndarray
    sums: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    nearest: list[tuple[float, Any]]

    @classmethod
    def of(cls, ids: pa.Array, points: np.ndarray, centres: np.ndarray) -> "Tally":
        """Aggregate a block of points, which must be sorted by id."""
        sq_distances = distances_to_centres(points, centres)
        point_costs = sq_distances.min(axis=0)
        is_member = sq_distances.argmin(axis=0) == np.arange(len(centres))[:, None]
        lows = np.full(centres.shape, -LARGEST)
        highs = np.full(centres.shape, LARGEST)
        has_distinct_costs = (
            is_member & (point_costs != point_costs[is_member.argmax(axis=1), None])
        ).any(axis=1)
        for i in np.flatnonzero(~has_distinct_costs):
            members = points[is_member[i]]
            lows[i], highs[i] = members.min(axis=0, initial=LARGEST), members.max(
                axis=0, initial=-LARGEST
            )
        nearest = [
            (float(sq_distances[i, row]), ids[row].as_py())
            for i, row in enumerate(sq_distances.argmin(axis=1))
        ]
        costs = np.where(is_member, point_costs, 0).sum(axis=1)
        return cls(
            is_member.sum(axis=1),
            costs,
            is_member.astype(float) @ points,
            lows,
            highs,
            nearest,
        )

    @classmethod
    def from_row(cls, row: dict) -> "Tally":
        matrices = (
            np.frombuffer(row[name]).reshape(len(row["counts"]), -1)
            for name in ("sums", "lows", "highs")
        )
        nearest = [(point["squared"], point["id"]) for point in row["nearest"]]
        return cls(np.array(row["counts"]), np.array(row["costs"]), *matrices, nearest)

    def to_row(self) -> dict:
        return vars(self) | {
            name: getattr(self, name).tobytes() for name in ("sums", "lows", "highs")
        }

    def __add__(self, other: "Tally") -> "Tally":
        return Tally(
            self.counts + other.counts,
            self.costs + other.costs,
            self.sums + other.sums,
            np.minimum(self.lows, other.lows),
            np.maximum(self.highs, other.highs),
            list(map(min, self.nearest, other.nearest)),
        )

    def means(self) -> np.ndarray:
        """Return cluster means clipped to the bounds, so they are exact for identical points and finite on overflow."""
        return np.fmin(
            np.fmax(self.sums / np.maximum(self.counts, 1)[:, None], self.lows),
            self.highs,
        )


@dataclass
class Cluster:
    """The state of one cluster. A cluster with no centre is waiting to be seeded by a draw step."""

    cluster_id: int
    centre: bytes | None = None
    cardinality: int = 0
    cost: float | None = None
    nearest_squared: float | None = None
    nearest_id: Any = None
    seed_id: Any = None
    seed_weight: float | None = None


@dataclass
class Model:
    """The state of one run on one group. ``digest`` identifies its input points and initialisation."""

    key: Any
    run: int
    step: str
    clusters: list[Cluster]
    previous: list[Cluster] = field(default_factory=list)
    iterations: int = 0
    draws: int = 0
    digest: int = 0

    @classmethod
    def from_row(cls, row: dict) -> "Model":
        return cls(
            **row
            | {
                name: [Cluster(**fields) for fields in row[name]]
                for name in ("clusters", "previous")
            }
        )

    def to_row(self) -> dict:
        return vars(self) | {
            name: list(map(vars, getattr(self, name)))
            for name in ("clusters", "previous")
        }

    def placed(self) -> list[Cluster]:
        return [cluster for cluster in self.clusters if cluster.centre is not None]

    def centres(self) -> np.ndarray:
        return np.array(
            [np.frombuffer(cluster.centre, PACKED_DTYPE) for cluster in self.placed()],
            np.float64,
        )

    def running_weights(self, points: np.ndarray) -> np.ndarray:
        """Return the cumulative sum of the points' squared distances to their nearest centre."""
        if not self.placed():
            return np.ones(len(points))
        return distances_to_centres(points, self.centres()).min(axis=0).cumsum()

    def factor(self, settings: KMeans) -> float:
        """Return the next sampling position as a fraction of the total weight. The first centre is the first point."""
        if not self.placed():
            return 0.0
        if settings.factors:
            return settings.factors[min(self.draws, len(settings.factors) - 1)]
        hash_input = ascii((settings.seed, self.key, self.run, self.draws)).encode()
        return (
            int.from_bytes(hashlib.blake2b(hash_input, digest_size=6).digest()) + 1
        ) / 2**48

    def place(
        self, point_id: Any, point: np.ndarray, total_weight: float, settings: KMeans
    ) -> None:
        """Seed the first unseeded cluster with ``point``, or drop all unseeded clusters if the total weight is zero."""
        if total_weight > 0:
            unseeded = next(
                cluster for cluster in self.clusters if cluster.centre is None
            )
            if self.placed():
                unseeded.seed_weight = float(total_weight)
                self.draws += 1
            unseeded.centre, unseeded.seed_id = (
                point.astype(PACKED_DTYPE).tobytes(),
                point_id,
            )
        else:
            self.clusters = self.placed()
        self._choose_step(settings)

    def move(self, tally: Tally, settings: KMeans) -> None:
        """Update the model from the aggregates over all of the group's points."""
        seeded, centres = self.placed(), self.centres()
        for i, cluster in enumerate(seeded):
            cluster.cost = float(tally.costs[i])
            cluster.nearest_squared, cluster.nearest_id = tally.nearest[i]
            if self.step == MOVE:
                cluster.cardinality = int(tally.counts[i])
        if self.step == SCORE:
            self.step = DONE
            return

        self.iterations += 1
        if self.previous and tally.costs.sum() >= (1 - settings.min_gain) * sum(
            c.cost for c in self.previous
        ):
            self.clusters, self.previous, self.step = self.previous, [], DONE
            return
        means = tally.means()
        all_non_empty = np.count_nonzero(tally.counts) == len(self.clusters)
        converged = (
            all_non_empty
            and squared_row_norms(means - centres).max() ** 0.5 < settings.tolerance
        )
        if converged and not settings.apply_last_move:
            self.step = DONE
            return

        self.previous = (
            [replace(cluster) for cluster in seeded]
            if settings.min_gain and all_non_empty
            else []
        )
        for i, cluster in enumerate(seeded):
            cluster.centre = (
                means[i].astype(PACKED_DTYPE).tobytes() if tally.counts[i] else None
            )
        self._choose_step(settings, converged)

    def successors(self, settings: KMeans) -> list["Model"]:
        """Return the next run, with one more centre, if this model has finished and can still grow."""
        num_clusters = len(self.clusters)
        if (
            self.step != DONE
            or num_clusters >= settings.grow_to
            or num_clusters < settings.k + self.run - 1
        ):
            return []
        return [
            Model(
                self.key,
                self.run + 1,
                DRAW,
                [*map(replace, self.clusters), Cluster(num_clusters + 1)],
            )
        ]

    def _choose_step(self, settings: KMeans, converged: bool = False) -> None:
        if len(self.placed()) < len(self.clusters):
            self.step = DRAW
        elif self.iterations < settings.max_iterations and not converged:
            self.step = MOVE
        else:
            self.step = SCORE if self.iterations else DONE
