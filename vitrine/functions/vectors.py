"""Arithmetic on vector columns."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.kernels.distances import paired_distances
from vitrine.schemas import DOUBLE


def all_finite(vector: Column | str) -> Column:
    """Check whether the array is non-null and contains no null, NaN or infinity. Never returns null."""
    # arrays_overlap returns null, not false, when there is no match and the array contains a null.
    non_finite = F.array(F.lit(float("nan")), F.lit(float("inf")), F.lit(float("-inf")))
    return F.arrays_overlap(vector, non_finite).eqNullSafe(False)


def distance(left: Column | str, right: Column | str) -> Column:
    """Compute the Euclidean distance between two arrays."""
    squared_diffs = F.zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def divide(vector: Column | str, divisor: Column) -> Column:
    """Divide each array element by a scalar, e.g. to turn a sum into a mean."""
    return F.transform(vector, lambda value: value / divisor)


def array_argmin(values: Column | str) -> Column:
    """Return the 0-based index of an array's minimum, taking the first on ties."""
    return (F.array_position(values, F.array_min(values)) - 1).cast("int")


@F.arrow_udf(DOUBLE)
def squared_distance(left: pa.Array, right: pa.Array) -> pa.Array:
    """Compute the squared Euclidean distance between two packed vectors or arrays, or null if either is null.

    Results are bit-identical to the distances computed by the operators.
    """
    both_valid = pc.and_(left.is_valid(), right.is_valid()).to_numpy(
        zero_copy_only=False
    )
    valid_indices = np.flatnonzero(both_valid)
    sq_distances = np.zeros(len(left))
    sq_distances[valid_indices] = paired_distances(
        left, valid_indices, right, valid_indices
    )
    return pa.array(sq_distances, mask=~both_valid)
