"""Validate a job's output against its SQL statement, a brute-force reference implementation, or its invariants."""

import math

from pyspark.sql import DataFrame

from tests.support import brute_force, laws
from tests.support.building import collect_dicts
from vitrine.statements import STATEMENT_FILES, statement


def check(job: str, result_df: DataFrame, tables: brute_force.InMemoryTables) -> None:
    rows = collect_dicts(result_df)
    if job in STATEMENT_FILES:
        expected = tables.query(statement(job))
        assert result_df.columns == expected.column_names
        assert_same_rows(
            [row.values() for row in rows],
            [row.values() for row in expected.to_pylist()],
        )
    elif hasattr(brute_force, job):
        assert_same_rows(
            [row.values() for row in rows], getattr(brute_force, job)(tables)
        )
    else:
        getattr(laws, job)(rows, tables)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def _row_sort_key(row: tuple):
    """Return a sort key that orders by non-float scalar values first, since they form the row's key."""
    exact_values = [
        (value is not None, value)
        for value in row
        if not isinstance(value, (float, list, tuple))
    ]
    return exact_values, repr(
        [list(value) if isinstance(value, tuple) else value for value in row]
    )


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, (list, tuple)) and isinstance(theirs, (list, tuple)):
        return len(ours) == len(theirs) and all(map(_values_match, ours, theirs))
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
