"""Banded local alignment of word sequences (Smith and Waterman, 1981), vectorised across bands."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from vitrine.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

MATCH, MISMATCH, GAP = 2, -1, -1
# Target number of score matrix rows (one per template word) held in memory. A single band may exceed it.
ROWS_PER_BATCH = 1 << 16
# Padding sentinel for positions beyond either end of a text.
OUT_OF_BOUNDS = np.iinfo(np.int32).min


class Band(NamedTuple):
    """Word id sequences to align. Template word i can match text words within ``reach`` of ``i + diagonal``."""

    template: Sequence[int]
    text: Sequence[int]
    diagonal: int
    reach: int


class Match(NamedTuple):
    """An alignment's score and the ordered match positions in the template (``matched``) and text (``places``)."""

    score: int
    matched: tuple[int, ...]
    places: tuple[int, ...]


def align(bands: Sequence[Band]) -> list[Match | None]:
    """Return the best local alignment within each band, or None for a band with no matching words."""
    matches, pending, num_rows = [None] * len(bands), [], 0
    for count, band_index in enumerate(
        sorted(range(len(bands)), key=lambda i: -len(bands[i].template)), 1
    ):
        pending.append(band_index)
        if (
            num_rows := num_rows + len(bands[band_index].template)
        ) >= ROWS_PER_BATCH or count == len(bands):
            for result_index, match in zip(
                pending, _align_batch([bands[i] for i in pending])
            ):
                matches[result_index] = match
            pending, num_rows = [], 0
    return matches


def _align_batch(bands: Sequence[Band]) -> Iterator[Match | None]:
    """Align bands sorted longest first, filling row i of every band in one step. Rows have one cell per diagonal."""
    reaches, lengths = np.array([(band.reach, len(band.template)) for band in bands]).T
    max_reach = int(reaches.max())
    counts = np.searchsorted(-lengths, -np.arange(lengths[0]))
    starts = lengths_to_offsets(counts)
    row_indices = parent_indices(counts)
    band_indices = concat_ranges(0, counts)
    columns = np.arange(2 * max_reach + 1, dtype=np.int32)

    texts = np.array(
        [word for band in bands for word in _pad_band_text(band, max_reach)], np.int32
    )
    windows = sliding_window_view(texts, len(columns))[
        lengths_to_offsets(lengths + 2 * max_reach)[band_indices] + row_indices
    ]
    words = np.concatenate([band.template for band in bands])[
        lengths_to_offsets(lengths)[band_indices] + row_indices
    ]
    match_scores = np.where(
        windows == words[:, None], np.int8(MATCH), np.int8(MISMATCH)
    )
    in_band = (windows != OUT_OF_BOUNDS) & (
        abs(columns - max_reach) <= reaches[band_indices, None]
    )

    # The last column stays zero and acts as padding for the outermost diagonals.
    scores = np.zeros((len(row_indices), len(columns) + 1), np.int32)
    gap_penalties = GAP * columns
    prev_scores = scores[: len(bands)]
    for start, count in zip(starts.tolist(), counts.tolist()):
        rows = slice(start, start + count)
        prev_scores = prev_scores[:count]
        cells = (
            np.maximum(
                np.maximum(
                    prev_scores[:, :-1] + match_scores[rows], prev_scores[:, 1:] + GAP
                ),
                0,
            )
            * in_band[rows]
        )
        scores[rows, :-1] = (
            np.maximum.accumulate(cells - gap_penalties, axis=1) + gap_penalties
        ) * in_band[rows]
        prev_scores = scores[rows]
    row_maxima = scores.max(axis=1)
    for i, band in enumerate(bands):
        rows = starts[: lengths[i]] + i
        yield _trace_back(
            scores,
            match_scores,
            rows[: row_maxima[rows].argmax() + 1].tolist(),
            band.diagonal - max_reach,
        )


def _pad_band_text(band: Band, reach: int) -> list[int]:
    """Return the text along the band's diagonal plus ``reach`` words on each side, padded where out of bounds."""
    start = band.diagonal - reach
    length = len(band.template) + 2 * reach
    return (
        [OUT_OF_BOUNDS] * -start
        + list(band.text[max(start, 0) :])
        + [OUT_OF_BOUNDS] * length
    )[:length]


def _trace_back(
    scores: np.ndarray, match_scores: np.ndarray, rows: list[int], first_diagonal: int
) -> Match | None:
    """Trace a band's alignment back from the highest-scoring cell in the last of ``rows``."""
    i, pairs = len(rows) - 1, []
    column = int(scores[rows[i]].argmax())
    best_score = score = scores.item(rows[i], column)
    while score:
        match_score = match_scores.item(rows[i], column)
        if score == match_score + (i and scores.item(rows[i - 1], column)):
            pairs += [(i, i + first_diagonal + column)] if match_score == MATCH else []
            i, score = i - 1, score - match_score
        elif i and score == GAP + scores.item(rows[i - 1], column + 1):
            i, column, score = i - 1, column + 1, score - GAP
        else:
            column, score = column - 1, score - GAP
    return Match(best_score, *zip(*reversed(pairs))) if pairs else None
