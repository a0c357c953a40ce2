"""Detect license texts using winnowing fingerprints (Schleimer, Wilkerson and Aiken, 2003) and banded alignment.

Texts are normalised to lowercase letters and digits, so matching ignores line wrapping, punctuation and comment
markers. Winnowing keeps the minimum hash in each sliding window of 8-byte k-grams. An inverted index of template
fingerprints selects candidate templates and estimates their offsets. A word-level local alignment, restricted to a
band around each offset, then gives the coverage and span. When insertions or deletions split a license across
several bands, the alignments are chained. SPDX tags identify their licenses explicitly and are parsed directly.
"""

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from vitrine.llm.alignment import GAP, MATCH, Band, Match, align
from vitrine.llm.arrays import (
    parent_indices,
    concat_ranges,
    split_batches_by_bytes,
    sliding_window_reduce,
    string_bytes,
)
from vitrine.llm.corpus import select_doc_texts
from vitrine.llm.license_templates import TAG, TEMPLATES, Template
from vitrine.schemas import DOUBLE, LONG, STRING, struct_schema

KGRAM_BYTES = 8
WINNOW_WIDTH = 8
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Fraction of a minimal match's fingerprints that must be found before a template is aligned.
MIN_CANDIDATE_FRACTION = 0.25
BAND_WORDS = 24
# Templates longer than BAND_WORDS are aligned only around seeds: runs of at least SEED_HITS fingerprint hits on one
# diagonal. A band needs BAND_HITS hits in total, which corresponds to about a dozen words.
SEED_HITS, BAND_HITS = 3, 10
# Penalty for continuing an alignment in another band at any distance, equal to a gap of one band width.
JUMP_PENALTY = GAP * BAND_WORDS
MAX_TEMPLATE_CHARS = 16 << 20
SLICE_BYTES = 256 << 10
HITS_PER_BATCH = 1 << 13

# Lowercases ASCII letters, preserves digits and non-ASCII bytes, and maps everything else to zero.
BYTE_NORMALISATION_TABLE = np.array(
    [
        byte if byte > 127 or chr(byte).isalnum() else 0
        for byte in bytes(range(256)).lower()
    ],
    np.uint8,
)
MATCH_TYPE = struct_schema(
    license=STRING, coverage=DOUBLE, start=LONG, end=LONG, kind=STRING
)

SPDX_TAG = "SPDX-License-Identifier:"
SPDX_NAME = re.compile(
    r"\b(?!(?:AND|OR|WITH)[ \t(])[A-Z0-9](?:[A-Z0-9.:-]*[A-Z0-9])?\+?",
    re.IGNORECASE | re.ASCII,
)
SPDX_TERM = rf"[ \t(]*+{SPDX_NAME.pattern}[ \t)]*+"
SPDX_EXPRESSION = re.compile(
    rf"{SPDX_TAG}({SPDX_TERM}(?:(?:AND|OR|WITH)\b{SPDX_TERM})*)", SPDX_NAME.flags
)


@dataclass
class Seed:
    """A run of fingerprint hits on one diagonal, with the template word indices of its first and last hit."""

    first: int
    last: int
    diagonal: int
    hits: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.75,
    min_words: int = 200,
) -> DataFrame:
    """Return each row's ``doc_id``, sorted distinct ``licenses``, and ``matches`` in text order.

    Each match has a ``license``, the ``coverage`` of the template's words, ``start`` and exclusive ``end`` offsets
    in code points, and the template ``kind``. Coverage refers to the full license only when the kind is ``text``.
    A match must reach ``min_coverage``, or ``min_words`` for an excerpt of a long license. Each identifier in an
    SPDX tag also counts as a match.

    Overlapping matches are resolved by alignment score, then coverage, then template order. A span includes any
    text inserted into the license. Templates are serialised in the task closure and limited to 16 million
    characters in total. No shuffle is required.

    Null and empty texts have no matches, and long texts are scanned in full. Every input row produces an output
    row, including duplicates and rows with null ids. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < sum(len(template.text) for template in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates must hold between 1 and {MAX_TEMPLATE_CHARS} characters"
        )
    index = TemplateIndex(templates)

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", SLICE_BYTES):
            matches = index.find(batch["text"], min_coverage, min_words)
            columns = {
                "doc_id": batch["doc_id"],
                "licenses": pa.array(
                    [
                        sorted({match[0] for match in doc_matches})
                        for doc_matches in matches
                    ],
                    pa.list_(pa.string()),
                ),
                "matches": pa.array(matches, pa.list_(to_arrow_type(MATCH_TYPE))),
            }
            yield pa.record_batch(columns)

    return select_doc_texts(docs).mapInArrow(
        scan_batches,
        struct_schema(
            doc_id=LONG, licenses=ArrayType(STRING), matches=ArrayType(MATCH_TYPE)
        ),
    )


class FingerprintedTexts:
    """A batch of tokenised texts with their winnowed fingerprint ``hashes`` and the start offset of each."""

    def __init__(self, texts: pa.Array):
        self.data, self.byte_bounds = string_bytes(texts)
        normalised = _normalise_bytes(self.data)
        follows_separator = np.append(True, normalised == 0)
        follows_separator[self.byte_bounds] = True
        self.byte_of_letter = np.flatnonzero(normalised)
        self.letters = normalised[self.byte_of_letter].tobytes()
        self.letter_bounds = np.append(
            np.flatnonzero(follows_separator[self.byte_of_letter]), len(self.letters)
        )
        self.word_bounds = np.searchsorted(
            self.byte_of_letter[self.letter_bounds[:-1]], self.byte_bounds
        )

        padded = self.letters.ljust(KGRAM_BYTES + WINNOW_WIDTH - 1, b"\0")
        kgram_hashes = (
            np.ndarray(len(padded) - KGRAM_BYTES + 1, "<u8", padded, strides=1)
            * HASH_MULTIPLIER
        )
        minima = sliding_window_reduce(np.minimum, kgram_hashes, WINNOW_WIDTH)
        self.places = np.flatnonzero(
            kgram_hashes
            == sliding_window_reduce(
                np.maximum, np.pad(minima, WINNOW_WIDTH - 1), WINNOW_WIDTH
            )
        )
        self.hashes = kgram_hashes[self.places]

    def locate(self, fingerprints: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the row, and the word index within that row, where each fingerprint starts."""
        word_indices = (
            np.searchsorted(
                self.letter_bounds[:-1], self.places[fingerprints], side="right"
            )
            - 1
        )
        rows = np.searchsorted(self.word_bounds, word_indices, side="right") - 1
        return rows, word_indices - self.word_bounds[rows]

    def words(self, row: int, start: int = 0, end: int | None = None) -> list[bytes]:
        bounds = self.letter_bounds[
            self.word_bounds[row] : self.word_bounds[row + 1] + 1
        ]
        starts = bounds[:-1][start:end].tolist()
        ends = bounds[1:][start:end].tolist()
        return [
            self.letters[word_start:word_end]
            for word_start, word_end in zip(starts, ends)
        ]

    def code_points(self, row: int, spans: list[tuple[int, int]]) -> list[list[int]]:
        """Convert inclusive word spans to ``[start, end)`` code point offsets in the original text."""
        letter_offsets = self.letter_bounds[
            self.word_bounds[row] + np.array(spans) + [0, 1]
        ] - [0, 1]
        text_bytes = self.data[self.byte_bounds[row] : self.byte_bounds[row + 1]]
        byte_offsets = (
            self.byte_of_letter[letter_offsets] + [0, 1] - self.byte_bounds[row]
        )
        return np.searchsorted(
            np.flatnonzero(text_bytes & 0xC0 != 0x80), byte_offsets
        ).tolist()


class TemplateIndex:
    """Tokenised templates with an inverted index from each fingerprint to its (template, word index) postings."""

    def __init__(self, templates: Sequence[Template]):
        fingerprinted = FingerprintedTexts(
            pa.array([template.text for template in templates])
        )
        self.names = [(template.license, template.kind) for template in templates]
        self.numbers: dict[bytes, int] = {}
        tokenised = [fingerprinted.words(row) for row in range(len(templates))]
        self.words = [
            [self.numbers.setdefault(word, len(self.numbers)) for word in words]
            for words in tokenised
        ]
        self.required = [_parse_required_words(template.text) for template in templates]
        if (
            min(len(b"".join(words)) for words in tokenised)
            < KGRAM_BYTES + WINNOW_WIDTH - 1
        ):
            raise ValueError(
                f"a template needs at least {KGRAM_BYTES + WINNOW_WIDTH - 1} letters or digits"
            )
        per_template = [
            FingerprintedTexts(pa.array([template.text])) for template in templates
        ]
        hashes = np.concatenate([template.hashes for template in per_template])
        order = np.argsort(hashes, kind="stable")
        counts = np.array([len(template.hashes) for template in per_template])
        self.hashes, self.starts, self.lengths = np.unique(
            hashes[order], return_index=True, return_counts=True
        )
        self.template = parent_indices(counts)[order]
        self.word = np.concatenate(
            [template.locate(slice(None))[1] for template in per_template]
        )[order]
        self.sizes = np.array(list(map(len, self.words)))
        self.needed = MIN_CANDIDATE_FRACTION * counts

    def find(
        self, texts: pa.Array, min_coverage: float, min_words: int = 200
    ) -> list[list[tuple]]:
        """Return each text's matches as tuples in ``MATCH_TYPE`` field order."""
        fingerprinted = FingerprintedTexts(texts)
        candidates = [[] for _ in range(len(texts))]
        for (row, template_id), alignments in self._aligned(fingerprinted, min_words):
            for match in [*alignments, *_chain_alignments(alignments)]:
                coverage = len(match.matched) / len(self.words[template_id])
                meets_threshold = (
                    coverage >= min_coverage or len(match.matched) >= min_words
                )
                if meets_threshold and self.required[template_id].issubset(
                    match.matched
                ):
                    candidates[row].append(
                        (-match.score, -coverage, template_id, match.places)
                    )
        results = [
            self._reported(fingerprinted, row, matches) if matches else []
            for row, matches in enumerate(candidates)
        ]
        for row in np.flatnonzero(
            pc.match_substring(texts, SPDX_TAG, ignore_case=True)
        ):
            results[row] = sorted(
                [*results[row], *_find_spdx_tags(texts[row].as_py())],
                key=lambda match: match[2],
            )
        return results

    def _aligned(
        self, texts: FingerprintedTexts, min_words: int
    ) -> Iterator[tuple[tuple[int, int], list[Match]]]:
        """Yield the alignments for each candidate (text, template) pair."""
        locations, bands = [], []
        for row, template_id, diagonals, word_indices in self._candidates(
            texts, min_words
        ):
            template_words = self.words[template_id]
            radius = min(BAND_WORDS, len(template_words) // 2)
            if len(template_words) > BAND_WORDS:
                # A band may cover only one segment of a chain, so it need not contain any required words.
                regions = _group_seeds_into_bands(diagonals, word_indices, radius)
                required_words = set()
            else:
                regions = (
                    (offset, 0, len(template_words))
                    for offset in _select_best_diagonals(
                        diagonals, radius, self.needed[template_id]
                    )
                )
                required_words = {template_words[i] for i in self.required[template_id]}
            for diagonal, template_start, template_end in regions:
                text_start, text_end = max(0, diagonal + template_start - radius), max(
                    0, diagonal + template_end + radius
                )
                text_words = [
                    self.numbers.get(word, -1)
                    for word in texts.words(row, text_start, text_end)
                ]
                if required_words.issubset(text_words):
                    locations.append((row, template_id, template_start, text_start))
                    bands.append(
                        Band(
                            template_words[template_start:template_end],
                            text_words,
                            diagonal + template_start - text_start,
                            radius,
                        )
                    )
        matches = (
            (location, match)
            for location, match in zip(locations, align(bands))
            if match
        )
        for pair, pair_matches in groupby(matches, lambda item: item[0][:2]):
            yield pair, [
                _shift_match(match, *location[2:]) for location, match in pair_matches
            ]

    def _candidates(
        self, texts: FingerprintedTexts, min_words: int
    ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield the (text, template) pairs that share enough fingerprints, with their hits sorted by diagonal.

        Each hit has a template word index and a diagonal: the word offset in the text where the template would start.
        """
        entries = np.minimum(
            np.searchsorted(self.hashes, texts.hashes), len(self.hashes) - 1
        )
        hits = np.flatnonzero(self.hashes[entries] == texts.hashes)
        batches = np.array_split(hits, len(hits) // HITS_PER_BATCH + 1)
        pair_ids, diagonals, word_indices = np.concatenate(
            [self._postings(texts, batch, entries[batch]) for batch in batches], axis=1
        )
        order = np.lexsort([word_indices, diagonals, pair_ids])
        unique_pairs, starts, counts = np.unique(
            pair_ids[order], return_index=True, return_counts=True
        )
        min_hits = self.needed * np.minimum(1, min_words / self.sizes)
        for i in np.flatnonzero(counts >= min_hits[unique_pairs % len(self.words)]):
            pair_hits = order[starts[i] : starts[i] + counts[i]]
            yield *divmod(int(unique_pairs[i]), len(self.words)), diagonals[
                pair_hits
            ], word_indices[pair_hits]

    def _postings(
        self, texts: FingerprintedTexts, hits: np.ndarray, entries: np.ndarray
    ) -> np.ndarray:
        """Return each posting's pair id, diagonal and word index, dropping non-seed hits for long templates."""
        posting_indices = concat_ranges(self.starts[entries], self.lengths[entries])
        rows, text_positions = (
            np.repeat(values, self.lengths[entries]) for values in texts.locate(hits)
        )
        word_indices = self.word[posting_indices]
        postings = np.stack(
            [
                rows * len(self.words) + self.template[posting_indices],
                text_positions - word_indices,
                word_indices,
            ]
        )
        postings = postings[:, np.lexsort(postings[::-1])]
        run_lengths = np.diff(_find_seed_bounds(postings[:2], postings[2]))
        return postings[
            :,
            (np.repeat(run_lengths, run_lengths) >= SEED_HITS)
            | (self.sizes[postings[0] % len(self.words)] <= BAND_WORDS),
        ]

    def _reported(
        self, texts: FingerprintedTexts, row: int, matches: list[tuple]
    ) -> list[tuple]:
        selected, claimed = [], set()
        for _, neg_coverage, template_id, positions in sorted(matches):
            if _try_claim_words(positions, claimed):
                selected.append(
                    (
                        positions[0],
                        positions[-1],
                        -neg_coverage,
                        *self.names[template_id],
                    )
                )
        selected.sort()
        spans = texts.code_points(row, [match[:2] for match in selected])
        return [
            (license_id, coverage, *span, kind)
            for (_, _, coverage, license_id, kind), span in zip(selected, spans)
        ]


def _find_seed_bounds(keys: np.ndarray, word_indices: np.ndarray) -> np.ndarray:
    """Return run boundaries in sorted hits, splitting where a key changes or the gap exceeds ``BAND_WORDS``."""
    breaks = np.diff(keys, axis=1).any(axis=0) | (np.diff(word_indices) > BAND_WORDS)
    return np.concatenate([[0], np.flatnonzero(breaks) + 1, [len(word_indices)]])


def _group_seeds_into_bands(
    diagonals: np.ndarray, word_indices: np.ndarray, radius: int
) -> Iterator[tuple[int, int, int]]:
    """Group seeds into bands and return each band's diagonal and the range of template words to align."""
    bounds = _find_seed_bounds(diagonals[None], word_indices)
    seeds = np.stack(
        [
            word_indices[bounds[:-1]],
            word_indices[bounds[1:] - 1],
            diagonals[bounds[:-1]],
            np.diff(bounds),
        ],
        axis=1,
    )
    bands = []
    latest_by_bucket = {}
    max_drift = radius // 2
    for seed in starmap(Seed, sorted(seeds.tolist())):
        bucket = seed.diagonal // max_drift
        for band in (
            latest_by_bucket[key]
            for key in (bucket, bucket - 1, bucket + 1)
            if key in latest_by_bucket
        ):
            if (
                abs(band.diagonal - seed.diagonal) <= max_drift
                and seed.first <= band.last + 2 * radius
            ):
                band.last, band.hits = max(band.last, seed.last), band.hits + seed.hits
                break
        else:
            bands.append(seed)
            latest_by_bucket[bucket] = seed
    return (
        (band.diagonal, max(0, band.first - radius), band.last + radius)
        for band in bands
        if band.hits >= BAND_HITS
    )


def _select_best_diagonals(
    diagonals: np.ndarray, radius: int, min_hits: float
) -> Iterator[int]:
    """Apply non-maximum suppression to diagonals with ``min_hits`` within ``radius``. Input must be ascending."""
    unique_diagonals, votes = np.unique(diagonals, return_counts=True)
    support = np.searchsorted(
        diagonals, unique_diagonals + radius, side="right"
    ) - np.searchsorted(diagonals, unique_diagonals - radius)
    candidates = np.flatnonzero(support >= min_hits)
    suppressed = set()
    for diagonal in unique_diagonals[
        candidates[np.argsort(-votes[candidates], kind="stable")]
    ].tolist():
        if diagonal not in suppressed:
            suppressed.update(range(diagonal - radius, diagonal + radius + 1))
            yield diagonal


def _shift_match(match: Match, template_offset: int, text_offset: int) -> Match:
    template_positions = (template_offset + i for i in match.matched)
    text_positions = (text_offset + i for i in match.places)
    return Match(match.score, tuple(template_positions), tuple(text_positions))


def _find_spdx_tags(text: str) -> Iterator[tuple]:
    for expression in SPDX_EXPRESSION.finditer(text):
        yield from (
            (match[0], 1.0, *match.span(), TAG)
            for match in SPDX_NAME.finditer(text, *expression.span(1))
        )


def _chain_alignments(segments: list[Match]) -> Iterator[Match]:
    """Yield chains of one template's alignments that occur in the same order in the template and the text."""
    claimed, chains = set(), []

    def covers_new_words(segment: Match) -> bool:
        return _try_claim_words(segment.places, claimed) or not claimed >= {
            segment.places[0],
            segment.places[-1],
        }

    candidates = [
        segment
        for segment in sorted(segments, reverse=True)
        if segment.score > -JUMP_PENALTY and covers_new_words(segment)
    ]
    for segment in sorted(candidates, key=lambda segment: segment.places):
        extended = [
            merged
            for chain in reversed(chains)
            if (merged := _merge_alignments(chain, segment)).score > chain.score
        ]
        best = max([segment, *extended], key=lambda match: match.score)
        if best is not segment:
            yield best
        # Keep a chain active until a later one scores comparably, so a phrase quoted in an insertion does not end it.
        chains = [
            chain for chain in chains if chain.score + JUMP_PENALTY > best.score
        ] + [best]


def _merge_alignments(head: Match, tail: Match) -> Match:
    """Extend ``head`` with the part of ``tail`` that follows it in both the template and the text."""
    overlap = max(
        bisect_right(tail.matched, head.matched[-1]),
        bisect_right(tail.places, head.places[-1]),
    )
    if overlap == len(tail.matched):
        return head
    gap_length = (
        max(
            tail.matched[overlap] - head.matched[-1],
            tail.places[overlap] - head.places[-1],
        )
        - 1
    )
    score = (
        head.score + max(JUMP_PENALTY, GAP * gap_length) + tail.score - MATCH * overlap
    )
    return Match(
        score,
        head.matched + tail.matched[overlap:],
        head.places + tail.places[overlap:],
    )


def _try_claim_words(positions: tuple[int, ...], claimed: set[int]) -> bool:
    """Add an alignment's word positions to ``claimed``, or return False if at least half are already claimed.

    Long insertions are left unclaimed because they may contain another license.
    """
    covered = {
        *positions,
        *(
            i
            for start, end in pairwise(positions)
            if end - start <= BAND_WORDS
            for i in range(start, end)
        ),
    }
    if can_claim := 2 * len(claimed & covered) < len(covered):
        claimed.update(covered)
    return can_claim


def _normalise_bytes(data: np.ndarray) -> np.ndarray:
    """Apply ``BYTE_NORMALISATION_TABLE`` to UTF-8 bytes, also zeroing U+0080 to U+00BF and U+2000 to U+2FFF."""
    normalised = BYTE_NORMALISATION_TABLE[data]
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        normalised[
            (np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)).ravel()
        ] = 0
    return normalised


def _parse_required_words(text: str) -> frozenset[int]:
    """Return the indices of the words enclosed in square brackets."""
    bounds = FingerprintedTexts(pa.array(re.split(r"[\[\]]", text))).word_bounds
    return frozenset(
        i for start, end in zip(bounds[1::2], bounds[2::2]) for i in range(start, end)
    )
