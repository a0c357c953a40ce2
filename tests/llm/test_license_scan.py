import random
import re
import textwrap

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import documents, make_edge_case_documents, prose, unordered
from vitrine.llm.__main__ import main
from vitrine.llm.alignment import GAP, MATCH, MISMATCH, Band, align
from vitrine.llm.corpus import read
from vitrine.llm.license_scan import FingerprintedTexts, TemplateIndex, scan_licenses
from vitrine.llm.license_templates import (
    BSD,
    BSD_THIRD_CLAUSE,
    MIT,
    TEMPLATES,
    FULL_TEXTS,
    Template,
)

STATEMENTS = {
    "gnu general public license, version 3": "GPL-3.0",
    "all rights reserved": "LicenseRef-All-Rights-Reserved",
    "cc by-nc 4.0": "CC-BY-NC-4.0",
    "mit license": "MIT",
    "apache license, version 2.0": "Apache-2.0",
}


@pytest.fixture(scope="module")
def index():
    return TemplateIndex(TEMPLATES)


@pytest.fixture
def find(index):
    return lambda text: [
        match[:4] for match in index.find(pa.array([prose(0, 9), text, ""]), 0.75)[1]
    ]


def reference_local_alignment(template: list[str], text: list[str]) -> tuple[int, int]:
    """Return the score and matched word count of the best local alignment, without indexing or banding."""
    scale, words = len(template) + 1, np.array(text)
    gap_offsets = GAP * scale * np.arange(len(text))
    prev_row = np.zeros(len(text) + 1, int)
    best_score = 0
    for word in template:
        diagonal = prev_row[:-1] + np.where(
            words == word, MATCH * scale + 1, MISMATCH * scale
        )
        scores = (
            np.maximum.accumulate(
                np.maximum(diagonal, prev_row[1:] + GAP * scale) - gap_offsets
            )
            + gap_offsets
        )
        prev_row[1:] = np.where(scores < scale, 0, scores)
        best_score = max(best_score, prev_row.max())
    return divmod(best_score, scale)


def test_detects_declared_licenses_in_sample_documents(spark, sample_dir, out):
    main(["license_matches", "--data", sample_dir, "--out", out])
    expected = [
        (
            row.doc_id,
            sorted(
                name
                for phrase, name in STATEMENTS.items()
                if phrase in (row.text or "").lower()
            ),
        )
        for row in read(spark, sample_dir, "documents").collect()
    ]
    assert any(names for _, names in expected)
    assert unordered(spark.read.parquet(out).select("doc_id", "licenses")) == unordered(
        expected
    )


def test_each_template_fully_matches_only_its_own_license(find):
    for seed, template in enumerate(TEMPLATES):
        license_text = re.sub(r"\A\W+|(?<=\w)\W+\Z|[\[\]]", "", template.text)
        prefix = f"😀 {prose(seed, 30)} "
        matches = find(f"{prefix}{license_text}. {prose(-seed, 30)}")
        assert matches == [
            (template.license, 1.0, len(prefix), len(prefix) + len(license_text))
        ]


@pytest.mark.parametrize(
    "name",
    ["GPL-2.0", "GPL-3.0", "LGPL-2.1", "Apache-2.0", "MPL-2.0", "GFDL-1.3", "BSL-1.0"],
)
def test_edited_license_excerpts_match_brute_force_alignment(find, name):
    rng = random.Random(name)
    words = re.findall("[a-z0-9]+", FULL_TEXTS[name].lower())
    words = words[rng.randrange(max(1, len(words) - 500)) :][:500]
    for _ in range(len(words) // 25):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 2)] = ["changed"] * rng.randint(0, 2)
    alignments = []
    for template in TEMPLATES:
        template_words = re.findall("[a-z0-9]+", template.text.lower())
        score, num_matched = reference_local_alignment(template_words, words)
        alignments.append((score, num_matched / len(template_words), template.license))
    [(detected_license, coverage, *_)] = find(" ".join(words))
    assert (coverage, detected_license) == (
        pytest.approx(max(alignments)[1], rel=0.01),
        max(alignments)[2],
    )


def test_coverage_is_relative_to_full_license_and_heading_counts_as_mention(index):
    full_text = FULL_TEXTS["GPL-3.0"]
    texts = [
        full_text,
        full_text[full_text.index("TERMS AND CONDITIONS") :],
        full_text[: len(full_text) // 2],
        full_text[:100],
    ]
    matches = [
        (name, round(coverage, 1), kind)
        for [(name, coverage, *_, kind)] in index.find(pa.array(texts), 0.75)
    ]
    assert matches == [
        ("GPL-3.0", *rest)
        for rest in [(1, "text"), (0.9, "text"), (0.5, "text"), (1, "mention")]
    ]


@pytest.mark.parametrize(
    "expression, names",
    [
        ("Unlicense", ["Unlicense"]),
        ("MIT-0 */", ["MIT-0"]),
        ("MIT OR GPL-3.0+\nOR else", ["MIT", "GPL-3.0+"]),
        ("(BSL-1.0 AND (ISC or 0BSD))", ["BSL-1.0", "ISC", "0BSD"]),
        ("Apache-2.0 WITH LLVM-exception-->", ["Apache-2.0", "LLVM-exception"]),
        ("", []),
    ],
)
def test_reports_every_identifier_in_spdx_tag(find, expression, names):
    text = f"é /* SPDX-License-Identifier: {expression}"
    assert [(name, text[start:end]) for name, _, start, end in find(text)] == [
        (name, name) for name in names
    ]


def test_reports_span_of_edited_license_in_comment_block(find):
    edited = MIT.replace(
        "AUTHORS OR COPYRIGHT HOLDERS", "MAKERS OF THIS MADE-UP PRODUCT"
    ).replace('"', "”")
    text = textwrap.indent(
        textwrap.fill(edited.strip().replace("merge, publish, ", ""), 50), " * "
    )
    [(name, coverage, start, end)] = find(text)
    assert (name, start, end) == ("MIT", 3, len(text) - 1) and 0.95 < coverage < 0.98


@pytest.mark.parametrize("inserted", [25, 60, 3000])
@pytest.mark.parametrize("cuts", [[80], [130, 100, 65, 30]])
def test_detects_license_across_insertions_of_any_length(find, cuts, inserted):
    words = MIT.split()
    for position in cuts:
        words.insert(position, prose(position, inserted))
    text = " ".join(words)
    assert find(f"{text} {text}") == [
        ("MIT", 1.0, 0, len(text) - 1),
        ("MIT", 1.0, len(text) + 1, 2 * len(text)),
    ]


def test_detects_license_and_nested_statement_despite_extra_clause(find):
    extra_clause = """All advertising materials mentioning features or use of this software must display the following
        acknowledgement: This product includes software developed by the Made-Up Company and its contributors."""
    text = BSD.format(third_clause=extra_clause + BSD_THIRD_CLAUSE).strip()
    assert find(text) == [("BSD-3-Clause", 1.0, 0, len(text) - 1)]
    matches = find(text.replace(extra_clause, f"{extra_clause} All rights reserved."))
    assert [match[0] for match in matches] == [
        "BSD-3-Clause",
        "LicenseRef-All-Rights-Reserved",
    ]


def test_swapped_or_repeated_fragments_do_not_match(find):
    head = MIT[: len(MIT) // 2]
    tail = MIT[len(MIT) // 2 :]
    assert (
        find(f"{tail} {prose(1, 40)} {head}")
        == find(f"{head} {prose(1, 40)} {head}")
        == []
    )


def test_reports_adjacent_and_repeated_statements_separately(find):
    matches = find(
        "All rights reserved. " * 3
        + "Released under the MIT License. Licensed under CC BY-NC-SA 4.0."
    )
    assert [match[0] for match in matches] == [
        *["LicenseRef-All-Rights-Reserved"] * 3,
        "MIT",
        "CC-BY-NC-SA-4.0",
    ]


@pytest.mark.parametrize(
    "text, names",
    [
        ("This file is licensed under the terms of the MIT license.", ["MIT"]),
        (
            "   Apache License\n   Version 2.0, January 2004\n\nTERMS AND CONDITIONS FOR USE",
            ["Apache-2.0"],
        ),
        ("GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007", ["LGPL-3.0"]),
        (
            "Text is available under the Creative Commons Attribution-ShareAlike 3.0 License.",
            ["CC-BY-SA-3.0"],
        ),
        (
            "See https://creativecommons.org/licenses/by-nc/4.0/ for more.",
            ["CC-BY-NC-4.0"],
        ),
        (
            "a newer version than version 2 of the ordinary GNU General Public License",
            [],
        ),
        (
            '"Secondary License" means either the GNU General Public License, Version 2.0, or another',
            [],
        ),
    ],
)
def test_matches_headings_urls_and_statements_but_not_incidental_references(
    find, text, names
):
    assert [match[0] for match in find(text)] == names


@pytest.mark.parametrize(
    "text",
    ["Released under the Foo License.", "All rights are wrong.", MIT[:400], "", "a"],
)
def test_similar_phrases_and_fragments_do_not_match(find, text):
    assert find(text) == []


@given(
    st.text("abc 1", max_size=40),
    st.text("abcdef", min_size=15, max_size=15),
    st.text("abc 1", max_size=40),
)
def test_texts_with_common_15_letter_substring_share_fingerprint(
    prefix, shared, suffix
):
    shared_hashes, text_hashes = (
        set(FingerprintedTexts(pa.array([text])).hashes)
        for text in (shared, prefix + shared.upper() + suffix)
    )
    assert shared_hashes and shared_hashes <= text_hashes


@given(st.text("abc", min_size=1, max_size=12), st.text("abc", max_size=12))
def test_wide_band_score_matches_unbanded_alignment(template, text):
    scores = [[0] * (len(text) + 1) for _ in range(len(template) + 1)]
    for i, template_char in enumerate(template):
        for j, text_char in enumerate(text):
            diagonal = scores[i][j] + (
                MATCH if template_char == text_char else MISMATCH
            )
            scores[i + 1][j + 1] = max(
                0, diagonal, scores[i][j + 1] + GAP, scores[i + 1][j] + GAP
            )
    _, match = align(
        [
            Band([1] * 7, [1] * 9, 1, 2),
            Band(list(template.encode()), list(text.encode()), 0, 12),
        ]
    )
    assert (match.score if match else 0) == max(map(max, scores))


def test_returns_one_result_per_edge_case_row(spark):
    licensed_text = f"{prose(1, 100_000)} Only for use inside the made-up company"
    rows = [
        *make_edge_case_documents(),
        (1, licensed_text),
        (1, licensed_text),
        (None, licensed_text),
    ]
    custom_templates = [
        Template("Made-Up", "Only for use [inside] the made-up company")
    ]
    matches_df = scan_licenses(documents(spark, rows), custom_templates).selectExpr(
        "doc_id", "matches.end"
    )
    assert unordered(matches_df) == unordered(
        (doc_id, [len(text)] if text == licensed_text else []) for doc_id, text in rows
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("templates", [[], [Template("Short", "too short")]])
def test_rejects_missing_or_too_short_templates(spark, templates):
    with pytest.raises(ValueError, match="template"):
        scan_licenses(documents(spark, []), templates)
