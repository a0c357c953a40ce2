"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import hashlib
import json
import random
import re
import string

import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import documents, make_edge_case_documents, prose, unordered
from vitrine.llm.corpus import read
from vitrine.llm.queries import secret_findings
from vitrine.llm.secret_scan import (
    BLANK,
    COMMON_NAMES,
    NOISE,
    NOVEL,
    SecretScanner,
    build_identifier_dictionary,
    redact_secrets,
    scan_secrets,
)


def reference_spans(text: str, assign_group: int = 2) -> list[tuple]:
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text)
    matches = re.finditer(
        r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        lowered,
    )
    spans = [
        ("assign", *match.span(assign_group)) for match in matches if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def random_key(seed: int, length: int) -> str:
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


@pytest.fixture(scope="module")
def scanner(spark):
    return SecretScanner(build_identifier_dictionary(documents(spark, [])), novelty=0.8)


def test_sample_findings_match_reference_regexes(spark, sample_dir):
    expected = []
    for row in read(spark, sample_dir, "documents").collect():
        spans = reference_spans(row.text or "", assign_group=0)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        expected.append(
            (
                row.doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert unordered(secret_findings(spark, sample_dir)) == unordered(expected)


def test_reported_assignment_span_starts_at_keyword(spark, out):
    cases = [
        ("password=abcdefgh", (1, 0, 0), "assign:0:17"),
        ("password=abcdefg", (0, 0, 0), ""),
        ('é😀 {"my_API_Key" : "made-up-1"}', (1, 0, 0), "assign:8:29"),
        (
            f"token = {'0a' * 16} secret:AKIA{'Q7' * 6}",
            (2, 1, 1),
            "assign:0:40,hex:8:40,assign:41:64,access:48:64",
        ),
        (f"{'0' * 31}apikey=abcdefgh", (1, 0, 1), "hex:0:32,assign:31:46"),
        (None, (0, 0, 0), ""),
    ]
    documents(spark, enumerate(text for text, _, _ in cases)).write.parquet(
        f"{out}/documents.parquet"
    )
    assert unordered(secret_findings(spark, out)) == [
        (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized)
        for doc_id, (_, counts, serialized) in enumerate(cases)
    ]


def test_reports_key_overlapping_assignment_keyword(spark, out):
    documents(spark, [(1, f"Bearer {random_key(1, 60)}token: abcdefgh")]).write.parquet(
        f"{out}/documents.parquet"
    )
    assignment_span = "assign:67:82"
    assert unordered(secret_findings(spark, out)) == [
        (
            1,
            1,
            0,
            0,
            hashlib.sha256(assignment_span.encode()).hexdigest(),
            f"novel:7:72,{assignment_span}",
        )
    ]


def test_novelty_detection_preserves_regex_spans(scanner):
    parts = [
        "ToKeN",
        "api_key",
        "ſecret",
        "toKen",
        "passwd",
        " ",
        "=",
        ":",
        '"',
        "\n",
        "é😀",
    ]
    parts += ["AKIA", "ABCD1234", "a1" * 8, "x"]

    @given(st.lists(st.sampled_from(parts), max_size=30).map("".join))
    @settings(deadline=None, max_examples=500)
    def check(text):
        [(_, spans)] = scanner.scan_all(pa.array([text]))
        assert [span for span in spans if span[0] != NOVEL] == reference_spans(text)

    check()


@pytest.mark.parametrize(
    "context",
    ["Authorization: Bearer {}", "signing_key = '{}'", "db://reader:{}@db.example"],
)
def test_flags_random_strings_after_sensitive_keyword_as_novel(scanner, context):
    for seed in range(40):
        key = random_key(seed, 16 + seed)
        text = (
            f"{prose(seed, 5 * seed)}\n{context.format(key)}\n{prose(-seed, 80)} {key}"
        )
        assert scanner.scan(text) == [
            (NOVEL, text.index(key), text.index(key) + len(key))
        ]


@pytest.mark.parametrize("length", [16, 24, 40])
def test_detects_key_regardless_of_context_length(scanner, length):
    for num_words in range(60):
        key = random_key(num_words, length)
        text = f'{prose(num_words, num_words)} headers = {{"Authorization": "Bearer {key}"}}'
        assert scanner.scan(text) == [
            (NOVEL, text.index(key), text.index(key) + length)
        ]


@pytest.mark.parametrize(
    "text",
    [
        "key = getDefaultConfigurationProvider()",
        "auth = settings.default_authentication_handler",
        "key: ColumnOrName",
        "session: 2024-01-01-12-30-45",
        "key = AbAbAbAbAbAbAb1AbAbAbAbAb",
        "def quxZorbleFrobnitz(): pass\ndef wibbleGronkSplat(): pass\nkey = quxZorbleFrobnitzGronkSplat()",
        f"the picture is called {random_key(1, 30)}",
        f"The author wrote https://wiki.example/{random_key(2, 30)}",
        f"this passage is in {random_key(3, 30)}, and the monkey in {random_key(4, 30)}",
        "key: "
        + "org.example.DefaultConfigurationProviderFactory2Handler." * 12
        + "getAccount",
    ],
)
def test_ignores_identifiers_repeats_and_strings_without_sensitive_context(
    scanner, text
):
    assert scanner.scan(text) == []


@pytest.mark.parametrize(
    "name",
    ["myApiKey", "AWSKey", "DB_PASS", "x-auth", "sessionid", "OAuth2", "a\\nkeys"],
)
def test_detects_sensitive_keyword_inside_identifier(scanner, name):
    assert scanner.scan(f"{name} {random_key(5, 30)}") == [
        (NOVEL, len(name) + 1, len(name) + 31)
    ]


def test_novel_spans_match_reference_implementation(spark, scanner):
    zstd_dict = zstandard.ZstdCompressionDict(
        build_identifier_dictionary(documents(spark, [])),
        zstandard.DICT_TYPE_RAWCONTENT,
    )
    compress = zstandard.ZstdCompressor(13, zstd_dict).compress
    rng = random.Random(0)

    def size_delta(context: str, key: str) -> int:
        before, after = (
            len(compress(NOISE + text.encode() + BLANK))
            for text in (context, context + key)
        )
        return after - before

    for seed in range(120):
        identifier = "".join(
            map(
                str.title,
                rng.choices(COMMON_NAMES.split(), k=rng.choice([0, 0, 3, 9, 60])),
            )
        )
        key, prefix = (
            identifier + random_key(seed, rng.choice([14, 20, 45, 400])),
            f"{prose(seed, 30)} key is ",
        )
        novelty = min(size_delta(prefix, key), size_delta("\n", key)) / min(
            len(key), size_delta("\n", random_key(-1, len(key)))
        )
        if abs(novelty - 0.8) > 0.03:
            assert scanner.scan(prefix + key) == [
                (NOVEL, len(prefix), len(prefix + key))
            ] * (novelty > 0.8)


def test_detects_every_line_of_pem_block(scanner):
    text = "\n".join(
        [
            "-----BEGIN MADE-UP KEY-----",
            *(random_key(line, 64) for line in range(5)),
            "-----END-----",
        ]
    )
    assert [end - start for _, start, end in scanner.scan(text)] == [64] * 5


KEY_LAYOUTS = {
    "indented": lambda lines: "tls: |\n    " + "\n    ".join(lines),
    "tabbed": lambda lines: "\r\n\t\t".join(lines),
    "escaped": lambda lines: json.dumps({"pem": "\n".join(lines)}),
    "escaped twice": lambda lines: json.dumps(json.dumps("\r\n".join(lines))),
    "joined": lambda lines: " +\n    ".join(f'"{line}\\n"' for line in lines),
    "bytes": lambda lines: "\n    ".join(f"b'{line}\\n'" for line in lines),
    "commented": lambda lines: "\n// ".join(lines),
}


@pytest.mark.parametrize("layout", KEY_LAYOUTS)
@pytest.mark.parametrize(
    "ending", [[], ["A" * 64, "x7Q=", "-----END MADE-UP KEY-----"]]
)
def test_detects_pem_block_across_indentation_quotes_and_escapes(
    scanner, layout, ending
):
    body = [
        first_char + random_key(line, 63) for line, first_char in enumerate("Mn+/b")
    ]
    text = KEY_LAYOUTS[layout](["-----BEGIN MADE-UP KEY-----", *body, *ending])
    assert [text[start:end] for _, start, end in scanner.scan(text)] == body + ending[
        :-1
    ]


@pytest.mark.parametrize("layout", KEY_LAYOUTS)
def test_detects_key_after_pem_headers(scanner, layout):
    fields = [
        "Version: Made-Up 2.0",
        "Comment: a long remark, with words enough to lead far away",
        "DEK-Info: X,1",
        "",
    ]
    body = [random_key(1, 64), "x7Q="]
    text = KEY_LAYOUTS[layout](
        [
            "-----BEGIN MADE-UP KEY BLOCK-----",
            *fields,
            *body,
            "-----END MADE-UP KEY BLOCK-----",
        ]
    )
    assert [text[start:end] for _, start, end in scanner.scan(text)] == body


def test_escaped_key_is_fully_redacted(spark):
    def make_escaped_pem(body):
        lines = [
            "-----BEGIN MADE-UP KEY-----",
            *body,
            "-----END MADE-UP KEY-----",
            "kept",
        ]
        return json.dumps("\n".join(lines)).replace("/", "\\/")

    body = [
        random_key(1, 64),
        f"ab/{random_key(2, 58)}/cd",
        f"xy{'0a' * 16}z{random_key(3, 29)}",
        "x7Q=",
    ]
    redacted = (
        redact_secrets(documents(spark, [(1, make_escaped_pem(body))])).first().text
    )
    assert redacted == make_escaped_pem(
        "[REDACTED]" * num_spans for num_spans in (1, 1, 3, 1)
    )


def test_learns_corpus_identifiers_but_not_duplicated_keys(spark):
    key = "vexQuorbThulmZyxWap"
    duplicate = f"key = {random_key(3, 24)}"
    words = ["vexquorb", "thulm", "quorb", "zyxwap"]
    training_texts = [
        f"key {prefix}_{word}" for prefix in ("get", "set", "has") for word in words
    ]
    rows = [
        (1, "key = VexquorbThulmZyxwapQuorb"),
        *enumerate([duplicate] * 9, 10),
        *enumerate([f"key {key}"] * 9, 20),
    ]

    def get_flagged_ids(corpus):
        return {
            row.doc_id
            for row in scan_secrets(documents(spark, corpus))
            .filter("size(spans) > 0")
            .collect()
        }

    assert get_flagged_ids(rows) == {doc_id for doc_id, _ in rows}
    assert get_flagged_ids([*rows, *enumerate(training_texts, 100)]) == {
        doc_id for doc_id, _ in rows[1:]
    }


def test_scans_edge_case_rows_and_redacts_only_secrets(spark):
    prefix = prose(1, 100_000)
    secret_text = f'{prefix} 😀 token = "{"0a" * 20}" then AKIA{"Q7" * 8}'
    rows = [
        *make_edge_case_documents(),
        (1, secret_text),
        (1, secret_text),
        (None, secret_text),
    ]
    docs = documents(spark, rows).withColumn("n_chars", F.lit(-1).cast("long"))
    actual = (
        (doc_id, list(map(tuple, spans)))
        for doc_id, spans in scan_secrets(docs).collect()
    )
    assert unordered(actual) == unordered(
        (doc_id, reference_spans(text or "")) for doc_id, text in rows
    )

    redacted_text = f'{prefix} 😀 token = "[REDACTED]" then [REDACTED]'
    redacted_df = redact_secrets(docs)
    assert redacted_df.dtypes == docs.dtypes
    assert unordered(redacted_df.select("doc_id", "text", "n_chars")) == unordered(
        (
            (doc_id, redacted_text, len(redacted_text))
            if text == secret_text
            else (doc_id, text, -1)
        )
        for doc_id, text in rows
    )
    assert scan_secrets(docs.limit(0)).isEmpty()
