"""Secret detection using regex patterns and a compression-based novelty score.

Each candidate string that follows a sensitive keyword is appended to its context and compressed with a zstandard
dictionary built from the corpus's identifiers. An identifier such as ``load_default_settings`` adds only a few bytes.
A key adds about as many as a random string of the same length and alphabet, and is reported as *novel*.
"""

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import shake_128
from itertools import accumulate
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.arrays import split_batches_by_bytes
from vitrine.llm.corpus import sanitise_text, select_doc_texts

# Secret kind -> (regex, minimum secret length). The last capture group of each regex is the secret.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
NOVEL = "novel"
SECRET_KINDS = [*PATTERNS, NOVEL]

# Cheap prefilter that matches every text containing a sensitive keyword.
SENSITIVE_STEMS = r"(?i)pass|pwd|secret|token|key|auth|bearer|credential|signature|session|://[^/:@ ]{1,40}:"
# Keywords that mark the following text as sensitive, with their common prefixes and suffixes.
SENSITIVE_WORD = (
    "(?i:(?:access|api|app|auth|client|db|o|private|refresh|secret|session|ssh)?"
    "(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|key|auth(?:ori[sz]ation|entication)?|bearer|credential"
    "|signature|session)(?:s|id)?)"
)
# A sensitive keyword, standalone or inside an identifier, or the username in a URL.
SENSITIVE = re.compile(
    rf"(?:(?<![A-Za-z])|(?<=\\[nrt])|(?<=[a-z])(?=[A-Z])|(?=[A-Z][a-z])){SENSITIVE_WORD}"
    r"(?:(?![A-Za-z])|(?<=[a-z])(?=[A-Z]))|://[^/:@ ]{1,40}:",
    re.ASCII,
)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_~-][A-Za-z0-9+/_.~-]{10,}[A-Za-z0-9+/_~-]={0,2}")
# Excluded from novelty scoring: delimited words, numbers, dates, and identifiers too short to compress.
PLAIN_WORDS = re.compile(
    r"(?:(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]{1,4}+)?+(?:[+/_.~=-]|\Z))++|[0-9._-]+|[A-Za-z]{1,15}"
)
# Separator between the lines of a key block: literal or escaped line breaks, plus any indentation, quotes, string
# concatenation operators and comment markers. Symbols also valid in a key only count before whitespace or a quote.
LINE_BREAK = r"(?:[\r\n]|\\++[rn])"
LINE_PADDING = r"""(?:[ \t"'`,;&#*>]|\\++(?:t|(?![rn]))|(?:[+.-]|//++)(?=[\s"'`])|(?<=\s)[bru](?=["']))"""
LINE_GAP = re.compile(rf"{LINE_PADDING}*+(?:{LINE_BREAK}{LINE_PADDING}*+)++")
KEY_FIELD = rf"[A-Za-z-]++:(?:(?!{LINE_BREAK}).)*+{LINE_GAP.pattern}"
PEM_HEADER = re.compile(
    rf"-----BEGIN [A-Z0-9 -]{{0,40}}KEY(?: BLOCK)?-----{LINE_GAP.pattern}(?:{KEY_FIELD})*+"
)
# JSON may escape the slashes within a line.
KEY_LINE = re.compile(r"(?:[A-Za-z0-9+/=]|\\++/)++")
IDENTIFIER = re.compile(r"\b(?=\w*?(?:_|[a-z][A-Z]))[A-Za-z_]{5,64}\b", re.ASCII)

# Words common in credential-related identifiers, as a fallback for corpora too small to learn a vocabulary from.
COMMON_NAMES = """
access account admin api application auth authentication authorization bearer cache certificate change client
config configuration connection context create credential current data database default encode encryption env
environ environment example expired factory field file from generate get handler hash header here identifier
insert invalid key load local manager name options parameter password path placeholder private process provider
public read refresh replace request required response secret server service session settings signature storage
store string system test token update user username validate value variable with your
"""
# Prefix and suffix added to every text before compression. The noise makes Huffman coding ineffective; otherwise,
# appending a candidate could make its context compress better. The blank padding keeps the block compressible and
# fills its last few bytes, which the compressor does not search for matches.
NOISE = shake_128().digest(8192)
BLANK = b" " * 1024

SENSITIVE_WINDOW_CHARS = 48
CONTEXT_CHARS = 512
# A candidate's alphabet is the first of these that contains all of its letters and digits.
ALPHABETS = [
    digits + letters
    for letters in ("abcdef", "ABCDEF", ascii_lowercase, ascii_uppercase, ascii_letters)
]
COMPRESSION_LEVEL = 13
REDACTION = "[REDACTED]"
SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


def scan_secrets(
    docs: DataFrame,
    novelty: float = 0.8,
    dictionary_words: int = 2000,
    with_names: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` (``kind``, ``start``, ``end``) of its secrets.

    Spans cover only the secret value. ``with_names`` finds the same secrets but extends assignment spans to the full
    match, including the name. Offsets are in code points, end exclusive, and spans are sorted by start, then in
    ``SECRET_KINDS`` order. Matches of different patterns may overlap; novel secrets never overlap another secret.
    A candidate is novel if its compression cost is at least ``novelty`` times that of a random string of the same
    length and alphabet.

    Null and empty texts have no spans, and long texts are not truncated. Every row gets a result, including duplicates
    and rows with a null id. Other columns are ignored, and empty input returns no rows.
    """
    dictionary = build_identifier_dictionary(docs, dictionary_words)
    span_type = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    )

    @F.arrow_udf(SPANS_SCHEMA)
    def secret_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                spans
                for _, spans in SecretScanner(dictionary, novelty, with_names).scan_all(
                    texts
                )
            ],
            span_type,
        )

    return docs.select("doc_id", secret_spans(sanitise_text()).alias("spans"))


def redacted_text(
    dictionary: bytes, novelty: float = 0.8, column: str = "text"
) -> Column:
    """Return the text with each secret redacted (see ``scan_secrets``), or null if it contains no secrets."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        scanned = SecretScanner(dictionary, novelty).scan_all(texts)
        return pa.array(
            [_redact(text, spans) if spans else None for text, spans in scanned],
            pa.string(),
        )

    return redact(sanitise_text(column))


def redact_secrets(
    docs: DataFrame, novelty: float = 0.8, dictionary_words: int = 2000
) -> DataFrame:
    """Replace the secrets in each document with a placeholder, and update ``n_chars`` if present.

    Overlapping secrets share one placeholder. All rows, including duplicates, and all other columns are preserved.
    Null and empty texts are unchanged, long texts are not truncated, and empty input returns no rows.
    """
    redacted = redacted_text(
        build_identifier_dictionary(docs, dictionary_words), novelty
    )
    updates = {
        "text": F.coalesce(redacted, "text"),
        "n_chars": F.coalesce(F.length(redacted), "n_chars"),
    }
    return docs.withColumns(
        {name: expr for name, expr in updates.items() if name in docs.columns}
    )


def build_identifier_dictionary(docs: DataFrame, max_words: int = 2000) -> bytes:
    """Build a compression dictionary from the compound identifiers in texts that contain a sensitive keyword.

    Uses ``COMMON_NAMES`` plus the ``max_words`` words that appear in the most distinct identifiers. Counting distinct
    identifiers prevents a key pasted into many documents from entering the dictionary.
    """

    def extract_identifiers(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            sensitive_texts = batch["text"].filter(
                pc.match_substring_regex(batch["text"], SENSITIVE_STEMS)
            )
            names = {
                name
                for text in sensitive_texts.to_pylist()
                for name in IDENTIFIER.findall(text)
            }
            yield pa.record_batch({"name": pa.array(list(names), pa.string())})

    words = F.array_distinct(
        F.regexp_extract_all("name", F.lit("[A-Z]?[a-z]{3,}|[A-Z]{4,}(?![a-z])"), 0)
    )
    counts = (
        select_doc_texts(docs)
        .select("text")
        .mapInArrow(extract_identifiers, "name string")
        .distinct()
        .select(F.explode(words).alias("word"))
        .groupBy(F.lower("word").alias("word"))
        .count()
    )
    top_words = [
        row.word
        for row in counts.filter("count >= 3")
        .orderBy(F.desc("count"), "word")
        .limit(max_words)
        .collect()
    ]
    # Order by ascending frequency, since matches near the end of the dictionary are the cheapest to encode.
    vocabulary = [*reversed(top_words), *COMMON_NAMES.split()]
    return "".join(
        f"_{word.upper()}_{word.title()}_{word}_" for word in vocabulary
    ).encode()


class SecretScanner:
    def __init__(self, dictionary: bytes, novelty: float, with_names: bool = False):
        zstd_dict = zstandard.ZstdCompressionDict(
            dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self.compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, zstd_dict, write_content_size=False
        )
        self.novelty = novelty
        self.random_bytes = lru_cache(maxsize=1024)(self._random_bytes)
        self.patterns = {
            kind: (re.compile(pattern, re.ASCII), min_len)
            for kind, (pattern, min_len) in PATTERNS.items()
        }
        self.with_names = with_names

    def scan_all(
        self, texts: pa.Array
    ) -> Iterator[tuple[str | None, list[tuple[str, int, int]]]]:
        """Yield each text with its spans. Texts rejected by the prefilter are not decoded and yield ``(None, [])``."""
        prefilter = "|".join(
            f"(?:{pattern})"
            for pattern in [SENSITIVE_STEMS, *(regex for regex, _ in PATTERNS.values())]
        )
        for scalar, needs_scan in zip(
            texts, pc.match_substring_regex(texts, prefilter).to_pylist()
        ):
            yield (
                (text := scalar.as_py(), self.scan(text)) if needs_scan else (None, [])
            )

    def scan(self, text: str) -> list[tuple[str, int, int]]:
        matches = [
            (kind, match)
            for kind, (pattern, min_len) in self.patterns.items()
            for match in pattern.finditer(text)
            if len(match[match.lastindex]) >= min_len
        ]
        secrets = sorted(
            [(kind, *match.span(match.lastindex)) for kind, match in matches],
            key=lambda span: span[1],
        )
        spans = (
            [(kind, *match.span()) for kind, match in matches]
            if self.with_names
            else secrets
        )
        return sorted(
            [*spans, *self._novel_spans(text, secrets)], key=lambda span: span[1]
        )

    def marginal_bytes(self, text: str, start: int, end: int) -> int:
        """Return the compressed bytes added by ``text[start:end]``, with or without its context, whichever is lower.

        Copies of the candidate are masked out of the context so that repetition does not lower its cost.
        """
        candidate = text[start:end]
        margin = CONTEXT_CHARS + end - start
        after = text[end : end + margin].replace(candidate, " " * len(candidate))[
            :CONTEXT_CHARS
        ]
        before = text[max(0, start - margin) : start].replace(
            candidate, " " * len(candidate)
        )[-CONTEXT_CHARS:]
        return min(
            self._size(context + candidate) - self._size(context)
            for context in (after + before, "\n")
        )

    def _size(self, text: str) -> int:
        return len(self.compressor.compress(NOISE + text.encode() + BLANK))

    def _novel_spans(
        self, text: str, known_spans: list[tuple[str, int, int]]
    ) -> Iterator[tuple[str, int, int]]:
        starts = [start for _, start, _ in known_spans]
        max_ends = [0, *accumulate((end for _, _, end in known_spans), max)]

        def is_disjoint(start: int, end: int) -> bool:
            return max_ends[bisect_left(starts, end)] <= start

        cursor = 0
        line_starts = {header.end() for header in PEM_HEADER.finditer(text)}
        for lines in [*self._key_blocks(text), []]:
            for match in CANDIDATE.finditer(
                text, cursor, lines[0][0] if lines else len(text)
            ):
                start, end = match.span()
                # A multiline key can extend beyond the keyword window, so track its continuation lines. Skip the
                # leading "n" or "r" of an escaped line break, which is not part of the key.
                start += start + 1 in line_starts
                is_continuation = start in line_starts
                if is_continuation or SENSITIVE.search(
                    text, max(0, start - SENSITIVE_WINDOW_CHARS), start
                ):
                    if is_novel := is_disjoint(start, end) and self._is_novel(
                        text, start, end
                    ):
                        yield NOVEL, start, end
                    if (
                        is_novel or is_continuation and not is_disjoint(start, end)
                    ) and (gap := LINE_GAP.match(text, end)):
                        line_starts.add(gap.end())
            for start, cursor in lines:
                for i in range(
                    bisect_left(starts, start), bisect_left(starts, cursor) + 1
                ):
                    span_start = max(start, max_ends[i])
                    span_end = min([cursor, *starts[i : i + 1]])
                    yield from (
                        [(NOVEL, span_start, span_end)] if span_start < span_end else []
                    )

    def _key_blocks(self, text: str) -> Iterator[list[tuple[int, int]]]:
        """Yield all line spans, even short or low-entropy ones, of each complete PEM block that has a novel line."""
        for header in PEM_HEADER.finditer(text):
            lines, cursor = [], header.end()
            while (line := KEY_LINE.match(text, cursor)) and (
                gap := LINE_GAP.match(text, line.end())
            ):
                lines.append(line.span())
                cursor = gap.end()
            if text.startswith("-----END", cursor) and any(
                self._is_novel(text, *span) for span in lines
            ):
                yield lines

    def _is_novel(self, text: str, start: int, end: int) -> bool:
        if PLAIN_WORDS.fullmatch(candidate := text[start:end]):
            return False
        alphabet = next(filter(set(filter(str.isalnum, candidate)).issubset, ALPHABETS))
        return self.marginal_bytes(
            text, start, end
        ) >= self.novelty * self.random_bytes(alphabet, end - start)

    def _random_bytes(self, alphabet: str, length: int) -> int:
        """Return a random string's compression cost. The limited alphabet makes long strings compressible."""
        sample = "".join(
            alphabet[byte % len(alphabet)]
            for byte in shake_128(alphabet.encode()).digest(length)
        )
        return min(length, self.marginal_bytes(sample, 0, length))


def _redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], REDACTION]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
