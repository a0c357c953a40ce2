"""Tests for tokenization, sequence packing and token files."""

import random
import string
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.support import documents, make_edge_case_documents, prose, unordered
from tests.support.running import get_executed_plan
from vitrine.llm import tokenizing
from vitrine.llm.corpus import read
from vitrine.llm.elias_fano import EliasFano
from vitrine.llm.packing import (
    OpenBins,
    split_into_pieces,
    pack,
    pack_documents,
    assemble_sequences,
)
from vitrine.llm.queries import default_tokenizer, packed_pieces, token_file_round_trip
from vitrine.llm.token_files import TokenFile, read_token_files, write_token_files


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def as_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def assert_contiguous_packing(packed_rows, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the number of sequences."""
    pieces_by_sequence = defaultdict(list)
    for row in packed_rows:
        pieces_by_sequence[row.sequence_id].append((row.offset, row.length))
    for pieces in map(sorted, pieces_by_sequence.values()):
        ends = list(accumulate(length for _, length in pieces))
        assert [offset for offset, _ in pieces] == [0, *ends[:-1]] and ends[
            -1
        ] <= capacity
    return len(pieces_by_sequence)


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_word_cache_does_not_change_token_ids(name, by_word):
    path = Path(default_tokenizer()).with_name(name)
    encoder = tokenizing.Encoder(path.read_text("utf-8"), memory_bytes=2000)
    tokenizer = Tokenizer.from_file(str(path))
    assert encoder.by_word == by_word
    edge_cases = st.sampled_from(
        [
            " ",
            "\n",
            "\x0b",
            "\x1c",
            "\x85",
            "́",
            "'s",
            "Σ",
            "word",
            "12",
            "<|endoftext|>",
        ]
    )
    plain_text = st.text(tokenizing.LETTERS, max_size=6) | st.text(
        string.punctuation + " ", max_size=3
    )

    @given(
        st.lists(
            st.lists(edge_cases | plain_text | st.text(max_size=4)).map("".join),
            min_size=1,
        )
    )
    @settings(deadline=None, max_examples=200)
    def check(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    check()


def test_uses_best_fit_bin_and_evicts_fullest_bin():
    bins = OpenBins(capacity=10, limit=2)
    placements = [bins.place(length) for length in (6, 7, 2, 8, 1, 4, 10, 1)]
    assert placements == [
        (0, 0),
        (1, 0),
        (1, 7),
        (2, 0),
        (2, 8),
        (0, 6),
        (3, 0),
        (2, 9),
    ]


@given(st.lists(st.integers(1, 20)), st.integers(1, 5))
def test_bitset_bins_match_list_based_reference(lengths, limit):
    bins, loads = OpenBins(20, limit), []
    for length in lengths:
        offset = max((load for load in loads if load + length <= 20), default=0)
        if offset or len(loads) == limit:
            loads.remove(offset or max(loads))
        loads += [offset + length] * (offset + length < 20)
        assert bins.place(length)[1] == offset


def test_packs_sample_documents_losslessly_with_little_padding(
    spark, sample_dir, plain_ids
):
    encoded = {
        row.doc_id: plain_ids(row.text)
        for row in read(spark, sample_dir, "documents").collect()
    }
    packed_rows = packed_pieces(spark, sample_dir).collect()
    assert unordered(row[:5] for row in packed_rows) == unordered(
        (
            doc_id,
            start // 4096,
            start,
            len(ids[start : start + 4096]),
            zlib.crc32(as_bytes(ids[start : start + 4096])),
        )
        for doc_id, ids in encoded.items()
        for start in range(0, len(ids), 4096)
    )
    assert (
        assert_contiguous_packing(packed_rows, 4096)
        <= 1.01 * sum(map(len, encoded.values())) / 4096 + 1
    )


def test_edge_case_documents_round_trip_through_packed_sequences(spark, plain_ids):
    rows = [
        *make_edge_case_documents(),
        (1, "a " * 63),
        (2, "a " * 64),
        *((n, prose(n, n % 40)) for n in range(10, 400)),
    ]
    pieces_df = split_into_pieces(
        documents(spark, rows), default_tokenizer(), capacity=64
    )
    conflicting_df = pieces_df.selectExpr(
        "*", "0 AS shard", "0 AS run", "0 AS row", "-1 AS offset", "-1 AS sequence_id"
    )
    packed_df = pack(conflicting_df, capacity=64, open_bins=200)
    packed_rows = packed_df.collect()
    assert_contiguous_packing(packed_rows, 64)
    assert len({row.sequence_id >> 32 for row in packed_rows}) > 1
    sequences = {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    assert unordered(
        (
            row.doc_id,
            row.start,
            sequences[row.sequence_id][4 * row.offset :][: 4 * row.length],
        )
        for row in packed_rows
    ) == unordered(
        (doc_id, start, as_bytes(ids[start : start + 64]))
        for doc_id, ids in ((doc_id, plain_ids(text)) for doc_id, text in rows)
        for start in range(0, len(ids), 64)
    )


@pytest.mark.parametrize("run_tokens", [1, 500, 1 << 21])
def test_shuffle_free_packing_preserves_pieces(spark, configure, run_tokens):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 9})
    docs = documents(
        spark,
        [*make_edge_case_documents(), *((n, prose(n, n % 40)) for n in range(400))],
    )
    packed_df = pack_documents(
        docs, default_tokenizer(), capacity=64, open_bins=5, run_tokens=run_tokens
    )
    rows = packed_df.collect()
    assert_contiguous_packing(rows, 64)
    assert unordered(row[:5] for row in rows) == unordered(
        split_into_pieces(docs, default_tokenizer(), capacity=64)
    )
    assert "Exchange" not in get_executed_plan(packed_df)
    assert pack_documents(docs.limit(0), default_tokenizer()).isEmpty()


def test_shuffle_free_packing_wastes_at_most_one_sequence_per_task(spark, sample_dir):
    docs = read(spark, f"{sample_dir}/../sf0.1", "documents").repartition(4, "doc_id")
    packed_rows = pack_documents(docs, default_tokenizer()).drop("ids").collect()
    assert (
        assert_contiguous_packing(packed_rows, 4096)
        <= sum(row.length for row in packed_rows) / 4096 + 4
    )


@pytest.mark.parametrize("length", [0, 11, None])
def test_pack_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack(
            spark.createDataFrame(
                [(1, 0, length)], "doc_id long, piece int, length long"
            ),
            capacity=10,
        )


@given(
    st.lists(
        st.integers(-(2**63), 2**63 - 1) | st.integers(0, 50), max_size=700
    ).map(sorted)
)
def test_elias_fano_round_trip(values):
    encoded = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
    assert encoded.take(np.arange(len(values))[::-1]).tolist() == values[::-1]
    with pytest.raises(IndexError):
        encoded.take([len(values)])


def test_elias_fano_size_is_near_optimal():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2048, 100_000))
    encoded = EliasFano.encode(offsets)
    assert (
        8 * len(encoded.to_bytes()) / len(offsets)
        < np.log2(offsets[-1] / len(offsets)) + 2.25
    )
    assert (encoded.take(np.arange(len(offsets))) == offsets).all()


def test_sample_documents_round_trip_in_order(spark, sample_dir, plain_ids):
    encoded = sorted(
        (row.doc_id, plain_ids(row.text))
        for row in read(spark, sample_dir, "documents").collect()
    )
    starts = accumulate((len(ids) for _, ids in encoded), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(as_bytes(ids)))
        for (doc_id, ids), start in zip(encoded, starts)
    ]
    assert unordered(token_file_round_trip(spark, sample_dir)) == unordered(expected)


def test_edge_case_documents_round_trip_across_multiple_files(
    spark, tmp_path, plain_ids, configure, monkeypatch
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.vitrine.rowsPerTask": "5",
        }
    )
    monkeypatch.setattr(tokenizing, "SLICE_BYTES", 1000)
    rows = [*make_edge_case_documents(), *((n, prose(n, 30)) for n in range(200))]
    random.Random(0).shuffle(rows)
    output_dir = tmp_path / "token files"
    write_token_files(
        documents(spark, rows), str(output_dir), default_tokenizer(), file_tokens=500
    )
    assert len(list(output_dir.glob("*.tokens"))) > 16
    (output_dir / "00000000-00000-unlisted.tokens").write_bytes(
        b"left by a task that was lost"
    )

    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert unordered((row.doc_id, bytes(row.ids)) for row in actual) == unordered(
        (doc_id, as_bytes(plain_ids(text))) for doc_id, text in rows
    )
    assert [row.doc_id for row in actual] == [None] * 3 + sorted(
        doc_id for doc_id, _ in rows if doc_id is not None
    )
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )
    with pytest.raises(ValueError, match="not a complete token file"):
        TokenFile(str(output_dir / "00000000-00000-unlisted.tokens"))


def test_token_file_supports_random_access_and_32_bit_ids(spark, out, plain_ids):
    docs = documents(spark, [(n, prose(n, n)) for n in range(5)])
    write_token_files(docs, out, default_tokenizer(), end_id=70_000)
    [path] = Path(out).glob("*.tokens")
    with TokenFile(str(path)) as token_file:
        assert (len(token_file), token_file[3].tolist()) == (
            5,
            [*plain_ids(prose(3, 3))[:-1], 70_000],
        )
    assert np.memmap(path, "<u4", "r", shape=1).tolist() == [70_000]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs, out, default_tokenizer())


def test_empty_input_produces_no_pieces_or_files(spark, out):
    assert pack(split_into_pieces(documents(spark, []), default_tokenizer())).isEmpty()
    write_token_files(documents(spark, []), out, default_tokenizer())
    assert read_token_files(spark, out).isEmpty()
