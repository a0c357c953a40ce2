"""Encode documents as token ids using a ``tokenizers`` library tokenizer file."""

from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, cycle
from pathlib import Path
from string import ascii_lowercase, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from vitrine.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    split_batches_by_bytes,
    split_words,
    slice_by_bytes,
)

# The concatenated token ids of several texts, and the offsets that delimit each text.
RaggedArray = tuple[np.ndarray, np.ndarray]
# Takes batches with a non-null ``text`` column and yields (batch slice, token ids, row offsets).
EncodeFn = Callable[
    [Iterable[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]
]

SLICE_BYTES = 2 << 20
BYTES_PER_CALL = 64 << 10
CACHE_BYTES = 24 << 20

# Latin-1 letters, which never compose with one another under any Unicode normalisation form.
LOWERCASE_LETTERS = ascii_lowercase + "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
LETTERS = LOWERCASE_LETTERS + LOWERCASE_LETTERS.upper()
PROBE_TEXT = (
    " It's 12 34\tnew\n\nlines ,  of the e \u0301 ΟΔΟΣ 日本 語 ! ?\r\n\x0b\x0cend "
)


def build_document_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> EncodeFn:
    """Return an executor-side function that encodes texts without special tokens and appends ``end_id`` to each.

    The tokenizer file is read on the driver and broadcast, so executors do not need a local copy.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def encode(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        for batch in split_batches_by_bytes(batches, "text", SLICE_BYTES):
            ids, offsets = broadcast.value["encoder"].encode(batch["text"])
            # Otherwise Arrow's pool retains the memory of the largest hash tables the worker has built.
            pa.default_memory_pool().release_unused()
            yield batch, np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                len(offsets)
            )

    return encode


class Encoder:
    """Encodes texts with the fastest strategy that exactly matches the tokenizer's output on a probe text.

    If token ids do not depend on whitespace, they are cached per word. If case and trailing punctuation do not
    affect a word's ids either, they are cached per stem, and stems go directly to the model without preprocessing.
    """

    def __init__(self, definition: str, memory_bytes: int = CACHE_BYTES):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        stem_encoder = CachedWordEncoder(self._ask_model, memory_bytes)
        strategies = [
            CachedWordEncoder(
                lambda words: stem_encoder(_split_stems(words)), memory_bytes
            ),
            CachedWordEncoder(self._ask, memory_bytes),
        ]
        added_tokens = (
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array(
            [
                " ".join(
                    [
                        PROBE_TEXT,
                        *added_tokens,
                        *(
                            f"{a}b{a} {a}{b}"
                            for a, b in zip(LETTERS, cycle(punctuation))
                        ),
                    ]
                )
            ]
        )
        self.encode = next(
            (
                strategy
                for strategy in strategies
                if np.array_equal(strategy(probe)[0], self._ask(probe)[0])
            ),
            self._ask,
        )
        self.by_word = self.encode in strategies

    def _ask(self, texts: pa.Array) -> RaggedArray:
        chunks = (
            texts[row_slice].to_pylist()
            for row_slice in slice_by_bytes(texts, BYTES_PER_CALL)
        )
        encodings = (
            self.tokenizer.encode_batch_fast(chunk, add_special_tokens=False)
            for chunk in chunks
        )
        return _to_ragged_array(
            encoding.ids for encoding in chain.from_iterable(encodings)
        )

    def _ask_model(self, pieces: pa.Array) -> RaggedArray:
        """Encode pieces, passing lowercase stems directly to the model using the pre-tokenizer's character mapping."""
        tokenizer = self.tokenizer
        tokenize = self.tokenizer.model.tokenize
        if tokenizer.pre_tokenizer is None:
            return self._ask(pieces)
        char_map = {
            ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in LOWERCASE_LETTERS
        }
        stem_mask = pc.match_substring_regex(pieces, f"^[{LOWERCASE_LETTERS}]+$")
        return _to_ragged_array(
            (
                [
                    token.id
                    for token in tokenize(
                        piece if piece.isascii() else piece.translate(char_map)
                    )
                ]
                if is_stem
                else tokenizer.encode(piece, add_special_tokens=False).ids
            )
            for piece, is_stem in zip(np.asarray(pieces), np.asarray(stem_mask))
        )


class CachedWordEncoder:
    """Encodes texts word by word, calling the underlying encoder only on cache misses."""

    def __init__(self, encode_fn: Callable[[pa.Array], RaggedArray], memory_bytes: int):
        self.ask = encode_fn
        self.memory_bytes = memory_bytes
        self.words = pa.array([], pa.string())
        self.ids = np.zeros(0, np.uint32)
        self.bounds = np.zeros(1, np.int64)

    def __call__(self, texts: pa.Array) -> RaggedArray:
        words, word_offsets = split_words(texts.cast(pa.string()))
        words = words.dictionary_encode()
        cache_indices = self._learn(words.dictionary)
        codes = words.indices.to_numpy()
        lengths = (self.bounds[cache_indices + 1] - self.bounds[cache_indices])[codes]
        return (
            self.ids[concat_ranges(self.bounds[cache_indices][codes], lengths)],
            lengths_to_offsets(lengths)[word_offsets],
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding and caching any that are missing."""
        if self.words.nbytes + self.ids.nbytes + self.bounds.nbytes > self.memory_bytes:
            # Evict the newer half of the cache, since frequent words tend to be seen early.
            num_retained = len(self.words) // 2
            self.words, self.bounds = (
                self.words[:num_retained],
                self.bounds[: num_retained + 1],
            )
            self.ids = self.ids[: self.bounds[-1]]
        input_indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.words) + np.arange(len(misses))
        ids, offsets = self.ask(words.take(misses))
        self.words = pa.concat_arrays([self.words, words.take(misses)])
        self.bounds = np.concatenate([self.bounds, len(self.ids) + offsets[1:]])
        self.ids = np.concatenate([self.ids, ids])
        return cache_indices


def _split_stems(words: pa.Array) -> pa.Array:
    """Rewrite each word made of letters and optional trailing punctuation as ``<lowercase stem> <punctuation>``."""
    matches = pc.extract_regex(words, f"^(?P<stem>[{LETTERS}]+)(?P<rest>[[:punct:]]*)$")
    stem, suffix = matches.flatten()
    return pc.coalesce(
        pc.binary_join_element_wise(pc.utf8_lower(stem), suffix, " "), words
    )


def _to_ragged_array(lists: Iterable[list[int]]) -> RaggedArray:
    ids, offsets = array("I"), [0]
    for row_ids in lists:
        ids.fromlist(row_ids)
        offsets.append(len(ids))
    return np.array(ids, np.uint32), np.array(offsets, np.int64)
