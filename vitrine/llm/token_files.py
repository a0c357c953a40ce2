"""Binary token files that a training job can memory-map and index by document.

File layout:

1. the concatenated token ids of all documents, as 2- or 4-byte little-endian unsigned integers;
2. the document boundaries, Elias-Fano encoded;
3. the document ids, Elias-Fano encoded;
4. a trailer with the token id width, the sizes of the three sections and the magic bytes.

A Parquet ``manifest`` table in the same folder lists the files in order. Each task attempt writes to unique file
names and only the attempt that Spark commits is listed, so the manifest never references a partial file left by
a lost executor.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrine.folders import resolve_arrow_path, qualify_path
from vitrine.llm.arrays import serialise_token_ids
from vitrine.llm.corpus import select_doc_texts
from vitrine.llm.elias_fano import EliasFano
from vitrine.llm.tokenizing import build_document_encoder
from vitrine.operators.ranking import running_sum

FORMAT_MAGIC = b"TOKENEF1"
TRAILER_FORMAT = "<qqqq8s"
TRAILER_BYTES = struct.calcsize(TRAILER_FORMAT)
MANIFEST_SCHEMA = "file string, documents long, tokens long"
DOCUMENTS_PER_READ = 1024
TOKENS_PER_READ = 1 << 21


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 1,
    file_tokens: int = 1 << 27,
) -> None:
    """Tokenize each document, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    Each task streams one ``doc_id`` range to files of up to roughly ``file_tokens`` tokens. The folder must be
    accessible to all executors and must not already contain a manifest. Null and empty texts encode to just
    ``end_id``, and no text is truncated. Every row is a separate document: rows with the same id are ordered by text
    hash, and null ids sort first. Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    encode = build_document_encoder(spark, tokenizer_file, end_id)
    width = (
        2
        if max(end_id, *Tokenizer.from_file(tokenizer_file).get_vocab().values())
        < 1 << 16
        else 4
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = encode(batches)
        for file_index, first_batch in enumerate(encoded_batches):
            file_name = f"{TaskContext.get().partitionId():08}-{file_index:05}-{uuid.uuid4().hex[:12]}.tokens"
            n_docs, n_tokens = _write_file(
                folder,
                file_name,
                chain([first_batch], encoded_batches),
                width,
                file_tokens,
            )
            yield pa.record_batch(
                {"file": [file_name], "documents": [n_docs], "tokens": [n_tokens]}
            )

    versioned = select_doc_texts(docs).withColumn("version", F.xxhash64("text"))
    sorted_docs = versioned.repartitionByRange(
        "doc_id", "version"
    ).sortWithinPartitions("doc_id", "version")
    sorted_docs.mapInArrow(write_partition, MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    Token ids are returned as little-endian unsigned 32-bit integers, regardless of their stored width.
    """
    folder = qualify_path(spark, folder)
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    file_offsets = running_sum(manifest, [], ["file"], F.col("tokens")).select(
        "file", F.coalesce("before", F.lit(0))
    )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, token_offset in zip(*batch.to_pydict().values()):
                with TokenFile(f"{folder}/{file_name}") as file:
                    yield from _read_documents(file, token_offset)

    schema = "doc_id long, start long, n_tokens long, ids binary"
    return file_offsets.repartitionByRange(max(1, manifest.count()), "file").mapInArrow(
        read_partition, schema
    )


class TokenFile:
    """Random-access reader for a token file. Only the encoded boundaries and document ids are held in memory."""

    def __init__(self, location: str):
        filesystem, path = resolve_arrow_path(location)
        self.source = filesystem.open_input_file(path)
        trailer = self.source.read_at(
            TRAILER_BYTES, max(0, self.source.size() - TRAILER_BYTES)
        )
        if len(trailer) < TRAILER_BYTES or not trailer.endswith(FORMAT_MAGIC):
            self.source.close()
            raise ValueError(f"{location} is not a complete token file")
        self.width, token_bytes, boundary_bytes, doc_id_bytes, _ = struct.unpack(
            TRAILER_FORMAT, trailer
        )
        self.boundaries = EliasFano.from_bytes(
            self.source.read_at(boundary_bytes, token_bytes)
        )
        self.names = EliasFano.from_bytes(
            self.source.read_at(doc_id_bytes, token_bytes + boundary_bytes)
        )

    def __enter__(self) -> "TokenFile":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.source.close()

    def __len__(self) -> int:
        return self.boundaries.count - 1

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index``."""
        return self.tokens(*self.boundaries.take([index, index + 1]))

    def tokens(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(
            self.source.read_at(self.width * (end - start), self.width * start),
            f"<u{self.width}",
        )

    def doc_ids(self, indices: np.ndarray) -> pa.Array:
        """Return the document ids at ``indices``, which must be in ascending order."""
        null_count = len(self) - self.names.count
        non_null_ids = pa.array(
            self.names.take(indices[indices >= null_count] - null_count)
        )
        return pa.concat_arrays(
            [pa.nulls(len(indices) - len(non_null_ids), pa.int64()), non_null_ids]
        )


def _write_file(
    folder: str,
    file_name: str,
    encoded_batches: Iterator[tuple],
    width: int,
    file_tokens: int,
) -> tuple[int, int]:
    """Write batches until the file is full or the input is exhausted. Return the document and token counts."""
    filesystem, path = resolve_arrow_path(folder)
    filesystem.create_dir(path)
    boundaries = [np.zeros(1, np.int64)]
    doc_ids = []
    n_tokens = 0
    with filesystem.open_output_stream(f"{path}/{file_name}") as sink:
        for batch, token_ids, bounds in encoded_batches:
            sink.write(token_ids.astype(f"<u{width}"))
            boundaries.append(n_tokens + bounds[1:])
            doc_ids.append(batch["doc_id"].drop_null().to_numpy().copy())
            n_tokens += len(token_ids)
            if n_tokens >= file_tokens:
                break
        sequences = [
            EliasFano.encode(np.concatenate(values)) for values in (boundaries, doc_ids)
        ]
        sections = [sequence.to_bytes() for sequence in sequences]
        sink.write(
            b"".join(
                [
                    *sections,
                    struct.pack(
                        TRAILER_FORMAT,
                        width,
                        width * n_tokens,
                        *map(len, sections),
                        FORMAT_MAGIC,
                    ),
                ]
            )
        )
    return sequences[0].count - 1, n_tokens


def _read_documents(file: TokenFile, token_offset: int) -> Iterator[pa.RecordBatch]:
    doc_index = 0
    while doc_index < len(file):
        bounds = file.boundaries.take(
            np.arange(doc_index, min(doc_index + DOCUMENTS_PER_READ, len(file)) + 1)
        )
        bounds = bounds[: max(2, np.searchsorted(bounds, bounds[0] + TOKENS_PER_READ))]
        columns = {
            "doc_id": file.doc_ids(np.arange(doc_index, doc_index + len(bounds) - 1)),
            "start": token_offset + bounds[:-1],
            "n_tokens": np.diff(bounds),
            "ids": serialise_token_ids(
                file.tokens(bounds[0], bounds[-1]), bounds - bounds[0]
            ),
        }
        yield pa.record_batch(columns)
        doc_index += len(bounds) - 1
