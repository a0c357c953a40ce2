"""Map-side picture validation and descriptor extraction. Corrupt files produce nulls and never fail a task."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from vitrine.functions.pixels import Strip, explode_pixel_strips
from vitrine.kernels.batches import PACKED_DTYPE
from vitrine.kernels.block_colours import (
    ColourHistogramAccumulator,
    block_colour_histogram,
)
from vitrine.kernels.picture_formats import MAGIC_BYTES, FORMATS, detect_picture_format
from vitrine.kernels.png import Shape, inflate, to_rgb
from vitrine.schemas import BINARY, INT, STRING, struct_schema
from vitrine.sources.tables import Source, follow

# Takes same-sized pictures as a uint8 array indexed by (picture, y, x, channel); returns one descriptor per picture.
Extractor = Callable[[np.ndarray], np.ndarray]

# Number of decoded bytes a task buffers before running the extractor.
MAX_BUFFER_BYTES = 8 << 20

PHOTO_SCHEMA = struct_schema(format=STRING, width=INT, height=INT, vector=BINARY)


def with_shape(files: DataFrame) -> DataFrame:
    """Replace ``content`` with a ``shape`` struct (width, height, channels), null unless it is a plain 8-bit PNG."""

    def read_shapes(batch: pa.RecordBatch) -> list:
        return [
            picture and picture[0]
            for picture in map(inflate, batch["content"].to_pylist())
        ]

    return _replace(
        files,
        "content",
        StructField("shape", struct_schema(width=INT, height=INT, channels=INT)),
        read_shapes,
    )


def extract_descriptors(
    files: DataFrame,
    extractor: Extractor = block_colour_histogram,
    formats: Sequence[str] | None = None,
) -> DataFrame:
    """Replace ``content`` with its packed descriptor ``vector``. Without ``formats``, only plain 8-bit PNGs are decoded."""
    if formats:
        return extract_photo_descriptors(files, extractor, formats).select(
            *files.drop("content").columns, "vector"
        )

    def compute_vectors(batch: pa.RecordBatch) -> list:
        vectors_by_row = dict(
            _extract_vectors(
                map(inflate, batch["content"].to_pylist()), to_rgb, extractor
            )
        )
        return [vectors_by_row.get(row_index) for row_index in range(len(batch))]

    return _replace(files, "content", StructField("vector", BINARY), compute_vectors)


def extract_stored_descriptors(
    images: DataFrame,
    source: Source,
    extractor: Extractor = block_colour_histogram,
    formats: Sequence[str] | None = None,
) -> DataFrame:
    """Add the descriptor ``vector`` of the file at each row's ``image_path``, or a failure ``reason``.

    Each file is decoded once, regardless of how many rows reference it.
    """

    def decode_files(files: DataFrame) -> DataFrame:
        return extract_descriptors(
            files.select("image_path", F.lit(True).alias("is_stored"), "content"),
            extractor,
            formats,
        )

    failure_reason = F.when(F.isnull("is_stored"), "no_file").when(
        F.isnull("vector"), "undecodable"
    )
    return (
        follow(images, "image_path", source, "image_files", decode_files)
        .withColumn("reason", failure_reason)
        .drop("is_stored")
    )


def extract_photo_descriptors(
    files: DataFrame,
    extractor: Extractor | None = block_colour_histogram,
    formats: Sequence[str] = FORMATS,
) -> DataFrame:
    """Add the ``PHOTO_SCHEMA`` columns, which are null unless the content is a complete picture in one of ``formats``.

    Only the first frame is used. Greyscale is expanded to three channels, alpha is ignored, and all bit depths are
    converted to 8-bit. If ``extractor`` is None, pictures are only validated. No data is shuffled or written.

    Large pictures are decoded in strips. Validation and the default descriptor hold only one strip in memory,
    regardless of picture size. Any other extractor receives the reassembled picture, at three bytes per pixel.
    """
    make_accumulator = (
        ColourHistogramAccumulator
        if extractor is block_colour_histogram
        else extractor and partial(_PictureAssembler, extractor)
    )
    input_cols = files.columns
    field = pa.field("photo", to_arrow_type(PHOTO_SCHEMA))

    def process_strips(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        large_picture = None
        for batch in batches:
            photos, pictures = [], []
            for content, pixels, is_last in zip(
                batch["content"], batch["_pixels"], batch["_is_last"].to_pylist()
            ):
                strip = Strip.of(pixels.as_buffer()) if pixels.is_valid else None
                photo = None
                picture = None
                if large_picture or not is_last:
                    large_picture = large_picture or _LargePicture(
                        make_accumulator and make_accumulator(strip.width, strip.height)
                    )
                    large_picture.add(strip)
                if not is_last:
                    continue
                if (
                    strip
                    and (not large_picture or large_picture.is_sound)
                    and (fmt := detect_picture_format(content.as_py()))
                ):
                    photo = dict(
                        format=fmt,
                        width=strip.width,
                        height=strip.height,
                        vector=large_picture and large_picture.vector(),
                    )
                    picture = (
                        None
                        if large_picture
                        else (Shape(strip.width, strip.height, 3), strip.rgb)
                    )
                photos.append(photo)
                pictures.append(picture)
                large_picture = None
            for row_index, vector in (
                _extract_vectors(pictures, _stack_pictures, extractor)
                if extractor
                else ()
            ):
                photos[row_index]["vector"] = vector
            yield batch.select(input_cols).filter(batch["_is_last"]).append_column(
                field, pa.array(photos, field.type)
            )

    strips = explode_pixel_strips(
        files,
        F.substring("content", 1, 2).isin([MAGIC_BYTES[name][:2] for name in formats]),
    )
    schema = StructType(
        [*strips.select(input_cols).schema, StructField("photo", PHOTO_SCHEMA)]
    )
    return strips.mapInArrow(process_strips, schema).select(*input_cols, "photo.*")


class _PictureAssembler:
    """Reassembles a picture from strips for extractors that need the full picture."""

    def __init__(self, extractor: Extractor, width: int, height: int):
        self.extractor = extractor
        self.picture = np.zeros((1, height, width, 3), np.uint8)

    def add(self, pixels: np.ndarray, left: int, top: int) -> None:
        self.picture[:, top : top + pixels.shape[1], left : left + pixels.shape[2]] = (
            pixels
        )

    def descriptors(self) -> np.ndarray:
        return self.extractor(self.picture)


class _LargePicture:
    """Accumulates a multi-strip picture, which may span batches. A single corrupt strip invalidates it."""

    def __init__(self, tally: ColourHistogramAccumulator | _PictureAssembler | None):
        self.tally, self.is_sound = tally, True

    def add(self, strip: Strip | None) -> None:
        self.is_sound &= strip is not None
        if self.is_sound and self.tally:
            self.tally.add(
                np.frombuffer(strip.rgb, np.uint8).reshape(1, -1, strip.columns, 3),
                strip.left,
                strip.top,
            )

    def vector(self) -> bytes | None:
        return (
            self.tally and np.asarray(self.tally.descriptors(), PACKED_DTYPE).tobytes()
        )


def _replace(
    df: DataFrame,
    column: str,
    output_field: StructField,
    compute: Callable[[pa.RecordBatch], list],
) -> DataFrame:
    passthrough_schema = df.drop(column).schema
    passthrough_cols = passthrough_schema.names
    field = pa.field(output_field.name, to_arrow_type(output_field.dataType))

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(passthrough_cols).append_column(
                field, pa.array(compute(batch), field.type)
            )

    return df.mapInArrow(
        convert_batches, StructType([*passthrough_schema, output_field])
    )


def _extract_vectors(
    pictures: Iterable[tuple | None], stack_fn: Callable, extractor: Extractor
) -> Iterator[tuple[int, bytes]]:
    """Yield each picture's row index and packed vector, batching extractor calls by picture shape."""
    for shape, pictures_by_row in _group_by_shape(pictures):
        vectors = np.asarray(
            extractor(stack_fn(shape, list(pictures_by_row.values()))), PACKED_DTYPE
        )
        yield from zip(pictures_by_row, map(np.ndarray.tobytes, vectors), strict=True)


def _group_by_shape(pictures: Iterable[tuple | None]) -> Iterator[tuple[Shape, dict]]:
    by_shape, buffered_bytes = defaultdict(dict), 0
    for row_index, picture in enumerate(pictures):
        if picture:
            shape, by_shape[picture[0]][row_index] = picture
            buffered_bytes += 3 * shape.width * shape.height
        if buffered_bytes > MAX_BUFFER_BYTES:
            yield from by_shape.items()
            by_shape, buffered_bytes = defaultdict(dict), 0
    yield from by_shape.items()


def _stack_pictures(shape: Shape, pictures: Sequence[pa.Buffer]) -> np.ndarray:
    return np.frombuffer(b"".join(pictures), np.uint8).reshape(
        -1, shape.height, shape.width, shape.channels
    )
