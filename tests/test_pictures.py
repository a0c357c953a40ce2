"""Tests for image decoding and feature extraction. All images, including the corrupt ones, are synthetic."""

import os
import struct
import zlib
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from tests.support.building import (
    append_rows,
    at,
    bmp,
    cell,
    chunk,
    create_df,
    gif,
    make_palette_png,
    make_solid_png,
    png,
    collect_sorted_tuples,
)
from tests.support.running import get_executed_plan
from vitrine.functions.pixels import explode_pixel_strips
from vitrine.kernels import block_colours
from vitrine.kernels.block_colours import block_colour_histogram
from vitrine.kernels.edge_colours import edge_colour_histogram
from vitrine.kernels.picture_formats import detect_picture_format
from vitrine.kernels.png import SIGNATURE, inflate, to_rgb
from vitrine.operators.pictures import extract_photo_descriptors
from vitrine.plans.batch import rebuild_from_image_files
from vitrine.plans.features import (
    backfill_missing_features,
    extract_folder_descriptors,
    extract_colour_descriptors,
    scan_picture_folder,
)
from vitrine.session import STRIP_PIXELS
from vitrine.sinks.store import Store
from vitrine.sources.files import PictureFolder
from vitrine.sources.tables import read_table
from vitrine.streaming.descriptors import stream_describe_downloads

PIXELS = [[(1, 2, 3), (4, 5, 6)], [(7, 8, 9), (250, 251, 252)]]
shapes = st.tuples(
    st.integers(1, 3), st.integers(1, 7), st.integers(1, 7), st.sampled_from([1, 3, 4])
)


def make_grey_png(width: int, height: int, *chunks: bytes) -> bytes:
    header = chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 0, 0, 0, 0))
    return SIGNATURE + header + b"".join(chunks) + chunk(b"IEND", b"")


def data(scanlines: bytes) -> bytes:
    return chunk(b"IDAT", zlib.compress(scanlines))


def convert_to_jpeg(spark, content: bytes) -> bytes:
    output_stream = spark._jvm.java.io.ByteArrayOutputStream()
    image_io = spark._jvm.javax.imageio.ImageIO
    image_io.write(
        image_io.read(spark._jvm.java.io.ByteArrayInputStream(content)),
        "jpeg",
        output_stream,
    )
    return output_stream.toByteArray()


def get_nonzero_bins(image) -> set[tuple[int, int]]:
    """Return the nonzero bins of the edge and colour histogram as (texture, colour) pairs."""
    return {
        divmod(int(bin_index), 24)
        for bin_index in np.flatnonzero(
            edge_colour_histogram(np.array([image], np.uint8))
        )
    }


@settings(deadline=None, database=None, derandomize=True)
@given(
    arrays(np.uint8, shapes, fill=st.nothing()),
    st.lists(st.integers(0, 4), min_size=3, max_size=8),
)
def test_png_round_trips_with_any_scanline_filters(images, filters):
    inflated = [inflate(png(image, filters[i:])) for i, image in enumerate(images)]
    expected = images.repeat(3, axis=3) if images.shape[3] == 1 else images[..., :3]
    assert np.array_equal(
        to_rgb(inflated[0][0], [scanlines for _, scanlines in inflated]), expected
    )


def test_detects_truncation_and_corruption_at_every_offset():
    content = png(PIXELS, extra=chunk(b"tEXt", b"a\0b"))
    assert inflate(content)[0] == (2, 2, 3)
    for offset in range(len(content)):
        assert inflate(content[:offset]) is None
        assert (
            inflate(
                content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]
            )
            is None
        )


INVALID_PNGS = {
    "sixteen bits": png(PIXELS, depth=16),
    "interlaced": png(PIXELS, interlace=1),
    "unknown critical chunk": png(PIXELS, extra=chunk(b"ODDS", b"")),
    "no data": make_grey_png(1, 1),
    "no width": make_grey_png(0, 1, data(b"\0")),
    "too few rows": make_grey_png(1, 2, data(b"\0\1")),
    "too many rows": make_grey_png(1, 1, data(b"\0\1\0\1")),
    "unknown filter": make_grey_png(1, 1, data(b"\5\1")),
    "unfinished stream": make_grey_png(
        1, 1, chunk(b"IDAT", zlib.compress(b"\0\1")[:-2])
    ),
    "absurd size": make_grey_png(2**32 - 1, 2**32 - 1, data(b"\0\1")),
    "grey with a palette": make_grey_png(1, 1, chunk(b"PLTE", bytes(3)), data(b"\0\1")),
    "data in two runs": make_grey_png(
        1, 1, data(b"\0\1"), chunk(b"tEXt", b"a\0b"), chunk(b"IDAT", b"")
    ),
}


@pytest.mark.parametrize("fault", INVALID_PNGS)
def test_rejects_invalid_png_with_valid_checksums(fault):
    assert inflate(make_grey_png(1, 1, data(b"\0\1"))) is not None
    assert inflate(INVALID_PNGS[fault]) is None


def test_single_pixel_populates_only_first_block():
    (histogram,) = block_colour_histogram(np.array([[[(128, 64, 127)]]], np.uint8))
    assert histogram[10] == histogram.sum() == 7


@pytest.mark.parametrize(
    "colour, expected",
    [
        ((255, 255, 255), 0),
        ((128, 128, 128), 1),
        ((0, 0, 0), 2),
        ((255, 0, 0), 4),
        ((255, 255, 0), 10),
        ((0, 255, 0), 13),
        ((0, 0, 255), 19),
        ((255, 0, 255), 22),
    ],
)
@pytest.mark.parametrize("side", [1, 5, 100])
def test_solid_image_has_no_edges_and_one_colour_bin(colour, expected, side):
    assert get_nonzero_bins([[colour] * side] * side) == {(0, expected)}


@pytest.mark.parametrize(
    "tile, texture",
    [
        ([[255, 0], [0, 255]], 1),
        ([[255, 255], [0, 0]], 2),
        ([[255, 0], [255, 0]], 3),
        ([[255, 128], [128, 0]], 4),
        ([[128, 255], [0, 128]], 5),
    ],
)
def test_edge_directions(tile, texture):
    assert get_nonzero_bins(np.tile(np.array(tile)[..., None], (4, 4, 3))) == {
        (texture, 1)
    }


@pytest.mark.parametrize(
    "blocks, levels",
    [
        # Proportions 0.62, 0.25, 0.11 and 0.02 quantise to the non-edge levels 0.555, 0.261, 0.114 and 0.024.
        (
            {"white": 62, "black": 25, "red": 11, "blue": 2},
            {(0, 0): 7, (0, 2): 5, (0, 4): 3, (0, 19): 1},
        ),
        # Proportion 0.03 quantises to straight-edge level 4 (0.027), and 0.06 to non-directional-edge level 2.
        ({"black": 91, "stripe": 3, "chequer": 6}, {(0, 2): 7, (2, 1): 4, (1, 1): 2}),
        # Light grey counts as both white and grey, so 22 such blocks give each bin 22 of 122 counts, or 0.18.
        ({"black": 78, "light grey": 22}, {(0, 2): 7, (0, 0): 4, (0, 1): 4}),
    ],
)
def test_quantisation_levels_of_mixed_images(blocks, levels):
    solid_tiles = {
        "white": 255,
        "black": 0,
        "light grey": 200,
        "red": (255, 0, 0),
        "blue": (0, 0, 255),
    }
    tiles = solid_tiles | {
        "stripe": [[[255]], [[0]]],
        "chequer": [[[255], [0]], [[0], [255]]],
    }
    stacked_tiles = np.array(
        [
            np.broadcast_to(tiles[name], (2, 2, 3))
            for name, count in blocks.items()
            for _ in range(count)
        ]
    )
    image = (
        stacked_tiles.reshape(10, 10, 2, 2, 3)
        .swapaxes(1, 2)
        .reshape(1, 20, 20, 3)
        .astype(np.uint8)
    )
    assert {
        divmod(bin_index, 24): level
        for bin_index, level in enumerate(edge_colour_histogram(image)[0])
        if level
    } == levels


def test_uses_custom_extractor_and_quarantines_undecodable_files(spark, tmp_path, out):
    files = [
        ("/a", at(0), make_solid_png(9, 8, 7, 0)),
        ("/b", at(0), make_solid_png(5)),
        ("/c", at(0), b"<html>"),
    ]
    source = append_rows(tmp_path, image_files=files)
    descriptors_df = extract_colour_descriptors(
        spark, source, out, lambda images: images.mean(axis=(1, 2))
    )
    assert collect_sorted_tuples(descriptors_df) == [
        ("/a", [9, 8, 7]),
        ("/b", [5, 5, 5]),
    ]
    assert collect_sorted_tuples(Store(spark, out).rejected("pictures").read()) == [
        ("/c", "undecodable")
    ]


def test_folder_scan_includes_every_file(spark, tmp_path):
    files = {
        "cat/a%20b +c.txt": png(PIXELS),
        "broken.png": png(PIXELS)[:-20],
        "empty.png": b"",
    }
    files |= {
        "_Ab3 %41.png": png(PIXELS),
        ".hidden/deep/é.png": png(PIXELS),
        "cat/.a": b"",
    }
    files |= {
        "a:b/c.jpg:large": png(PIXELS),
        "[x]{y}*?#\\\n.gz": png(PIXELS),
        "k=v/a._COPYING_": b"",
        ".b.crc": b"",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    (tmp_path / os.fsdecode(b"caf\xe9")).write_bytes(
        files.setdefault("caf\\xe9", png(PIXELS))
    )
    scanned_df = scan_picture_folder(spark, str(tmp_path))
    expected = sorted(
        (f"/images/{name}", len(file_bytes), file_bytes == png(PIXELS))
        for name, file_bytes in files.items()
    )
    assert (
        collect_sorted_tuples(scanned_df, "file_path", "size_bytes", "decodable")
        == expected
    )
    assert scanned_df.inputFiles() == []


def test_follows_symlinks_unless_dangling_or_cyclic(spark, tmp_path):
    for name in ("top/cat/a", "elsewhere/b"):
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_bytes(name.encode())
    symlinks = {
        "top/owl": "elsewhere",
        "top/c": "top/cat/a",
        "top/cat/up": "top",
        "elsewhere/back": "top",
    }
    for name, target in (
        symlinks | {"top/itself": "top/itself", "top/lost": "nowhere"}
    ).items():
        (tmp_path / name).symlink_to(tmp_path / target)
    actual = collect_sorted_tuples(
        PictureFolder(spark, str(tmp_path / "top")).read(), "file_path", "content"
    )
    assert actual == [
        ("/images/c", b"top/cat/a"),
        ("/images/cat/a", b"top/cat/a"),
        ("/images/owl/b", b"elsewhere/b"),
    ]


def test_file_deleted_after_listing_is_skipped_only_with_ignore_missing_files(
    spark, tmp_path, configure
):
    for name in "ab":
        (tmp_path / name).write_bytes(b"x")
    folder = PictureFolder(spark, str(tmp_path))
    assert folder.listing().count() == 2
    (tmp_path / "a").unlink()
    with pytest.raises(Exception, match="FileNotFoundError"):
        folder.read().collect()
    configure({"spark.sql.files.ignoreMissingFiles": "true"})
    assert collect_sorted_tuples(folder.read(), "file_path") == [("/images/b",)]


def make_custom_png(
    samples: np.ndarray,
    colour_type: int,
    bit_depth: int,
    interlaced: bool,
    extra_chunks: bytes,
) -> bytes:
    adam7_passes = [
        (0, 0, 8, 8),
        (4, 0, 8, 8),
        (0, 4, 4, 8),
        (2, 0, 4, 4),
        (0, 2, 2, 4),
        (1, 0, 2, 2),
        (0, 1, 1, 2),
    ]
    scanlines = [
        row
        for x, y, dx, dy in (adam7_passes if interlaced else [(0, 0, 1, 1)])
        for row in samples[y::dy, x::dx]
    ]
    scanline_bits = (
        row.reshape(-1, 1) >> np.arange(bit_depth)[::-1] & 1
        for row in scanlines
        if row.size
    )
    header = struct.pack(
        ">IIBBBBB",
        samples.shape[1],
        len(samples),
        bit_depth,
        colour_type,
        0,
        0,
        interlaced,
    )
    idat_chunk = data(
        b"".join(b"\0" + np.packbits(row).tobytes() for row in scanline_bits)
    )
    return (
        SIGNATURE
        + chunk(b"IHDR", header)
        + extra_chunks
        + idat_chunk
        + chunk(b"IEND", b"")
    )


def decode_to_rgb(spark, contents: dict) -> dict:
    """Map each image name to its flattened RGB values, or to None if it cannot be decoded."""
    files_df = create_df(spark, contents.items(), "name string, content binary")
    descriptors_df = extract_photo_descriptors(
        files_df, lambda images: images.reshape(len(images), -1)
    )
    assert "Exchange" not in get_executed_plan(descriptors_df)
    vectors = collect_sorted_tuples(descriptors_df, "name", "vector")
    return {
        name: vector and np.frombuffer(vector, ">f8").tolist()
        for name, vector in vectors
    }


@pytest.fixture(
    params=[None, 200, 40, 5], ids=["whole", "many rows", "few rows", "parts of rows"]
)
def any_strips(request, configure):
    """Vary the strip size, using Arrow batches small enough that one image spans many batches."""
    if request.param:
        configure(
            {
                STRIP_PIXELS: request.param,
                "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
            }
        )


def test_all_png_variants_decode_to_8_bit_rgb(spark, any_strips):
    depths_by_colour_type = {
        0: [1, 2, 4, 8, 16],
        2: [8, 16],
        3: [1, 2, 4, 8],
        4: [8, 16],
        6: [8, 16],
    }
    rng = np.random.default_rng(0)
    contents = {}
    expected = {}
    for colour_type, interlaced, transparent in product(
        depths_by_colour_type, (False, True), (False, True)
    ):
        for bit_depth in depths_by_colour_type[colour_type]:
            samples = rng.integers(
                0, 2**bit_depth, (11, 13, {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}[colour_type])
            )
            extra_chunks = chunk(b"gAMA", struct.pack(">I", 100_000))
            transparency_data = samples[0, 0].astype(">u2").tobytes()
            if colour_type == 3:
                palette = rng.integers(0, 256, (2**bit_depth, 3), np.uint8)
                extra_chunks = extra_chunks + chunk(b"PLTE", palette.tobytes())
                transparency_data = b"\0\x80"
                rgb = palette[samples[..., 0]]
            else:
                samples_8bit = (
                    samples >> 8
                    if bit_depth == 16
                    else samples * 255 // (2**bit_depth - 1)
                )
                rgb = samples_8bit[..., [0, 1, 2] if colour_type & 2 else [0, 0, 0]]
            extra_chunks += chunk(b"tRNS", transparency_data) * (
                transparent and colour_type < 4
            )
            name = repr((colour_type, bit_depth, interlaced, transparent))
            contents[name] = make_custom_png(
                samples, colour_type, bit_depth, interlaced, extra_chunks
            )
            expected[name] = rgb.ravel().tolist()
    decoded = decode_to_rgb(spark, contents)
    assert [name for name in expected if decoded[name] != expected[name]] == []


def test_corrupt_photos_produce_no_descriptor(spark, any_strips):
    noise_png = png(np.random.default_rng(0).integers(0, 256, (48, 48, 3)))
    valid_jpeg = convert_to_jpeg(spark, noise_png)
    faults = [
        "unknown critical chunk",
        "no data",
        "no width",
        "too few rows",
        "unknown filter",
        "data in two runs",
    ]
    contents = {fault: INVALID_PNGS[fault] for fault in faults} | {"nothing": None}
    contents["false size"] = make_grey_png(40_000, 40_000, data(b"\0"))
    contents["cut off and closed again"] = (
        valid_jpeg[: len(valid_jpeg) * 3 // 4] + valid_jpeg[-2:]
    )
    decoded = decode_to_rgb(spark, contents | {"whole": valid_jpeg})
    assert [name for name, pixels in decoded.items() if pixels] == ["whole"]


@pytest.mark.parametrize(
    "extractor",
    [
        None,
        block_colour_histogram,
        lambda images: [[zlib.crc32(image.tobytes())] for image in images],
    ],
)
def test_sample_photo_descriptors_are_independent_of_strip_size(
    spark, sample_dir, configure, extractor
):
    files_df = read_table(spark, f"{sample_dir}/../sf0.1", "photo_files")
    expected = collect_sorted_tuples(extract_photo_descriptors(files_df, extractor))
    configure({STRIP_PIXELS: 1500})
    assert (
        collect_sorted_tuples(extract_photo_descriptors(files_df, extractor))
        == expected
    )


def test_highly_compressed_image_is_decoded_in_bounded_strips(spark):
    side = 9000
    header = chunk(b"IHDR", struct.pack(">IIBBBBB", side, side, 1, 0, 0, 0, 0))
    one_third_white_row = b"\0" + b"\xff" * (side // 24) + bytes(side // 12)
    content = (
        SIGNATURE + header + data(one_third_white_row * side) + chunk(b"IEND", b"")
    )
    files_df = create_df(spark, [("large", content)], "name string, content binary")
    strip_sizes = [
        size
        for (size,) in collect_sorted_tuples(
            explode_pixel_strips(files_df, F.lit(True)), "length(_pixels)"
        )
    ]
    assert (
        len(content) < 100_000
        and max(strip_sizes) < 51_000_000
        and sum(strip_sizes) > 3 * side**2
    )
    ((width, vector),) = collect_sorted_tuples(
        extract_photo_descriptors(files_df), "width", "vector"
    )
    expected = [
        7.0 * (colour == (0 if block % 3 else 15))
        for block in range(9)
        for colour in range(16)
    ]
    assert width == side and np.frombuffer(vector, ">f8").tolist() == expected


@pytest.mark.parametrize("at_once", [3, 50, 10_000])
def test_chunked_histogram_matches_per_pixel_counts(monkeypatch, at_once):
    monkeypatch.setattr(block_colours, "PIXELS_AT_ONCE", at_once)
    images = np.random.default_rng(0).integers(0, 256, (2, 7, 8, 3), np.uint8)
    counts = np.zeros((2, 9, 16), int)
    for image_index, y, x in np.ndindex(2, 7, 8):
        red, green, blue = images[image_index, y, x]
        counts[
            image_index,
            3 * (3 * y // 7) + 3 * x // 8,
            8 * (red // 128) + 2 * (green // 64) + blue // 128,
        ] += 1
    expected = 7 * counts // counts.sum(axis=2, keepdims=True)
    assert np.array_equal(block_colour_histogram(images), expected.reshape(2, -1))


def test_extracts_descriptors_from_mixed_format_folder(spark, tmp_path):
    files = {
        "a": bmp(1, 2, 3),
        "b": bmp(1, 2, 3),
        "c": gif(4, 5, 6),
        "d": make_palette_png(7, 8, 9),
    }
    files["e"] = make_solid_png(9, 8, 7, 255)
    for name, content in (
        files | {"page": b"<html>", "sham": b"BM" + bytes(60)}
    ).items():
        (tmp_path / name).write_bytes(content)
    descriptors_df = extract_folder_descriptors(
        spark, str(tmp_path), lambda images: images.mean(axis=(1, 2))
    )
    expected = [[1, 2, 3], [1, 2, 3], [4, 5, 6], [7, 8, 9], [9, 8, 7]]
    assert collect_sorted_tuples(descriptors_df) == [
        (f"/images/{name}", colour) for name, colour in zip(files, expected)
    ]


@pytest.mark.parametrize("job", [stream_describe_downloads, backfill_missing_features])
def test_extracts_stored_photo_descriptors_only_for_enabled_formats(
    spark, tmp_path, job
):
    source = append_rows(
        tmp_path,
        image_files=[
            ("/a", at(0), convert_to_jpeg(spark, make_solid_png(200, 100, 30)))
        ],
        images=[("a", "cat", "/a", None, at(0))],
        image_cells=[cell("a", "image_path", 0, "/a")],
    )
    assert job(spark, source).dropna().isEmpty()
    assert collect_sorted_tuples(
        job(spark, source, formats=["jpeg"]), "features[10]"
    ) == [(7,)]


def test_extracts_jpeg_descriptor_and_rejects_truncated_images(spark, tmp_path, out):
    valid_images = {
        "jpeg": convert_to_jpeg(spark, make_solid_png(200, 100, 30)),
        "gif": gif(1, 2, 3),
        "bmp": bmp(1, 2, 3),
    }
    valid_images["png"] = make_palette_png(1, 2, 3)
    for image_format, content in valid_images.items():
        assert detect_picture_format(content) == image_format
        assert {
            detect_picture_format(content[:end]) for end in range(len(content))
        } == {None}

    source = append_rows(
        tmp_path, image_files=[("/images/cat/a", at(0), valid_images["jpeg"])]
    )
    rebuilt_df = rebuild_from_image_files(spark, source, out, formats=["jpeg"])
    assert collect_sorted_tuples(rebuilt_df, "cluster_center") == [
        ([7.0 * (bin_index % 16 == 10) for bin_index in range(144)],)
    ]
