"""Decode non-interlaced 8-bit greyscale, RGB and RGBA PNG files in batches of the same shape."""

import struct
import zlib
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Samples per pixel for the greyscale, RGB and RGBA colour types.
CHANNELS = {0: 1, 2: 3, 6: 4}
# Deflate data cannot expand by more than this factor when decompressed.
MAX_COMPRESSION_RATIO = 1032


class Shape(NamedTuple):
    width: int
    height: int
    channels: int


def inflate(content: bytes | None) -> tuple[Shape, bytes] | None:
    """Return a PNG's shape and its decompressed, still filtered scanlines, or None if it is incomplete or invalid."""
    if not content or not content.startswith(SIGNATURE):
        return None
    try:
        chunks = list(_iter_chunks(content))
        width, height, depth, colour_type, *methods = struct.unpack(
            ">IIBBBBB", chunks[0][1]
        )
        if (
            depth != 8
            or colour_type not in CHANNELS
            or any(methods)
            or not _has_valid_chunk_order(chunks, colour_type)
        ):
            return None
        stride = 1 + width * CHANNELS[colour_type]
        if not width or not 0 < height * stride <= MAX_COMPRESSION_RATIO * len(content):
            return None
        stream = zlib.decompressobj()
        scanlines = stream.decompress(
            b"".join(data for tag, data in chunks if tag == b"IDAT"),
            height * stride + 1,
        )
    except (ValueError, struct.error, zlib.error):
        return None
    if (
        not stream.eof
        or len(scanlines) != height * stride
        or max(scanlines[::stride]) > 4
    ):
        return None
    return Shape(width, height, CHANNELS[colour_type]), scanlines


def is_whole(content: bytes) -> bool:
    """Check that a PNG file of any type has all its chunks, in order and with valid checksums."""
    try:
        return _has_valid_chunk_order(
            list(_iter_chunks(content)), colour_type=content[25]
        )
    except (ValueError, struct.error):
        return False


def to_rgb(shape: Shape, pictures: Sequence[bytes]) -> np.ndarray:
    """Decode inflated pictures of one shape to a uint8 array indexed by picture, y, x and RGB. Alpha is dropped."""
    scanlines = np.frombuffer(b"".join(pictures), np.uint8).reshape(
        len(pictures), shape.height, -1
    )
    filter_types = scanlines[:, :, 0]
    pixels = (
        scanlines[:, :, 1:]
        .copy()
        .reshape(len(pictures), shape.height, shape.width, shape.channels)
    )
    is_filtered = filter_types.any(axis=1)
    if is_filtered.any():
        pixels[is_filtered] = _unfilter(pixels[is_filtered], filter_types[is_filtered])
    return pixels.repeat(3, axis=3) if shape.channels == 1 else pixels[..., :3]


def _iter_chunks(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    start, tag = len(SIGNATURE), None
    while tag != b"IEND":
        length, tag = struct.unpack_from(">I4s", content, start)
        end = start + 8 + length
        if struct.unpack_from(">I", content, end)[0] != zlib.crc32(
            content[start + 4 : end]
        ):
            raise ValueError("wrong checksum")
        yield tag, content[start + 8 : end]
        start = end + 4


def _has_valid_chunk_order(
    chunks: Sequence[tuple[bytes, bytes]], colour_type: int
) -> bool:
    """Check for IHDR first, an optional PLTE (colour only), consecutive IDATs, IEND and no other critical chunks."""
    critical_tags = [
        tag for tag, _ in groupby(tag for tag, _ in chunks) if not tag[:1].islower()
    ]
    if colour_type and critical_tags[1:2] == [b"PLTE"]:
        del critical_tags[1]
    return chunks[0][0] == b"IHDR" and critical_tags == [b"IHDR", b"IDAT", b"IEND"]


def _unfilter(deltas: np.ndarray, filter_types: np.ndarray) -> np.ndarray:
    """Reverse the scanline filters. A pixel depends only on its left and upper neighbours, so each
    anti-diagonal is reconstructed for all pictures in one vectorised step."""
    count, height, width, channels = deltas.shape
    padded = np.zeros((height + 1, width + 1, count, channels), np.int16)
    padded[1:, 1:] = deltas.transpose(1, 2, 0, 3)
    flat = padded.reshape(-1, count, channels)
    for diagonal in range(width + height - 1):
        top, bottom = max(0, diagonal - width + 1), min(height, diagonal + 1)
        start = top * width + diagonal
        up_left, up, left, current = (
            flat[start + offset :: width][: bottom - top]
            for offset in (0, 1, width + 1, width + 2)
        )
        dist_left = abs(up - up_left)
        dist_up = abs(left - up_left)
        dist_up_left = abs(left + up - 2 * up_left)
        paeth = np.where(
            dist_left <= np.minimum(dist_up, dist_up_left),
            left,
            np.where(dist_up <= dist_up_left, up, up_left),
        )
        current += np.choose(
            filter_types.T[top:bottom, :, None],
            [np.int16(0), left, up, (left + up) >> 1, paeth],
        )
        current &= 255
    return padded[1:, 1:].transpose(2, 0, 1, 3)
