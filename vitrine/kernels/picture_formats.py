"""Detect picture formats from magic bytes. Also check for truncation, since decoders fill in missing data."""

import re
import struct

from vitrine.kernels.png import SIGNATURE, is_whole

# The file signature of each format.
MAGIC_BYTES = {"jpeg": b"\xff\xd8\xff", "gif": b"GIF8", "bmp": b"BM", "png": SIGNATURE}
FORMATS = tuple(MAGIC_BYTES)

# In entropy-coded JPEG data, 0xFF is followed by a stuffed zero byte or a restart marker code.
JPEG_MARKER = re.compile(rb"\xff[^\x00\x01\xd0-\xd8\xff]")
JPEG_END = b"\xff\xd9"
GIF_PICTURE = 0x2C
GIF_EXTENSION = 0x21
GIF_END = 0x3B


def detect_picture_format(content: bytes | None) -> str | None:
    """Return the file's format from ``FORMATS``, or None if it is unrecognised or incomplete."""
    validators = {
        "jpeg": _is_complete_jpeg,
        "gif": _is_complete_gif,
        "bmp": lambda data: struct.unpack_from("<I", data, 2)[0] <= len(data),
        "png": is_whole,
    }
    for name, signature in MAGIC_BYTES.items():
        if content and content.startswith(signature):
            try:
                return name if validators[name](content) else None
            except (IndexError, struct.error):
                return None
    return None


def _is_complete_jpeg(content: bytes) -> bool:
    offset = 2
    while (marker := JPEG_MARKER.search(content, offset)) and marker[0] != JPEG_END:
        offset = marker.end() + struct.unpack_from(">H", content, marker.end())[0]
    return marker is not None


def _is_complete_gif(content: bytes) -> bool:
    def palette_bytes(flags: int) -> int:
        return 6 << (flags & 7) if flags & 0x80 else 0

    offset = 13 + palette_bytes(content[10])
    while content[offset] in (GIF_PICTURE, GIF_EXTENSION):
        offset += (
            11 + palette_bytes(content[offset + 9])
            if content[offset] == GIF_PICTURE
            else 2
        )
        while content[offset]:
            offset += 1 + content[offset]
        offset += 1
    return content[offset] == GIF_END
