"""The default descriptor: a coarse colour histogram for each block of a 3x3 grid over the image."""

from itertools import product

import numpy as np

GRID_SIZE = 3
NUM_COLOURS = 16
MAX_LEVEL = 7
# Binning needs about 30 bytes of memory per pixel, so pixels are processed in chunks of this size.
PIXELS_AT_ONCE = 1 << 19


def block_colour_histogram(pictures: np.ndarray) -> np.ndarray:
    """Compute 144 integers in 0..7 per image: the proportions of 16 colours in each block of a 3x3 grid.

    Colours are quantised to two levels of red, four of green and two of blue.
    """
    count, height, width, _ = pictures.shape
    accumulator = ColourHistogramAccumulator(width, height, count)
    accumulator.add(pictures, 0, 0)
    return accumulator.descriptors()


class ColourHistogramAccumulator:
    """Compute ``block_colour_histogram`` incrementally from image tiles, storing only the bin counts."""

    def __init__(self, width: int, height: int, count: int = 1):
        self.width, self.height = width, height
        self.pixels = np.zeros((count, GRID_SIZE**2, NUM_COLOURS), np.int64)

    def add(self, tiles: np.ndarray, left: int, top: int) -> None:
        """Add one tile per image to the histograms. All tiles cover the same region."""
        count, num_rows, num_columns, _ = tiles.shape
        chunk_width = min(num_columns, PIXELS_AT_ONCE)
        chunk_height = max(1, PIXELS_AT_ONCE // (count * chunk_width))
        for y, x in product(
            range(0, num_rows, chunk_height), range(0, num_columns, chunk_width)
        ):
            self._count(
                tiles[:, y : y + chunk_height, x : x + chunk_width], left + x, top + y
            )

    def descriptors(self) -> np.ndarray:
        pixels_per_block = np.maximum(self.pixels.sum(axis=2, keepdims=True), 1)
        return (MAX_LEVEL * self.pixels // pixels_per_block).reshape(
            len(self.pixels), -1
        )

    def _count(self, tiles: np.ndarray, left: int, top: int) -> None:
        count, num_rows, num_columns, _ = tiles.shape
        ys = np.arange(top, top + num_rows)
        xs = np.arange(left, left + num_columns)
        blocks = (
            GRID_SIZE * (GRID_SIZE * ys // self.height)[:, None]
            + GRID_SIZE * xs // self.width
        )
        colours = (
            8 * (tiles[..., 0] >> 7) + 2 * (tiles[..., 1] >> 6) + (tiles[..., 2] >> 7)
        )
        bins = (
            NUM_COLOURS * (GRID_SIZE**2 * np.arange(count)[:, None, None] + blocks)
            + colours
        )
        self.pixels += np.bincount(bins.ravel(), minlength=self.pixels.size).reshape(
            self.pixels.shape
        )
