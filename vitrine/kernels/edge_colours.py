"""The colour and edge directivity descriptor (CEDD) of Chatzichristofis and Boutalis, ICVS 2008.

Each picture is split into a grid of up to 40x40 blocks. Blocks are classified by texture and fuzzy colour,
and the normalised 6x24 histogram is quantised to three bits per bin. Implementations differ in
how they split blocks, so do not mix these vectors with those from another implementation.
"""

import numpy as np

GRID_SIZE = 40

# MPEG-7 filters over a block's quadrants: non-directional, horizontal, vertical, 45 and 135 degrees.
SQRT_2 = 2**0.5
EDGE_FILTERS = np.array(
    [
        [2, -2, -2, 2],
        [1, 1, -1, -1],
        [1, -1, 1, -1],
        [SQRT_2, 0, 0, -SQRT_2],
        [0, SQRT_2, -SQRT_2, 0],
    ]
)
# The response below which a block is flat, and the fraction of the maximum response each edge type must exceed.
MIN_EDGE_STRENGTH = 14
EDGE_RATIO_THRESHOLDS = np.array([0.68, 0.98, 0.98, 0.98, 0.98])

# Overlapping hue ranges in degrees: red, orange, yellow, green, cyan, blue, magenta. Red wraps around.
HUE_RANGES = np.array(
    [[315, 10], [5, 50], [35, 85], [70, 165], [150, 205], [195, 280], [265, 330]]
)
# Overlap intervals between adjacent fuzzy sets, on a scale of 0..255.
GREY_TO_COLOUR = BLACK_TO_LIT = (10, 75)
GREY_TO_WHITE = (180, 220)
PALE_TO_STRONG = DARK_TO_BRIGHT = (68, 188)

# The eight quantisation levels for flat, non-directional, axis-aligned and diagonal bins.
FLAT_LEVELS = [0.00018, 0.02373, 0.06146, 0.11392, 0.17912, 0.26098, 0.34180, 0.55473]
NON_DIRECTIONAL_LEVELS = [
    0.00021,
    0.02249,
    0.06025,
    0.12071,
    0.18113,
    0.23413,
    0.32566,
    0.52070,
]
AXIS_ALIGNED_LEVELS = [
    0.00041,
    0.00488,
    0.01088,
    0.01817,
    0.02704,
    0.03813,
    0.05268,
    0.07956,
]
DIAGONAL_LEVELS = [
    0.00097,
    0.01073,
    0.02416,
    0.04156,
    0.06290,
    0.09307,
    0.13698,
    0.26290,
]
QUANTISATION_LEVELS = np.array(
    [
        FLAT_LEVELS,
        NON_DIRECTIONAL_LEVELS,
        AXIS_ALIGNED_LEVELS,
        AXIS_ALIGNED_LEVELS,
        DIAGONAL_LEVELS,
        DIAGONAL_LEVELS,
    ]
)


def edge_colour_histogram(pictures: np.ndarray) -> np.ndarray:
    """Return each picture's CEDD vector: 144 integers in 0..7, indexed by 24 * texture + colour."""
    quadrants = _compute_quadrant_means(pictures)
    textures = _classify_textures(quadrants)
    colours = _classify_colours(quadrants.mean(axis=2))
    counts = textures.transpose(0, 2, 1).astype(float) @ colours.astype(float)
    frequencies = counts / counts.sum(axis=(1, 2), keepdims=True)
    midpoints = (QUANTISATION_LEVELS[:, 1:] + QUANTISATION_LEVELS[:, :-1]) / 2
    return (
        (frequencies[..., None] > midpoints[:, None])
        .sum(axis=3)
        .reshape(len(pictures), -1)
    )


def _compute_quadrant_means(pictures: np.ndarray) -> np.ndarray:
    """Return mean colours indexed by picture, block, quadrant and channel. A one-pixel dimension is doubled."""
    means = pictures
    for axis in (1, 2):
        axis_length = means.shape[axis]
        num_segments = 2 * np.clip(axis_length // 2, 1, GRID_SIZE)
        offsets = np.arange(num_segments + 1) * axis_length // num_segments
        sizes = np.maximum(np.diff(offsets), 1).reshape(-1, *[1] * (3 - axis))
        means = np.add.reduceat(means, offsets[:-1], axis, dtype=float) / sizes
    count, rows, columns, _ = means.shape
    return (
        means.reshape(count, rows // 2, 2, columns // 2, 2, 3)
        .swapaxes(2, 3)
        .reshape(count, -1, 4, 3)
    )


def _classify_textures(quadrants: np.ndarray) -> np.ndarray:
    """Return six flags per block: flat, followed by the five edge types."""
    responses = abs(quadrants @ [0.299, 0.587, 0.114] @ EDGE_FILTERS.T)
    max_response = responses.max(axis=2, keepdims=True)
    is_flat = max_response < MIN_EDGE_STRENGTH
    return np.concatenate(
        [is_flat, ~is_flat & (responses > EDGE_RATIO_THRESHOLDS * max_response)], axis=2
    )


def _classify_colours(blocks: np.ndarray) -> np.ndarray:
    """Return 24 flags per block: white, grey, black, and the light, normal and dark shade of each hue."""
    hue, saturation, value = _to_hsv(blocks)
    achromatic, chromatic = _fuzzy_memberships(saturation, GREY_TO_COLOUR)
    black, non_black = _fuzzy_memberships(value, BLACK_TO_LIT)
    non_white, white = _fuzzy_memberships(value, GREY_TO_WHITE)
    pale, saturated = _fuzzy_memberships(saturation, PALE_TO_STRONG)
    dark, bright = _fuzzy_memberships(value, DARK_TO_BRIGHT)
    hue_offset = (hue[..., None] - HUE_RANGES[:, 0]) % 360
    hues = (
        (chromatic & non_black)[..., None]
        & (0 < hue_offset)
        & (hue_offset < np.diff(HUE_RANGES)[:, 0] % 360)
    )
    shades = (
        hues[..., None]
        & np.stack([pale & bright, saturated & bright, dark], axis=2)[:, :, None]
    )
    neutrals = np.stack(
        [achromatic & white, achromatic & non_black & non_white, black], axis=2
    )
    return np.concatenate([neutrals, shades.reshape(*hue.shape, -1)], axis=2)


def _fuzzy_memberships(
    values: np.ndarray, overlap: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return membership masks for the lower and upper fuzzy sets. Values inside the overlap belong to both."""
    return values < overlap[1], values > overlap[0]


def _to_hsv(rgb: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    red, green, blue = np.moveaxis(rgb, 2, 0)
    value = rgb.max(axis=2)
    chroma = value - rgb.min(axis=2)
    max_channel = rgb.argmax(axis=2)
    hue_offset = np.choose(
        max_channel, [green - blue, blue - red, red - green]
    ) / np.maximum(chroma, 1e-9)
    return (
        (120 * max_channel + 60 * hue_offset) % 360,
        255 * chroma / np.maximum(value, 1e-9),
        value,
    )
