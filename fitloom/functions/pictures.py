"""Image columns, represented as PNG bytes plus a list of lazily applied transforms.

All geometry is computed in column expressions, which only append to the list. ``map_transformed_images`` then decodes
the PNG and applies the transforms in one pass, so full-size images are never sent between processes or shuffled.
"""

import struct
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BLOCK_SIDE = 16
_PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_PNG_HEADER = ">IIBBBBB"
_IMAGES_PER_BATCH = 32
# Deflate's maximum compression ratio. It caps the initial buffer size regardless of the size declared in the header.
_MAX_COMPRESSION_RATIO = 1032


def read_png_scanlines(content: bytes | None) -> tuple[np.ndarray, np.ndarray] | None:
    """Return the row filter types and filtered pixels, or None unless the input is a valid 8-bit grey or RGB PNG."""
    if not content or not content.startswith(_PNG_SIGNATURE):
        return None
    try:
        chunks, start = {}, len(_PNG_SIGNATURE)
        while b"IEND" not in chunks:
            size, chunk_type = struct.unpack_from(">I4s", content, start)
            end = start + 8 + size
            if struct.unpack_from(">I", content, end)[0] != zlib.crc32(
                content[start + 4 : end]
            ):
                return None
            chunks.setdefault(chunk_type, []).append(content[start + 8 : end])
            start = end + 4
        width, height, bit_depth, colour_type, _, _, interlaced = struct.unpack(
            _PNG_HEADER, chunks[b"IHDR"][0]
        )
        n_channels = {(8, 0, 0): 1, (8, 2, 0): 3}[bit_depth, colour_type, interlaced]
        compressed = b"".join(chunks[b"IDAT"])
        n_bytes = min(
            height * (1 + width * n_channels), _MAX_COMPRESSION_RATIO * len(compressed)
        )
        rows = np.frombuffer(
            zlib.decompress(compressed, bufsize=n_bytes), np.uint8
        ).reshape(height, -1)
        return (
            (rows[:, 0], rows[:, 1:].reshape(height, width, n_channels))
            if width and rows[:, 0].max() < 5
            else None
        )
    except (KeyError, ValueError, IndexError, struct.error, zlib.error):
        return None


def decode_png(content: bytes | None) -> np.ndarray | None:
    """Decode a PNG to an RGB array of shape (height, width, 3), or None if ``read_png_scanlines`` cannot read it."""
    if (scanlines := read_png_scanlines(content)) is None:
        return None
    filters, (height, width, n_channels) = scanlines[0], scanlines[1].shape
    pixels = np.empty((height + 1, width + 1, n_channels), np.uint8)
    pixels[0], pixels[:, 0], pixels[1:, 1:] = 0, 0, scanlines[1]
    if filters.max() <= 2:
        for filter_type, (prev_row, row) in zip(filters.tolist(), pairwise(pixels)):
            if filter_type == 1:
                row.cumsum(axis=0, dtype=np.uint8, out=row)
            elif filter_type == 2:
                row += prev_row
    else:
        # Each pixel depends only on its left and upper neighbours, so an anti-diagonal can be decoded in one step.
        for diagonal in range(2, height + width + 1):
            y = np.arange(max(1, diagonal - width), min(height + 1, diagonal))
            x = diagonal - y
            left, up, up_left = neighbours = np.stack(
                [pixels[y, x - 1], pixels[y - 1, x], pixels[y - 1, x - 1]]
            ).astype(int)
            paeth = np.choose(
                np.abs(left + up - up_left - neighbours).argmin(axis=0), neighbours
            )
            pixels[y, x] += np.choose(
                filters[y - 1, None], [0, left, up, (left + up) // 2, paeth]
            ).astype(np.uint8)
    return np.broadcast_to(pixels[1:, 1:], (height, width, 3))


def encode_png(pixels: np.ndarray) -> bytes:
    height, width, _ = pixels.shape
    compressed = zlib.compress(
        np.pad(pixels.reshape(height, -1), ((0, 0), (1, 0))).tobytes(), 3
    )
    chunks = (
        b"IHDR" + struct.pack(_PNG_HEADER, width, height, 8, 2, 0, 0, 0),
        b"IDAT" + compressed,
        b"IEND",
    )
    framed = (
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )
    return _PNG_SIGNATURE + b"".join(framed)


def _resample_area(
    pixels: np.ndarray, matrix: np.ndarray, width: int, height: int
) -> np.ndarray:
    """Resize by averaging the source area covered by each output pixel, using cumulative sums along each axis."""
    for scale, size in ((matrix[1, 1], height), (matrix[0, 0], width)):
        edges = np.minimum(np.arange(size + 1) * scale, len(pixels))
        indices = np.minimum(edges.astype(int), len(pixels) - 1)
        sums = (
            pixels.cumsum(axis=0, dtype=float)[indices]
            - (indices + 1 - edges)[:, None, None] * pixels[indices]
        )
        pixels = (np.diff(sums, axis=0) / np.diff(edges)[:, None, None]).swapaxes(0, 1)
    return pixels


def _resample_bicubic(
    pixels: np.ndarray, matrix: np.ndarray, width: int, height: int
) -> np.ndarray:
    """Resize by bicubic interpolation (Keys' kernel, a = -3/4, four taps per axis), replicating edge pixels."""
    for scale, size in ((matrix[1, 1], height), (matrix[0, 0], width)):
        centres = (np.arange(size) + 0.5) * scale - 0.5
        taps = np.floor(centres).astype(int) + np.arange(-1, 3)[:, None]
        d = np.abs(taps - centres)
        weights = np.where(
            d <= 1, (1.25 * d - 2.25) * d**2 + 1, -0.75 * (d - 1) * (d - 2) ** 2
        )
        pixels = np.einsum(
            "ti,tijc->jic", weights, pixels.take(taps, axis=0, mode="clip")
        )
    return np.clip(pixels, 0, 255)


def _resample_bilinear(
    pixels: np.ndarray, matrix: np.ndarray, width: int, height: int, outside: float
) -> np.ndarray:
    """Warp an image by ``matrix`` with bilinear interpolation, using ``outside`` as the out-of-bounds fill value."""
    left, top = np.floor(matrix[:2, 2])
    crop_fits = (
        0 <= left <= pixels.shape[1] - width and 0 <= top <= len(pixels) - height
    )
    if crop_fits and np.array_equal(matrix, [(1, 0, left), (0, 1, top), (0, 0, 1)]):
        return pixels[int(top) :, int(left) :][:height, :width].astype(float)
    *coords, scale = (
        a * np.arange(width) + b * np.arange(height)[:, None] + c for a, b, c in matrix
    )
    x, y = (
        np.clip(coord / np.maximum(scale, 1e-9), -1, limit)
        for coord, limit in zip(coords, pixels.shape[1::-1])
    )
    output = np.full((height, width, 3), outside)
    for row in (np.floor(y).astype(int), np.floor(y).astype(int) + 1):
        for column in (np.floor(x).astype(int), np.floor(x).astype(int) + 1):
            in_bounds = (
                (row >= 0)
                & (row < pixels.shape[0])
                & (column >= 0)
                & (column < pixels.shape[1])
            )
            weight = in_bounds * (1 - np.abs(y - row)) * (1 - np.abs(x - column))
            output += weight[..., None] * (
                pixels[row * in_bounds, column * in_bounds] - outside
            )
    return output


_RESAMPLERS = {
    "on_grey": partial(_resample_bilinear, outside=128.0),
    "on_black": partial(_resample_bilinear, outside=0.0),
    "averaged": _resample_area,
    "cubic": _resample_bicubic,
}


def make_transform(
    matrix: Sequence[Sequence[Column | float]],
    width: Column | int,
    height: Column | int,
    mode: Column | str = "on_grey",
) -> Column:
    """Build a transform with the given output size. The matrix maps output pixels (x, y, 1) to source coordinates.

    The last row of the matrix is optional. The 'on_grey' and 'on_black' modes sample bilinearly with that fill colour.
    The 'averaged' and 'cubic' modes only resize, using the first two diagonal entries as scale factors.
    """
    entries = [
        F.lit(entry).cast("double") for row in (*matrix, (0, 0, 1))[:3] for entry in row
    ]
    size_cols = [
        F.lit(size).cast("int").alias(name)
        for name, size in (("width", width), ("height", height))
    ]
    return F.struct(
        F.array(*entries).alias("matrix"), *size_cols, F.lit(mode).alias("how")
    )


def block_means(pixels: np.ndarray, block_size: int = BLOCK_SIDE) -> np.ndarray:
    """Return the mean colour of each complete ``block_size`` by ``block_size`` block of pixels."""
    height = pixels.shape[0] // block_size * block_size
    width = pixels.shape[1] // block_size * block_size
    vertical_sums = sum(
        pixels[y:height:block_size, :width].astype(np.int32) for y in range(block_size)
    )
    return (
        sum(vertical_sums[:, x::block_size] for x in range(block_size)) / block_size**2
    )


def apply_transforms(pixels: np.ndarray, transforms: list[dict]) -> np.ndarray:
    """Apply the transforms to an image in order, rounding to uint8 after each one."""
    for transform in transforms:
        resample = _RESAMPLERS[transform["how"]]
        matrix = np.reshape(transform["matrix"], (3, 3))
        pixels = np.rint(
            resample(pixels, matrix, transform["width"], transform["height"])
        ).astype(np.uint8)
    return pixels


def map_images(
    return_type: str, func: Callable[..., object], *arg_cols: Column | str
) -> Column:
    """Apply ``func`` to each row's decoded ``content`` and ``arg_cols``; null if any input is null or decoding fails.

    Results are produced in small batches to limit memory use. Each such column runs in its own Python worker per task,
    with its own copy of the PNG bytes, so compute everything a job step needs from an image in a single call.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @F.arrow_udf(return_type)
    def image_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = lru_cache(maxsize=1)(decode_png)

        def process_row(content: bytes | None, *args: object) -> object:
            return (
                None
                if None in args or (pixels := decode(content)) is None
                else func(pixels, *args)
            )

        for batch in batches:
            for start in range(0, len(batch), _IMAGES_PER_BATCH):
                columns = (
                    column.to_pylist()
                    for column in batch.slice(start, _IMAGES_PER_BATCH).flatten()
                )
                yield pa.array(list(map(process_row, *columns)), arrow_type)

    return image_udf(F.struct("content", *arg_cols))


def map_transformed_images(
    return_type: str,
    func: Callable[[np.ndarray], object],
    transforms_col: Column | str = "edits",
) -> Column:
    """Apply ``func`` to each row's decoded and transformed ``content``; null if any input is null or decoding fails."""
    return map_images(
        return_type,
        lambda pixels, transforms: func(apply_transforms(pixels, transforms)),
        transforms_col,
    )
