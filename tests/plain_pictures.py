"""NumPy reference implementations of resampling and perspective warping for testing the image transforms."""

import math

import numpy as np


def area_weights(n_old: int, n_new: int, span: float) -> np.ndarray:
    src = np.arange(n_old)
    dst = np.arange(n_new)[:, None]
    overlaps = np.maximum(
        np.minimum(src + 1, (dst + 1) * span) - np.maximum(src, dst * span), 0
    )
    return overlaps / overlaps.sum(axis=1, keepdims=True)


def cubic_weights(n_old: int, n_new: int, span: float, a: float = -0.75) -> np.ndarray:
    weights = np.zeros((n_new, n_old))
    for dst in range(n_new):
        centre = (dst + 0.5) * span - 0.5
        for src in range(math.floor(centre) - 1, math.floor(centre) + 3):
            d = abs(src - centre)
            weight = (
                (a + 2) * d**3 - (a + 3) * d**2 + 1
                if d <= 1
                else a * (d**3 - 5 * d**2 + 8 * d - 4)
            )
            weights[dst, min(max(src, 0), n_old - 1)] += weight
    return weights


def resample_image(
    pixels: np.ndarray, row_weights: np.ndarray, column_weights: np.ndarray
) -> np.ndarray:
    return np.clip(
        np.dstack(
            [
                row_weights @ pixels[..., channel] @ column_weights.T
                for channel in range(3)
            ]
        ),
        0,
        255,
    )


def sample_bilinear(
    pixels: np.ndarray, x: np.ndarray, y: np.ndarray, outside: float
) -> np.ndarray:
    padded = np.pad(
        pixels.astype(float), ((2, 2), (2, 2), (0, 0)), constant_values=outside
    )
    (x, left), (y, top) = (
        np.modf(np.clip(coords + 2, 0, size + 2))
        for coords, size in zip((x, y), pixels.shape[1::-1])
    )
    x, y, left, top = x[..., None], y[..., None], left.astype(int), top.astype(int)
    upper, lower = (
        padded[row, left] * (1 - x) + padded[row, left + 1] * x
        for row in (top, top + 1)
    )
    return upper * (1 - y) + lower * y


def average_pool(pixels: np.ndarray, pool_size: int = 16) -> np.ndarray:
    n_rows = pixels.shape[0] // pool_size
    n_columns = pixels.shape[1] // pool_size
    return (
        pixels[: n_rows * pool_size, : n_columns * pool_size]
        .reshape(n_rows, pool_size, n_columns, pool_size, 3)
        .mean(axis=(1, 3))
    )


def crop_face(image: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
    """Return the centre crop, the scale in source pixels per crop pixel, and the (x, y) crop offset."""
    scale = min(image.shape[:2]) / 128
    scaled = resample_image(
        image,
        *(area_weights(size, round(size / scale), scale) for size in image.shape[:2])
    )
    top, left = ((size - 128) // 2 for size in scaled.shape[:2])
    return scaled[top : top + 128, left : left + 128], scale, np.array([left, top])


def resize_to_plate(pixels: np.ndarray) -> np.ndarray:
    weight_fn = cubic_weights if pixels.shape[1] < 320 else area_weights
    return resample_image(
        pixels,
        *(
            weight_fn(n_old, n_new, n_old / n_new)
            for n_old, n_new in zip(pixels.shape, (64, 320))
        )
    )


def is_strictly_convex(corners: list) -> bool:
    edges = [
        complex(*b) - complex(*a) for a, b in zip(corners, [*corners[1:], corners[0]])
    ]
    return (
        abs(
            sum(
                np.sign((a.conjugate() * b).imag)
                for a, b in zip(edges, [*edges[1:], edges[0]])
            )
        )
        == 4
    )


def warp_perspective(image: np.ndarray, corners: list) -> np.ndarray:
    tl, tr, br, bl = corners
    width = int(max(math.dist(tl, tr), math.dist(bl, br)))
    height = int(max(math.dist(tl, bl), math.dist(tr, br)))
    equations = []
    for (u, v), (x, y) in zip(
        [(0, 0), (width, 0), (width, height), (0, height)], corners
    ):
        equations += [
            [u, v, 1, 0, 0, 0, -u * x, -v * x],
            [0, 0, 0, u, v, 1, -u * y, -v * y],
        ]
    homography = np.append(np.linalg.solve(equations, np.ravel(corners)), 1).reshape(
        3, 3
    )
    x, y, scale = np.tensordot(
        homography,
        [*np.meshgrid(range(width), range(height)), np.ones((height, width))],
        1,
    )
    return sample_bilinear(image, x / scale, y / scale, 0)
