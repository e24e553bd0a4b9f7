"""Decoding and preprocessing of leaf photos in binary PPM (colour) and PGM (greyscale) format."""

import re
from collections.abc import Callable

import numpy as np

# Decodes file bytes into a (height, width, 3) uint8 RGB array. Raises `ValueError` or `OSError` on failure.
Decoder = Callable[[bytes], np.ndarray]

_NETPBM_HEADER = re.compile(rb"P([56])\n(\d{1,9}) (\d{1,9})\n255\n")


def decode_photo(data: bytes) -> np.ndarray:
    """Decode a binary PPM or PGM image into a (height, width, 3) RGB array. Raises `ValueError` for other input."""
    header = _NETPBM_HEADER.match(data)
    if header is None:
        raise ValueError("not a binary PPM or PGM image")
    channels = 3 if header[1] == b"6" else 1
    width = int(header[2])
    height = int(header[3])
    expected_size = width * height * channels
    actual_size = len(data) - header.end()
    if actual_size != expected_size or not actual_size:
        raise ValueError(
            f"{actual_size} bytes of pixels for a picture of {width} x {height}"
        )
    pixels = np.frombuffer(data, np.uint8, offset=header.end()).reshape(
        height, width, channels
    )
    return np.broadcast_to(pixels, (height, width, 3))


def preprocess_photo(pixels: np.ndarray, target_size: int) -> np.ndarray:
    """Resize a photo to a square using nearest-neighbour sampling at pixel centres, and normalise to [0, 1]."""
    row_indices, col_indices = (
        (2 * np.arange(target_size) + 1) * size // (2 * target_size)
        for size in pixels.shape[:2]
    )
    unique_rows, inverse_indices = np.unique(row_indices, return_inverse=True)
    return (pixels[unique_rows].take(col_indices, axis=1) / 255).take(
        inverse_indices, axis=0
    )
