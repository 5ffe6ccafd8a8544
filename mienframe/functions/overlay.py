"""Column functions for drawing captions on images and encoding images as PNG."""

from __future__ import annotations

import struct
import zlib

import numpy as np
from pyspark.sql import Column

from mienframe.functions.arrow import IMAGE_SCHEMA, per_row
from mienframe.functions.expressions import ColumnOrName

# Text offset from the top left, background box padding and minimum line height, in pixels.
TEXT_OFFSET = 10
BOX_PADDING = 6
LINE_HEIGHT = 16

# Uppercase 5x7 bitmap font. Each value holds the glyphs for its key's characters, side by side.
_BITMAP_FONT = {
    "ABCDEFGHIJKLM": """
        .###. ####. .###. ####. ##### ##### .###. #...# .###. ..### #...# #.... #...#
        #...# #...# #...# #...# #.... #.... #...# #...# ..#.. ...#. #..#. #.... ##.##
        #...# #...# #.... #...# #.... #.... #.... #...# ..#.. ...#. #.#.. #.... #.#.#
        ##### ####. #.... #...# ####. ####. #.### ##### ..#.. ...#. ##... #.... #.#.#
        #...# #...# #.... #...# #.... #.... #...# #...# ..#.. ...#. #.#.. #.... #...#
        #...# #...# #...# #...# #.... #.... #...# #...# ..#.. #..#. #..#. #.... #...#
        #...# ####. .###. ####. ##### #.... .###. #...# .###. .##.. #...# ##### #...#
    """,
    "NOPQRSTUVWXYZ": """
        #...# .###. ####. .###. ####. .#### ##### #...# #...# #...# #...# #...# #####
        ##..# #...# #...# #...# #...# #.... ..#.. #...# #...# #...# #...# #...# ....#
        ##..# #...# #...# #...# #...# #.... ..#.. #...# #...# #...# .#.#. .#.#. ...#.
        #.#.# #...# ####. #...# ####. .###. ..#.. #...# #...# #.#.# ..#.. ..#.. ..#..
        #..## #...# #.... #.#.# #.#.. ....# ..#.. #...# #...# #.#.# .#.#. ..#.. .#...
        #..## #...# #.... #..#. #..#. ....# ..#.. #...# .#.#. ##.## #...# ..#.. #....
        #...# .###. #.... .##.# #...# ####. ..#.. .###. ..#.. #...# #...# ..#.. #####
    """,
    "0123456789": """
        .###. ..#.. .###. ####. ...#. ##### .###. ##### .###. .###.
        #...# .##.. #...# ....# ..##. #.... #.... ....# #...# #...#
        #..## ..#.. ....# ....# .#.#. ####. #.... ...#. #...# #...#
        #.#.# ..#.. ...#. .###. #..#. ....# ####. ..#.. .###. .####
        ##..# ..#.. ..#.. ....# ##### ....# #...# .#... #...# ....#
        #...# ..#.. .#... ....# ...#. #...# #...# .#... #...# ....#
        .###. .###. ##### ####. ...#. .###. .###. .#... .###. .###.
    """,
    " ()%:|-_.=?": """
        ..... ...#. .#... ##..# ..... ..#.. ..... ..... ..... ..... .###.
        ..... ..#.. ..#.. ##..# ..#.. ..#.. ..... ..... ..... ..... #...#
        ..... .#... ...#. ...#. ..#.. ..#.. ..... ..... ..... ##### ....#
        ..... .#... ...#. ..#.. ..... ..#.. .###. ..... ..... ..... ...#.
        ..... .#... ...#. .#... ..#.. ..#.. ..... ..... ..... ##### ..#..
        ..... ..#.. ..#.. #..## ..#.. ..#.. ..... ..... .##.. ..... .....
        ..... ...#. .#... #..## ..... ..#.. ..... ##### .##.. ..... ..#..
    """,
}


def _parse_glyphs(characters: str, bitmap: str) -> dict[str, np.ndarray]:
    mask = np.array([list(glyph_row + ".") for glyph_row in bitmap.split()]) == "#"
    return dict(zip(characters, mask.reshape(7, len(characters), 6).swapaxes(0, 1)))


_GLYPHS = {
    character: glyph
    for characters, bitmap in _BITMAP_FONT.items()
    for character, glyph in _parse_glyphs(characters, bitmap).items()
}


def _upscale(picture: np.ndarray, factor: int) -> np.ndarray:
    return picture.repeat(factor, axis=0).repeat(factor, axis=1)


def _render_caption(picture: np.ndarray, text: str | None) -> np.ndarray:
    if not text:
        return picture
    mask = np.hstack(
        [_GLYPHS.get(character, _GLYPHS["?"]) for character in text.upper()]
    )[:, :-1]
    size = np.array(picture.shape[:2])
    margin = TEXT_OFFSET + BOX_PADDING
    canvas = picture.copy()
    target_scale = max(LINE_HEIGHT, len(canvas) // 20) // 8
    mask = _upscale(mask, max(1, min(target_scale, *((size - margin) // mask.shape))))
    offset = TEXT_OFFSET - BOX_PADDING
    box = 255 * np.pad(mask, BOX_PADDING).astype(np.uint8)[:, :, None]
    region = canvas[offset : offset + box.shape[0], offset : offset + box.shape[1]]
    region[:] = box[: region.shape[0], : region.shape[1]]
    return canvas


def draw_caption(image: ColumnOrName, caption: ColumnOrName) -> Column:
    """Return a copy of the image with a white caption on a black box at the top left.

    The image size is unchanged. The font scales with the image, and the box is clipped if it
    extends beyond the image bounds.
    """
    return per_row("draw_caption", _render_caption, IMAGE_SCHEMA, image, caption)


def _png_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def _to_png_bytes(picture: np.ndarray) -> bytes:
    height, width, channels = picture.shape
    header = struct.pack(">IIBBBBB", width, height, 8, {1: 0, 3: 2}[channels], 0, 0, 0)
    unfiltered_scanlines = np.pad(picture.reshape(height, -1), [(0, 0), (1, 0)])
    chunks = {
        b"IHDR": header,
        b"IDAT": zlib.compress(unfiltered_scanlines.tobytes()),
        b"IEND": b"",
    }
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        _png_chunk(*chunk) for chunk in chunks.items()
    )


def encode_png(image: ColumnOrName) -> Column:
    """Encode an image as PNG bytes."""
    return per_row("encode_png", _to_png_bytes, "binary", image)
