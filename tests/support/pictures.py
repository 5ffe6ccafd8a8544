"""Reference PNG encoder and PNG/JPEG decoders, independent of the library's decoder."""

import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


def _make_png_chunk(chunk_type, data):
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def make_png(pixels, palette=None):
    """Encode a greyscale, greyscale-alpha, RGB or RGBA PNG, or an indexed PNG with ``palette``."""
    pixels = np.atleast_3d(np.asarray(pixels, np.uint8))
    height, width, channels = pixels.shape
    colour_type = 3 if palette is not None else {1: 0, 2: 4, 3: 2, 4: 6}[channels]
    chunks = [
        _make_png_chunk(
            b"IHDR", struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, 0)
        )
    ]
    if palette is not None:
        chunks.append(_make_png_chunk(b"PLTE", np.asarray(palette, np.uint8).tobytes()))
    scanlines = b"".join(b"\0" + scanline.tobytes() for scanline in pixels)
    chunks += [
        _make_png_chunk(b"IDAT", zlib.compress(scanlines)),
        _make_png_chunk(b"IEND", b""),
    ]
    return PNG_SIGNATURE + b"".join(chunks)


def _paeth_predictor(left, up, upper_left):
    return min(
        (left, up, upper_left),
        key=lambda candidate: abs(left + up - upper_left - candidate),
    )


def _read_png(content):
    chunks, offset = {}, 8
    while offset < len(content):
        size, chunk_type = struct.unpack_from(">I4s", content, offset)
        chunks[chunk_type] = (
            chunks.get(chunk_type, b"") + content[offset + 8 : offset + 8 + size]
        )
        offset += size + 12
    width, height, _, colour_type = struct.unpack_from(">IIBB", chunks[b"IHDR"])
    channels = _CHANNELS[colour_type]
    filtered = (
        np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8)
        .reshape(height, -1)
        .tolist()
    )
    scanlines = [[0] * ((width + 1) * channels)]
    for filter_type, *residuals in filtered:
        previous, scanline = scanlines[-1], [0] * channels
        for x, residual in enumerate(residuals):
            left = scanline[x]
            up = previous[x + channels]
            upper_left = previous[x]
            simple_predictors = 0, left, up, (left + up) // 2
            predictor = (
                _paeth_predictor(left, up, upper_left)
                if filter_type == 4
                else simple_predictors[filter_type]
            )
            scanline.append((residual + predictor) % 256)
        scanlines.append(scanline)
    pixels = np.array(scanlines).reshape(height + 1, width + 1, channels)[1:, 1:]
    if colour_type == 3:
        return (
            np.frombuffer(chunks[b"PLTE"], np.uint8)
            .reshape(-1, 3)[pixels[:, :, 0]]
            .astype(int)
        )
    return pixels[:, :, :3] if channels >= 3 else pixels[:, :, [0, 0, 0]]


_ZIGZAG = sorted(
    np.ndindex(8, 8), key=lambda pos: (sum(pos), pos[0] if sum(pos) % 2 else pos[1])
)
_DCT_BASIS = np.cos((2 * np.arange(8)[:, None] + 1) * np.arange(8) * np.pi / 16) / 2
_DCT_BASIS[:, 0] /= np.sqrt(2)


def _parse_huffman_tables(segment):
    while segment:
        counts, symbols, table, code = segment[1:17], iter(segment[17:]), {}, 0
        for length, count in enumerate(counts, 1):
            table |= {f"{code + n:0{length}b}": next(symbols) for n in range(count)}
            code = (code + count) * 2
        yield segment[0], table
        segment = segment[17 + sum(counts) :]


def _decode_symbol(bits, table):
    code = next(bits)
    while code not in table:
        code += next(bits)
    return table[code]


def _decode_signed(bits, size):
    value = int("".join(next(bits) for _ in range(size)) or "0", 2)
    return value if size == 0 or value >> (size - 1) else value - 2**size + 1


def _decode_block(bits, dc_table, ac_table):
    coeffs = [_decode_signed(bits, _decode_symbol(bits, dc_table))]
    while len(coeffs) < 64 and (symbol := _decode_symbol(bits, ac_table)):
        coeffs += [0] * (symbol >> 4) + [_decode_signed(bits, symbol & 15)]
    return coeffs + [0] * (64 - len(coeffs))


def _read_jpeg(content):
    """Decode a single-scan baseline JPEG. Subsampling and restart markers are not supported."""
    quant_tables, huffman_tables, offset, marker = {}, {}, 2, None
    while marker != 0xDA:
        marker, size = struct.unpack_from(">xBH", content, offset)
        segment, offset = content[offset + 4 : offset + 2 + size], offset + 2 + size
        if marker == 0xDB:
            quant_tables |= {
                segment[n]: list(segment[n + 1 : n + 65])
                for n in range(0, len(segment), 65)
            }
        elif marker == 0xC4:
            huffman_tables |= dict(_parse_huffman_tables(segment))
        elif marker == 0xC0:
            (height, width), quant_ids = (
                struct.unpack_from(">HH", segment, 1),
                segment[8::3],
            )
    huffman_ids = segment[2::2]
    bits = iter(
        "".join(f"{byte:08b}" for byte in content[offset:].replace(b"\xff\0", b"\xff"))
    )
    planes = np.zeros((len(quant_ids), height + 7, width + 7))
    prev_dc = [0] * len(quant_ids)
    for y, x, plane in np.ndindex(-(-height // 8), -(-width // 8), len(quant_ids)):
        coeffs = _decode_block(
            bits,
            huffman_tables[huffman_ids[plane] >> 4],
            huffman_tables[16 + huffman_ids[plane] % 16],
        )
        coeffs[0] = prev_dc[plane] = prev_dc[plane] + coeffs[0]
        dct_block = np.zeros((8, 8))
        dct_block[tuple(zip(*_ZIGZAG))] = np.multiply(
            coeffs, quant_tables[quant_ids[plane]]
        )
        planes[plane, 8 * y : 8 * y + 8, 8 * x : 8 * x + 8] = (
            _DCT_BASIS @ dct_block @ _DCT_BASIS.T
        )
    luma, *chroma = planes[:, :height, :width].round().clip(-128, 127)
    cb, cr = chroma or (0, 0)
    rgb = luma + 1.402 * cr, luma - 0.344136 * cb - 0.714136 * cr, luma + 1.772 * cb
    return (np.stack(rgb, axis=2) + 128).round().clip(0, 255).astype(int)


def decode_image(content):
    """Return the format and RGB pixels of a complete PNG or JPEG, else ``("unreadable", None)``."""
    if (
        content
        and content.startswith(PNG_SIGNATURE)
        and _make_png_chunk(b"IEND", b"") in content
    ):
        try:
            return "png", _read_png(content)
        except zlib.error:
            return "unreadable", None
    if content and content.startswith(b"\xff\xd8") and content.endswith(b"\xff\xd9"):
        return "jpeg", _read_jpeg(content)
    return "unreadable", None
