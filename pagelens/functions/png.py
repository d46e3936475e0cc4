"""PNG page scans as RGB pixels.

:class:`PngDecoder` is a decoder for the model stages in
:mod:`pagelens.operators.inference`; use one of your own for other formats.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

_SIGNATURE = b"\x89PNG\r\n\x1a\n"
#: Samples per pixel of each colour type: grey, RGB, palette, grey with alpha, RGB with alpha.
_SAMPLES = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
#: Samples that are undone one by one in the time that one diagonal takes.
_SAMPLES_PER_DIAGONAL = 500


class PngDecoder:
    """Decodes PNG files to ``(height, width, 3)`` arrays of 8-bit RGB.

    Grey values go to all three channels, deeper samples lose their low byte, and
    alpha is left out. Interlaced files and files that aren't whole raise a
    ``ValueError``.
    """

    def decode(self, data: bytes) -> np.ndarray:
        chunks = _chunks(data)
        if b"IHDR" not in chunks:
            raise ValueError("the file has no header")
        width, height, depth, colour, _, _, interlaced = struct.unpack(">IIBBBBB", chunks[b"IHDR"])
        if interlaced or colour not in _SAMPLES or not width or not height:
            raise ValueError("this kind of PNG file is not supported")
        samples = _SAMPLES[colour]
        stride = (width * samples * depth + 7) // 8
        size = height * (stride + 1)
        raw = zlib.decompressobj().decompress(chunks.get(b"IDAT", b""), size + 1)
        if len(raw) != size:
            raise ValueError("the file does not hold all pixels")
        lines = np.frombuffer(raw, np.uint8).reshape(height, stride + 1)
        plain = _unfiltered(lines[:, 0], lines[:, 1:], max(1, samples * depth // 8))
        pixels = _samples(plain, depth, width * samples).reshape(height, width, samples)
        if colour == 3:
            palette = np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)
            return palette[np.minimum(pixels[:, :, 0], len(palette) - 1)]
        if depth < 8:
            pixels = pixels * np.uint8(255 // ((1 << depth) - 1))
        return np.repeat(pixels[:, :, :1], 3, axis=2) if samples < 3 else pixels[:, :, :3]

    def size(self, image: np.ndarray) -> tuple[int, int]:
        """Width and height."""
        return image.shape[1], image.shape[0]

    def resize(self, image: np.ndarray, width: int, height: int) -> np.ndarray:
        """Every new pixel is the mean of the area it covers, so the page keeps its mean colour."""
        for axis, size in ((0, height), (1, width)):
            image = _area_means(image, axis, size)
        return np.rint(image).astype(np.uint8)


def _chunks(data: bytes) -> dict[bytes, bytes]:
    """The file's chunks by name, with the parts of its pixel data joined."""
    if not data.startswith(_SIGNATURE):
        raise ValueError("not a PNG file")
    found: dict[bytes, list[bytes]] = {}
    at = len(_SIGNATURE)
    while b"IEND" not in found:
        length, name = struct.unpack_from(">I4s", data.ljust(at + 8, b"\0"), at)
        body = data[at + 8 : at + 8 + length]
        check = data[at + 8 + length : at + 12 + length]
        if len(check) < 4 or zlib.crc32(name + body) != int.from_bytes(check, "big"):
            raise ValueError("the file is cut off or damaged")
        found.setdefault(name, []).append(body)
        at += 12 + length
    return {name: b"".join(parts) for name, parts in found.items()}


def _unfiltered(kinds: np.ndarray, lines: np.ndarray, step: int) -> np.ndarray:
    """The lines without their filters, which add up to three neighbours: left, above, and left above.

    Lines that use only the left or the upper neighbour are undone as a whole, one
    after the other. So are the others, sample by sample, while they are few. If
    they are many, the pixels are undone diagonal by diagonal: none needs another
    on its own diagonal, and all neighbours lie on the two before.
    """
    if kinds.max() > 4:
        raise ValueError("unknown line filter")
    height, pixels = len(lines), lines.reshape(len(lines), -1, step)
    width = pixels.shape[1]
    if np.count_nonzero(kinds > 2) * width * step <= _SAMPLES_PER_DIAGONAL * (width + height):
        out = pixels.copy()
        for row, kind in enumerate(kinds.tolist()):
            if kind == 1:
                np.add.accumulate(pixels[row], axis=0, dtype=np.uint8, out=out[row])
            elif kind == 2 and row:
                out[row] += out[row - 1]
            elif kind > 2:
                above = out[row - 1] if row else np.zeros_like(out[row])
                undo = _by_average if kind == 3 else _by_nearest
                for i in range(step):
                    out[row, :, i] = undo(pixels[row, :, i].tolist(), above[:, i].tolist())
        return out.reshape(height, -1)
    row = np.arange(height)
    # Diagonal t holds pixel t - r of every row r; two empty diagonals and one empty row stand for what lies outside.
    diagonals = np.zeros((width + height + 1, height + 1, step), np.int16)
    for r in row:
        diagonals[r + 2 : r + 2 + width, r + 1] = pixels[r]
    kind = np.repeat(kinds[:, None], step, axis=1)
    for t in range(width + height - 1):
        a, b = max(0, t - width + 1), min(height, t + 1)
        left, up, corner = diagonals[t + 1, a + 1 : b + 1], diagonals[t + 1, a:b], diagonals[t, a:b]
        by_left, by_up = np.abs(up - corner), np.abs(left - corner)
        by_corner = np.abs(left + up - 2 * corner)
        nearest = np.where((by_left <= by_up) & (by_left <= by_corner), left, np.where(by_up <= by_corner, up, corner))
        here = diagonals[t + 2, a + 1 : b + 1]
        here += np.choose(kind[a:b], (0, left, up, (left + up) >> 1, nearest))
        here &= 255
    out = np.empty(pixels.shape, np.uint8)
    for r in row:
        out[r] = diagonals[r + 2 : r + 2 + width, r + 1]
    return out.reshape(height, -1)


def _by_average(line: list[int], above: list[int]) -> list[int]:
    """One channel of a line, filtered by the mean of the left and the upper neighbour."""
    out, left = [], 0
    for value, up in zip(line, above):
        left = value + (left + up >> 1) & 255
        out.append(left)
    return out


def _by_nearest(line: list[int], above: list[int]) -> list[int]:
    """One channel of a line, filtered by the neighbour nearest to left + up - corner."""
    out, left, corner = [], 0, 0
    for value, up in zip(line, above):
        if up != corner:  # otherwise the left one is nearest
            by_left, by_up, by_corner = abs(up - corner), abs(left - corner), abs(left + up - 2 * corner)
            if by_left > by_up or by_left > by_corner:
                left = up if by_up <= by_corner else corner
        left = value + left & 255
        out.append(left)
        corner = up
    return out


def _samples(lines: np.ndarray, depth: int, count: int) -> np.ndarray:
    """The first ``count`` samples of each line."""
    if depth == 16:
        return lines[:, ::2][:, :count]
    if depth == 8:
        return lines[:, :count]
    bits = np.unpackbits(lines, axis=1).reshape(len(lines), -1, depth)
    return (bits * (1 << np.arange(depth - 1, -1, -1, dtype=np.uint8))).sum(axis=2, dtype=np.uint8)[:, :count]


def _area_means(image: np.ndarray, axis: int, size: int) -> np.ndarray:
    """``image`` with ``size`` pixels along an axis, for at most as many as it has."""
    old = image.shape[axis]
    if old == size:
        return image
    edges = np.arange(size + 1) * (old / size)
    first = edges[:-1].astype(np.int64)
    shape = [-1 if i == axis else 1 for i in range(image.ndim)]
    out = None
    for i in range(int(np.ceil(old / size)) + 1):  # as many old pixels as a new one can touch
        at = first + i
        part = np.clip(np.minimum(edges[1:], at + 1) - np.maximum(edges[:-1], at), 0, None) * (size / old)
        share = np.take(image, np.minimum(at, old - 1), axis) * part.astype(np.float32).reshape(shape)
        out = share if out is None else np.add(out, share, out=out)
    return out


class ChannelMeans:
    """An image encoder that gives the mean of each colour channel."""

    def encode(self, images: list[np.ndarray]) -> np.ndarray:
        return np.array([image.sum(axis=0).sum(axis=0) / (image.shape[0] * image.shape[1]) for image in images])
