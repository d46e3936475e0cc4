"""PNG decoding, and page scans on their way to a model; the image files are made here."""

import struct
import sys
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark import cloudpickle

from pagelens.functions import png as P
from pagelens.functions.png import ChannelMeans, PngDecoder
from pagelens.operators import inference as INF

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def filtered(lines, step, kinds):
    """Lines of samples with a PNG filter each, written pixel by pixel."""
    out, above = b"", [0] * len(lines[0])
    for kind, line in zip(kinds, lines):
        row = []
        for i, v in enumerate(line):
            a, b, c = (line[i - step] if i >= step else 0), above[i], (above[i - step] if i >= step else 0)
            near = min((abs(a + b - c - x), n, x) for n, x in enumerate((a, b, c)))[2]
            row.append((v - [0, a, b, (a + b) // 2, near][kind]) % 256)
        out, above = out + bytes([kind, *row]), line
    return out


def png(lines, width, colour, depth=8, step=1, palette=None, kinds=None, interlaced=0):
    lines = [list(map(int, line)) for line in lines]
    kinds = kinds or [i % 5 for i in range(len(lines))]
    chunk = lambda name, body: struct.pack(">I", len(body)) + name + body + struct.pack(">I", zlib.crc32(name + body))
    pixels = zlib.compress(filtered(lines, step, kinds))
    head = struct.pack(">IIBBBBB", width, len(lines), depth, colour, 0, 0, interlaced)
    parts = [chunk(b"IHDR", head), chunk(b"PLTE", palette) if palette else b"", chunk(b"IDAT", pixels[:9]), chunk(b"IDAT", pixels[9:]), chunk(b"IEND", b"")]
    return b"\x89PNG\r\n\x1a\n" + b"".join(parts)


@pytest.mark.parametrize("kinds", [[0, 1, 2, 1, 2, 0], [4, 3, 2, 1, 0, 4], [2] * 6])
@pytest.mark.parametrize("width", [1, 3, 17])
def test_all_kinds_of_pixels_come_back(kinds, width):
    rng, decode = np.random.default_rng(1), PngDecoder().decode
    rgb, grey = rng.integers(0, 256, (6, width, 3)), rng.integers(0, 256, (6, width))
    assert (decode(png(rgb.reshape(6, -1), width, 2, step=3, kinds=kinds)) == rgb).all()
    assert (decode(png(grey, width, 0, kinds=kinds)) == grey[:, :, None]).all()
    colours = rng.integers(0, 256, (256, 3), dtype=np.uint8)
    assert (decode(png(grey, width, 3, kinds=kinds, palette=colours.tobytes())) == colours[grey]).all()
    bits = rng.integers(0, 2, (6, width))
    assert (decode(png(np.packbits(bits, axis=1), width, 0, depth=1, kinds=kinds)) == 255 * bits[:, :, None]).all()


@pytest.mark.parametrize("per_diagonal", [0, 10**9])
def test_lines_and_diagonals_give_the_same_pixels(monkeypatch, per_diagonal):
    monkeypatch.setattr(P, "_SAMPLES_PER_DIAGONAL", per_diagonal)
    rgb = np.random.default_rng(2).integers(0, 256, (20, 9, 3))
    for kinds in ([4] * 20, [3] * 20, [2, 4, 1, 3, 0] * 4):
        assert (PngDecoder().decode(png(rgb.reshape(20, -1), 9, 2, step=3, kinds=kinds)) == rgb).all()


def test_a_few_filtered_lines_do_not_spread_the_page_over_its_diagonals():
    rgb = np.random.default_rng(3).integers(0, 256, (200, 200, 3))
    page = png(rgb.reshape(200, -1), 200, 2, step=3, kinds=[2, 2, 2, 2, 4] + [2] * 195)
    tracemalloc.start()
    try:
        assert (PngDecoder().decode(page) == rgb).all()
        assert tracemalloc.get_traced_memory()[1] < 5 * rgb.size
    finally:
        tracemalloc.stop()


def test_files_that_are_not_whole_are_refused():
    whole = png(np.full((5, 4), 7), 4, 0)
    assert PngDecoder().decode(whole).shape == (5, 4, 3)
    damaged = whole[:45] + bytes([whole[45] ^ 1]) + whole[46:]
    for data in [whole[:n] for n in range(len(whole))] + [b"%PDF", damaged, png(np.full((5, 4), 7), 4, 0, interlaced=1)]:
        with pytest.raises((ValueError, zlib.error)):
            PngDecoder().decode(data)


def test_shrinking_averages_areas():
    image = np.random.default_rng(2).integers(0, 256, (90, 70, 3), dtype=np.uint8)
    half = PngDecoder().resize(image, 35, 45)
    assert np.abs(half - image.reshape(45, 2, 35, 2, 3).mean(axis=(1, 3))).max() <= 0.5
    odd = PngDecoder().resize(image, 31, 47)
    assert odd.shape == (47, 31, 3) and np.abs(odd.mean(axis=(0, 1)) - image.mean(axis=(0, 1))).max() < 0.2


class Picky(ChannelMeans):
    """Fails on a whole batch that holds a black page."""

    def encode(self, images):
        if any(not image.any() for image in images):
            raise RuntimeError("black page")
        return super().encode(images)


def test_scans_reach_the_encoder_and_bad_ones_get_a_reason(spark):
    page = lambda w, h, v: png(np.full((h, w), v), w, 0, kinds=[2] * h)
    scans = [(1, page(40, 80, 200)), (2, page(9, 80, 200)), (3, page(40, 80, 200)[:-20]), (4, None), (5, b""), (6, b"GIF89a"), (7, page(40, 80, 0)), (8, page(30, 30, 9)), (1, page(40, 80, 200))]
    raw = spark.createDataFrame([(i, (b, None)) for i, b in scans], "id long, image struct<bytes:binary,path:string>").repartition(2)
    rows = INF.prepare_images(raw, PngDecoder(), Picky, batch_size=8, min_side=10, max_side=50, headers=False).collect()
    assert sorted((r.doc_id, r.width, r.height, r.new_width, r.new_height, r.features, r.reason) for r in rows) == [
        (1, 40, 80, 25, 50, [200.0] * 3, None),
        (2, 9, 80, None, None, None, "too_small"),
        (3, None, None, None, None, None, "undecodable"),
        (4, None, None, None, None, None, "no_bytes"),
        (5, None, None, None, None, None, "no_bytes"),
        (6, None, None, None, None, None, "undecodable"),
        (7, 40, 80, 25, 50, None, "encode_failed"),
        (8, 30, 30, 30, 30, [9.0] * 3, None),
    ]


def test_recognisers_read_image_files_too(spark):
    class Width:
        def recognize(self, images):
            return [[f"a page {image.shape[1]} pixels wide"] for image in images]

    raw = spark.createDataFrame([(i, (png(np.full((40, 30 * i), 5), 30 * i, 0, kinds=[2] * 40), None)) for i in (1, 2)], "id long, image struct<bytes:binary,path:string>")
    rows = INF.ocr_pages(raw, PngDecoder(), Width, min_side=10, max_side=50, headers=False).collect()
    assert {(r.doc_id, r.text_ocr, r.reason) for r in rows} == {(1, "a page 30 pixels wide", None), (2, "a page 50 pixels wide", None)}
