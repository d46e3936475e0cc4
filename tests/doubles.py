"""Deterministic stand-in models for the model-stage tests.

Made up for the tests; they prove the Spark jobs, not OCR or embedding quality.
"""

import hashlib
import re

import numpy as np

_HEADER = re.compile(rb"^([0-9]+) ([0-9]+)\n")


class Decoder:
    def decode(self, data):
        m = _HEADER.match(data or b"")
        if not m:
            raise ValueError("no header")
        raw = data[m.end():]
        try:
            lines = [x for x in raw.decode("utf-8").split("\n") if x]
        except UnicodeDecodeError:
            lines = []  # a pixel body, not printed text
        return {"width": int(m.group(1)), "height": int(m.group(2)), "lines": lines, "body": raw}

    def size(self, image):
        return image["width"], image["height"]

    def resize(self, image, width, height):
        return {**image, "width": width, "height": height}


class Recognizer:
    def __init__(self, fail_on=()):
        self.fail_on = set(fail_on)

    def recognize(self, images):
        out = []
        for img in images:
            if any(marker in line for line in img["lines"] for marker in self.fail_on):
                raise RuntimeError("recogniser failed")
            out.append(img["lines"])
        return out


class Encoder:
    dim = 8

    def encode(self, texts, max_tokens):
        toks = [t.split()[:max_tokens] for t in texts]
        width = max(1, max(len(t) for t in toks))
        out = np.zeros((len(texts), width, self.dim), dtype=np.float32)
        mask = np.zeros((len(texts), width), dtype=np.int32)
        for i, ts in enumerate(toks):
            for j, tok in enumerate(ts):
                d = hashlib.md5(tok.encode()).digest()[: self.dim]
                out[i, j] = [b % 7 - 3 for b in d]
                mask[i, j] = 1
        return out, mask


def encoder_factory():
    return Encoder()


def recognizer_factory(fail_on=("BOOM",)):
    def make():
        return Recognizer(fail_on)

    return make


def broken_factory():
    raise RuntimeError("cannot load model")


class PixelEncoder:
    def encode(self, images):
        return np.array([[img["width"], img["height"], len(img["lines"])] for img in images], dtype=np.float32)


def pixel_factory():
    return PixelEncoder()


