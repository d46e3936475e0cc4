"""Logistic mixing of bit predictors, learnt online."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Row

_PLACES = 32


class Mixer:
    """Gated weights and the final refinement of predicted bits.

    Predictors give log odds of a 1. The gate picks a set of weights; the
    weighted sum is the mixed log odds. The refinement counts how often such
    odds, at the same ``node``, came true, and the answer is the mean of both.
    """

    #: Schema of what one task has learnt.
    LEARNT = "weights binary, seen binary, n long"

    def __init__(self, gates: int, start: list[float], nodes: int):
        self.weights = np.tile(np.array(start, float), (gates, 1))
        chance = 1 / (1 + np.exp(12 - np.arange(_PLACES) / 1.25))
        self.seen = np.tile(np.stack([1 - chance, chance], -1) * 2, (nodes, 1, 1))

    def odds(self, inputs: np.ndarray, gate: np.ndarray) -> np.ndarray:
        """Mixed log odds of a 1; ``inputs`` has one row per predictor."""
        return np.clip(np.einsum("ki,ik->i", inputs, self.weights[gate]), -11.9, 11.9)

    def learn(self, inputs: np.ndarray, gate: np.ndarray, node: np.ndarray, bit: np.ndarray, count: np.ndarray, rate: float) -> None:
        """One step towards bits that occurred ``count`` times, scaled by how sharply each weight acts on them."""
        odds = self.odds(inputs, gate)
        chance = 1 / (1 + np.exp(-odds))
        for k, x in enumerate(inputs):
            slope = np.bincount(gate, (bit - chance) * count * x, len(self.weights))
            bend = np.bincount(gate, chance * (1 - chance) * count * x * x, len(self.weights))
            self.weights[:, k] += rate * np.clip(slope / (bend + 10), -1, 1)
        np.add.at(self.seen, (node, ((odds + 12) * 1.25 + 0.5).astype(np.int64), bit), count)

    def cost(self, inputs: np.ndarray, gate: np.ndarray, node: np.ndarray, bit: np.ndarray) -> np.ndarray:
        """Log10 probability of each bit."""
        odds = self.odds(inputs, gate)
        place = (odds + 12) * 1.25
        low = place.astype(np.int64)
        share = place - low
        came_true = self.seen[..., 1] / self.seen.sum(axis=-1)
        one = 0.5 / (1 + np.exp(-odds)) + 0.5 * (came_true[node, low] * (1 - share) + came_true[node, low + 1] * share)
        return np.log10(np.where(bit == 1, one, 1 - one))

    def learnt(self, n: int) -> pd.DataFrame:
        """What one task has learnt from ``n`` occurrences, as a row for the driver."""
        return pd.DataFrame({"weights": [self.weights.tobytes()], "seen": [self.seen.tobytes()], "n": [n]})

    def take_mean(self, tasks: Iterable[Row]) -> None:
        """Take over what several tasks have learnt: the mean of their weights and the sum of their counts."""
        tasks = list(tasks)
        total = sum(r.n for r in tasks)
        if total:
            self.weights = sum(r.n / total * np.frombuffer(r.weights).reshape(self.weights.shape) for r in tasks)
            self.seen = sum(np.frombuffer(r.seen).reshape(self.seen.shape) for r in tasks)
