"""Scores document quality with random Fourier features and ridge regression.

Text statistics are standardised and mapped to cosines of random projections,
which approximate a Gaussian kernel. Each partition sums its part of the normal
equations, so the fit reads every labelled row and gathers one small matrix. An
isotonic step turns ridge values into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtide.llm.storage import stored
from flowtide.llm.text_statistics import RATIOS, ratios, with_statistics

FEATURES = 96
BINS = 400


@dataclass(frozen=True)
class QualityModel:
    """``predict`` maps a matrix of text ratios to probabilities of label 1."""

    mean: np.ndarray
    deviation: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def mapped(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.deviation, -8, 8)
        cosines = np.sqrt(2 / len(self.phases)) * np.cos(z @ self.directions + self.phases)
        return np.column_stack((np.ones(len(z)), z, cosines))

    def value(self, x: np.ndarray) -> np.ndarray:
        return self.mapped(x) @ self.weights

    def predict(self, x: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.value(x), self.steps, self.levels), 0, 1)


def _isotonic(values: np.ndarray, good: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pools neighbouring bins until the share of good rows never falls."""
    blocks: list[list[float]] = []
    for v, g, n in zip(values, good, count):
        blocks.append([v * n, g, n])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    table = np.array(blocks)
    return table[:, 0] / table[:, 2], table[:, 1] / table[:, 2]


def _matrix(frame: pd.DataFrame) -> np.ndarray:
    return frame[list(RATIOS)].to_numpy(float)


def fit_quality(rows: DataFrame, label: str, seed: int = 11, ridge: float = 1e-3,
                width: float = 3.0) -> QualityModel | None:
    """Fits on every row of ``rows``: the text ratios and a 0/1 ``label``.

    Returns None when there are no labelled rows.
    """
    names = list(RATIOS)
    s = rows.select(F.count(label), *(f(n) for n in names for f in (F.avg, F.stddev_pop))).first()
    if not s[0]:
        return None
    mean, deviation = np.array(s[1::2], float), np.array(s[2::2], float)
    rng = np.random.default_rng(seed)
    size = 1 + len(names) + FEATURES
    model = QualityModel(mean, np.where(deviation > 1e-9, deviation, 1.0),
                         rng.normal(0, 1 / width, (len(names), FEATURES)),
                         rng.uniform(0, 2 * np.pi, FEATURES), np.zeros(size), np.zeros(1), np.zeros(1))

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size + 1))
        for frame in frames:
            x = model.mapped(_matrix(frame))
            total += x.T @ np.column_stack((x, frame[label].to_numpy(float)))
        row, column = np.triu_indices(size, 0, size + 1)
        yield pd.DataFrame({"row": row, "column": column, "value": total[row, column]})

    parts = rows.select(*names, label).mapInPandas(sums, "row int, column int, value double")
    found = parts.groupBy("row", "column").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros((size, size + 1))
    total[found["row"], found["column"]] = found["value"]
    gram = np.triu(total[:, :size]) + np.triu(total[:, :size], 1).T
    weights = np.linalg.solve(gram + ridge * s[0] * np.eye(size), total[:, size])
    model = QualityModel(model.mean, model.deviation, model.directions, model.phases, weights,
                         model.steps, model.levels)

    def binned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            value = np.clip(model.value(_matrix(frame)), -0.5, 1.5)
            yield pd.DataFrame({"bin": np.floor((value + 0.5) / 2 * BINS).astype(int), "value": value,
                                "good": frame[label].to_numpy(float)})

    bins = (rows.select(*names, label).mapInPandas(binned, "bin int, value double, good double")
            .groupBy("bin").agg(F.avg("value").alias("value"), F.sum("good").alias("good"),
                                F.count("*").alias("count")).toPandas().sort_values("bin"))
    steps, levels = _isotonic(*(bins[c].to_numpy(float) for c in ("value", "good", "count")))
    return QualityModel(model.mean, model.deviation, model.directions, model.phases, weights, steps, levels)


def score_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  label: str = "quality", held_out: Column | None = None,
                  accept: float = 0.3) -> DataFrame:
    """``key``, ``held_out``, ``score`` and ``predicted`` of every document.

    The model learns from all labelled documents but those for which the column
    ``held_out`` is true (a fifth, by a checksum of the key, unless given). The
    score is the probability of label 1, ``predicted`` is 1 from ``accept`` on.
    Null and empty texts are scored by their all-zero statistics. Without labels
    every score is 0.5. Repeated rows get equal scores.
    """
    if held_out is None:
        held_out = F.coalesce(F.pmod(F.crc32(F.col(key).cast("string")), F.lit(5)) == 0, F.lit(False))
    rows = stored(with_statistics(docs.select(key, text), text, drop_text=True)
                  .select(key, held_out.alias("held_out"), *(c.alias(n) for n, c in ratios().items())))
    marked = (labels.where(F.col(label).isNotNull()).select(F.col(key), F.col(label).cast("double").alias("label"))
              .dropDuplicates([key]))
    model = fit_quality(rows.where(~F.col("held_out")).join(marked, key), "label")

    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            score = model.predict(_matrix(frame)) if model else np.full(len(frame), 0.5)
            yield pd.DataFrame({key: frame[key], "held_out": frame["held_out"], "score": score,
                                "predicted": (score >= accept).astype(np.int32)})

    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInPandas(scored, f"`{key}` {kind}, held_out boolean, score double, predicted int")
