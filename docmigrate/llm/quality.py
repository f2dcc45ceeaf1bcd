"""Text quality: a kernel classifier over document statistics.

Random Fourier features approximate a Gaussian kernel over a few statistics
of each text. Partitions sum the normal equations of a ridge regression, and
isotonic regression turns its scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmigrate.llm.common import map_texts, staged

FEATURES = 256
RIDGE = 1.0
# Rows that the partitions' sums are added up to before the driver adds the rest.
SUMS = 16
# Steps between 0 and 1 that scores are counted in for the calibration.
STEPS = 256
# Share of the raw score in the final one; keeps the order within calibrated steps.
RAW_SHARE = 0.01
BLOCK = 1 << 20

# Kinds of bytes: lower case, upper case, digit, white space, sentence marks, other ASCII, beyond ASCII.
_KIND = np.full(256, 5, dtype=np.uint8)
_KIND[128:] = 6
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\r\v\f", b".,;:'\"?()-")):
    _KIND[list(_bytes)] = _kind


def statistics(text: bytes | None) -> list[float]:
    """Length, shares of kinds of bytes, word length, and how much repeats in a text."""
    text = text or b""
    words, lines = text.split(), text.splitlines()
    kinds = sum(
        (np.bincount(_KIND[np.frombuffer(text, np.uint8, min(BLOCK, len(text) - k), k)], minlength=7) for k in range(0, len(text), BLOCK)),
        np.zeros(7),
    )
    n = max(1, len(words))
    distinct = len(set(words))
    return [
        np.log1p(len(words)),
        *np.sqrt(kinds / max(1, len(text))).tolist(),
        np.log1p((len(text) - kinds[3]) / n),
        distinct / n,
        np.log1p(distinct) / np.log1p(n),
        sum(map(eq, words, words[1:])) / n,
        len(set(lines)) / max(1, len(lines)),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Scores texts from 0 to 1; ``steps`` are the calibrated points (raw score, probability)."""

    mean: np.ndarray
    spread: np.ndarray
    steps: np.ndarray
    weights: np.ndarray | None = None

    def features(self, x: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(5)
        scaled = np.clip((x - self.mean) / self.spread, -6, 6)
        waves = rng.normal(size=(x.shape[1], FEATURES)) / np.sqrt(x.shape[1])
        return np.sqrt(2 / FEATURES) * np.cos(scaled @ waves + rng.uniform(0, 2 * np.pi, FEATURES))

    def predict(self, x: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.full(len(x), self.steps[0, 1])
        raw = 0.5 + self.features(x) @ self.weights
        return (1 - RAW_SHARE) * np.interp(raw, *self.steps.T) + RAW_SHARE * np.clip(raw, 0, 1)

    def score(self, text: Column) -> Column:
        """Probability of good quality of a text column; a null text counts as empty."""

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            return pd.Series(self.predict(np.array([statistics(t) for t in texts]))) if len(texts) else pd.Series([], dtype=float)

        return scored(F.coalesce(text.cast("binary"), F.lit(b"")))


def isotonic(points: np.ndarray) -> np.ndarray:
    """Rising steps of least squares through rows of (score, sum of labels, rows), sorted by score."""
    blocks: list[list[float]] = []
    for score, good, rows in points:
        blocks.append([score * rows, good, rows])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.array([[s / n, g / n] for s, g, n in blocks])


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn ``quality`` (1 good, 0 bad) of ``labels`` from the texts of ``docs`` with the same doc_id.

    All labelled documents take part. Null ids and labels are left out;
    a repeated pair counts as often as it occurs. Without labels every text
    scores 0.5, and with labels of one kind it scores that label.
    """

    def compute():
        return lambda texts: [pa.array([statistics(t) for t in texts], pa.list_(pa.float64()))]

    marks = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("label"))
    rows = staged(map_texts(docs.select("doc_id", "text"), ["doc_id"], "x array<double>", compute).join(marks, "doc_id").select("x", "label"), "quality-rows")
    width = len(statistics(b""))
    moments = rows.agg(
        F.avg("label"), *[f(F.col("x")[i]) for f in (F.avg, F.stddev_pop) for i in range(width)]
    ).first()
    share = 0.5 if moments[0] is None else moments[0]
    if share in (0, 1) or moments[0] is None:
        return QualityModel(np.zeros(width), np.ones(width), np.array([[0.0, share]]))
    mean, spread = np.array(moments[1 : 1 + width]), np.maximum(np.array(moments[1 + width :]), 1e-3)
    blank = QualityModel(mean, spread, np.array([[0.0, share]]))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES, FEATURES + 1))
        for batch in batches:
            z, y = _features(blank, batch)
            total += z.T @ np.hstack([z, y[:, None] - 0.5])
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["total"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES, FEATURES + 1))
        for batch in batches:
            total += sum(_sums(batch.column(0).to_pylist()))
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["total"])

    parts = rows.mapInArrow(equations, "total binary").repartition(SUMS).mapInArrow(added, "total binary")
    total = sum(_sums(r["total"] for r in parts.collect()))
    # The product comes first on purpose: OpenBLAS can hang if its first call
    # after a fork, such as the one that started the JVM, is a factorization.
    inverse = np.linalg.inv(np.eye(FEATURES) @ total[:, :-1] + RIDGE * np.eye(FEATURES))
    weights = inverse @ total[:, -1]

    def left_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The score that each row would get from a fit without it.
        for batch in batches:
            z, y = _features(blank, batch)
            own = np.minimum(((z @ inverse) * z).sum(axis=1), 0.99)
            raw = y - (y - 0.5 - z @ weights) / (1 - own)
            yield pa.record_batch([pa.array(np.round(np.clip(raw, -1, 2) * STEPS).astype(int)), pa.array(y)], ["step", "label"])

    counted = rows.mapInArrow(left_out, "step bigint, label double").groupBy("step").agg(F.sum("label"), F.count("*"))
    points = np.array(sorted(tuple(r) for r in counted.collect()), dtype=float)
    points[:, 0] /= STEPS
    return QualityModel(mean, spread, isotonic(points), weights)


def _features(model: QualityModel, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, len(model.mean))
    return model.features(x), batch.column(1).to_numpy(zero_copy_only=False)


def _sums(rows) -> Iterator[np.ndarray]:
    return (np.frombuffer(r, np.float64).reshape(FEATURES, FEATURES + 1) for r in rows)


def drop_poor_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text scores at least 0.5 under a model of ``labels``."""
    return docs.where(fit_quality_model(docs, labels).score(F.col("text")) >= 0.5)
