"""Language identification with error-correcting output codes.

Each language gets a codeword of bits. One binary n-gram classifier per bit
tells the languages whose bit is set from the others; a text gets the language
whose codeword lies nearest to the classifiers' margins, weighted by how far
each classifier can be trusted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmigrate.llm.common import map_texts

FEATURES_LOG2 = 11
# Documents that the classifiers learn from, shared out evenly among languages.
TRAINING_DOCUMENTS = 4000
# A prediction is ambiguous if the second language's loss is this near.
AMBIGUOUS_MARGIN = 0.15
RIDGE = 1e-3
SHARPNESS = 6.0
UNKNOWN = "und"
# Bytes hashed, and documents scored, at once.
BLOCK = 1 << 20
ROWS = 512


def ngram_profile(text: bytes) -> np.ndarray:
    """Square roots of the shares of the text's hashed byte trigrams."""
    data = np.frombuffer(b" " + text.lower() + b"  ", dtype=np.uint8)
    counts = np.zeros(1 << FEATURES_LOG2)
    for k in range(0, len(data) - 2, BLOCK):
        part = data[k : k + BLOCK + 2].astype(np.uint32)
        mixed = part[:-2] * np.uint32(0x9E3779B1) ^ part[1:-1] * np.uint32(0x85EBCA6B) ^ part[2:] * np.uint32(0xC2B2AE35)
        counts += np.bincount(mixed >> np.uint32(32 - FEATURES_LOG2), minlength=len(counts))
    return np.sqrt(counts / counts.sum()).astype(np.float32)


def codewords(languages: int) -> np.ndarray:
    """A row of -1 and 1 for each language; of many random codes the one with the largest least distance."""
    bits = 5 + 2 * max(1, languages - 1).bit_length()
    rng = np.random.default_rng(languages)
    best, apart = np.ones((languages, bits)), -1
    for _ in range(500 if languages > 1 else 0):
        code = rng.choice([-1.0, 1.0], size=(languages, bits))
        least = ((bits - code @ code.T) / 2 + bits * np.eye(languages)).min()
        if least > apart and (np.abs(code.sum(axis=0)) < languages).all():
            best, apart = code, least
    return best


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def predict(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the language, score from 0 to 1, and whether the decision is ambiguous."""
        margins = profiles @ self.weights[:-1] + self.weights[-1]
        loss = np.stack([np.maximum(0, 1 - margins * code) @ self.trust for code in self.codes], axis=1)
        share = np.exp(SHARPNESS * (loss.min(axis=1, keepdims=True) - loss))
        ordered = np.sort(loss, axis=1)
        near = ordered[:, 1] - ordered[:, 0] < AMBIGUOUS_MARGIN if loss.shape[1] > 1 else np.zeros(len(loss), bool)
        return loss.argmin(axis=1), 1 / share.sum(axis=1), near


def fit_language_model(docs: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from ``text`` and non-null ``lang`` of ``docs``.

    The classifiers are fitted on about ``training_documents`` whole texts,
    picked by a hash of the doc_id. Only their n-gram profiles (8 KB each)
    reach the driver, whatever the size of ``docs``.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.ones((0, 1)), np.zeros((1, 1)), np.ones(1))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, training_documents / len(languages) / counts[k])])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 20)) / (1 << 20)
    # Rare languages are taken whole, so each has at least one document.
    sample = map_texts(known.where(draw < share[F.col("lang")]), ["lang"], "profile binary", _profiles).toPandas()
    languages = sorted(set(sample["lang"])) or languages
    codes = codewords(len(languages))
    if sample.empty:
        return LanguageModel(languages, codes, np.zeros(((1 << FEATURES_LOG2) + 1, codes.shape[1])), np.ones(codes.shape[1]))
    x = np.stack([np.frombuffer(p, np.float32) for p in sample["profile"]]).astype(np.float64)
    x = np.hstack([x, np.ones((len(x), 1))])
    number = {k: i for i, k in enumerate(languages)}
    label = sample["lang"].map(number).to_numpy()
    y, balance = codes[label], 1 / np.bincount(label)[label]
    weights = np.linalg.solve(x.T @ (x * balance[:, None]) + RIDGE * np.eye(x.shape[1]), x.T @ (y * balance[:, None]))
    wrong = np.clip(((x @ weights) * y <= 0).mean(axis=0), 1e-3, 0.499)
    trust = np.log((1 - wrong) / wrong)
    return LanguageModel(languages, codes, weights, trust / trust.sum())


def _profiles():
    return lambda texts: [pa.array([ngram_profile(t).tobytes() for t in texts], pa.binary())]


def predict_languages(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` plus ``lang_pred``, ``score`` and ``ambiguous``.

    A null text, a text without a letter, and every text under a model that
    has learned no language get ``und`` with score 0, flagged ambiguous.
    """

    def compute():
        def on_batch(texts: list[bytes | None]) -> list[pa.Array]:
            names, scores, unsure = [], [], []
            for k in range(0, len(texts), ROWS):
                x = np.stack([ngram_profile(t or b"") for t in texts[k : k + ROWS]])
                found, score, near = model.predict(x)
                names += [model.languages[i] for i in found]
                scores += score.tolist()
                unsure += near.tolist()
            return [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(unsure, pa.bool_())]

        return on_batch

    if not model.languages:
        return docs.select(*keep, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("__lettered")
    found = map_texts(docs.select(*keep, lettered, "text"), [*keep, "__lettered"], "lang_pred string, score double, ambiguous boolean", compute)
    return found.select(
        *keep,
        F.when(F.col("__lettered"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("__lettered"), F.col("score")).otherwise(0.0).alias("score"),
        (F.col("ambiguous") | ~F.col("__lettered")).alias("ambiguous"),
    )
