"""Toxic passages: segments of words whose summed log-odds are the highest, calibrated as extreme values."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.llm.common import as_bytes, labelled_texts, stored


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of words that mark toxic texts, the log-odds of any other word, and the calibration."""

    weights: dict[bytes, float]
    other: float
    scale: float
    intercept: float
    slope: float


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch and word, how many toxic and other texts have it, and how often it occurs in them."""
    for batch in batches:
        texts, words = (Counter(), Counter()), (Counter(), Counter())
        for text, label in zip(as_bytes(batch["text"]), batch["label"].to_pylist()):
            found = text.lower().split()
            words[label].update(found)
            texts[label].update(set(found))
        every = list(texts[0].keys() | texts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(every, pa.binary()), *(pa.array([c[w] for w in every], pa.int64()) for c in (*texts, *words))],
            ["word", "clean_texts", "toxic_texts", "clean_words", "toxic_words"])


def segments(words: list[bytes], weights: dict[bytes, float], other: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) of a text, in one pass.

    A segment is maximal if it scores more than each of its parts and than any
    longer segment around it with that property. Every word without a weight
    scores ``other``, below 0. An open segment keeps the position of the last
    one before it that begins lower, so a search skips all that lie between.
    """
    at, total = 0, 0.0
    open_: list[tuple[int, int, float, float, int]] = []
    for i in [i for i, w in enumerate(words) if w in weights]:
        total += (i - at) * other
        left, at = total, i + 1
        total += weights[words[i]]
        start, right, lower = i, total, len(open_) - 1
        while True:
            while lower >= 0 and open_[lower][2] >= left:
                lower = open_[lower][4]
            if lower < 0 or open_[lower][3] >= right:
                break
            joined = lower
            start, _, left, _, lower = open_[joined]
            del open_[joined:]
        open_.append((start, i + 1, left, right, lower))
    return [(a, b, right - left) for a, b, left, right, _ in open_]


def _evidence(found: list[tuple[int, int, float]], n_words: int, scale: float) -> float:
    """Surprise of the segments that a clean text of this length would rarely have, summed."""
    chance = math.log(n_words + 1)
    return sum(max(0.0, scale * score - chance) for _, _, score in found)


def _solve_scale(rates: np.ndarray, weights: np.ndarray, other: float) -> float:
    """The positive root x of E[exp(x * score)] = 1 over the words of clean texts.

    Among clean texts the best segment of n words then exceeds a score s with
    a chance that falls as n * exp(-x * s).
    """
    low, high = 0.0, 20.0
    for _ in range(60):
        x = (low + high) / 2
        mean = float(rates @ np.exp(x * weights)) + (1 - rates.sum()) * math.exp(x * other)
        low, high = (x, high) if mean < 1 else (low, x)
    return low


def _logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic curve through counted points, slightly drawn to 0."""
    beta, design = np.zeros(2), np.stack([np.ones_like(x), x], axis=1)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        step = np.linalg.solve((design.T * (n * p * (1 - p))) @ design + 0.01 * np.eye(2),
                               design.T @ (n * (y - p)) - 0.01 * beta)
        beta += np.clip(step, -2, 2)
    return float(beta[0]), float(beta[1])


def fit(docs: DataFrame, labels: DataFrame, train: Column, min_z: float = 4.0, max_rows: int = 100_000) -> ToxicityModel:
    """Fit word weights and calibration on about ``max_rows`` labelled texts at most.

    A word's log-odds of appearing in toxic texts have a Dirichlet prior in
    proportion to its share of all labelled texts. Words count as toxic marks
    when their log-odds lie ``min_z`` deviations above 0, and weigh what they
    have after one deviation is taken off. Copies of a text count once, with the largest of their labels.
    ``train`` is a condition on ``doc_id``. Without toxic labels every text
    scores near 0.
    """
    texts = stored(labelled_texts(docs, labels, "toxic", train, max_rows).groupBy("text").agg(F.max("label").alias("label")),
                   "toxicity-texts")
    counts = stored(texts.repartition(texts.sparkSession.sparkContext.defaultParallelism).mapInArrow(
        _count_words, "word binary, clean_texts long, toxic_texts long, clean_words long, toxic_words long")
        .groupBy("word").agg(*[F.sum(c).alias(c) for c in ("clean_texts", "toxic_texts", "clean_words", "toxic_words")]),
        "toxicity-words")
    clean, toxic, clean_words, toxic_words = (float(v or 0) for v in counts.agg(
        *[F.sum(c) for c in ("clean_texts", "toxic_texts", "clean_words", "toxic_words")]).first())
    if not toxic or not clean:
        return ToxicityModel({}, -1.0, 1.0, -10.0 if clean or not toxic else 10.0, 0.0)
    prior = 0.1 * (F.col("clean_texts") + F.col("toxic_texts"))
    spread = 0.1 * (clean + toxic)
    odds = lambda seen, n: F.log((seen + prior) / (n + spread - seen - prior))
    marks = counts.withColumns({
        "odds": odds(F.col("toxic_texts"), toxic) - odds(F.col("clean_texts"), clean),
        "sd": F.sqrt(1 / (F.col("toxic_texts") + prior) + 1 / (F.col("clean_texts") + prior)),
    }).where((F.col("odds") > min_z * F.col("sd")) & (F.col("toxic_texts") > 1)).collect()
    if not marks:
        return ToxicityModel({}, -1.0, 1.0, -10.0, 0.0)
    weights = {bytes(m.word): m.odds - m.sd for m in marks}
    in_toxic = min(0.5, sum(m.toxic_words for m in marks) / toxic_words)
    in_clean = min(0.5, sum(m.clean_words for m in marks) / clean_words)
    other = min(-1e-3, math.log((1 - in_toxic) / (1 - in_clean)))
    rates = np.array([(m.clean_words + 0.5) / (clean_words + len(marks)) for m in marks])
    scale = _solve_scale(rates, np.array([*weights.values()]), other)
    model = ToxicityModel(weights, other, scale, 0.0, 1.0)
    points = texts.select(F.round(toxicity(F.col("text"), model)["evidence"], 1).alias("x"), "label").groupBy("x").agg(
        F.avg("label").alias("y"), F.count(F.lit(1)).alias("n")).toPandas()
    x = np.minimum(points["x"].to_numpy(float), 50.0)
    return ToxicityModel(weights, other, scale, *_logistic(x, points["y"].to_numpy(float), points["n"].to_numpy(float)))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Struct of evidence, score (0 to 1) and passages (start and end word, score) of a text column.

    Null and empty texts have no evidence and get the lowest score.
    """
    @F.arrow_udf("struct<evidence: double, score: double, passages: array<struct<start: long, end: long, score: double>>>")
    def score(texts: pa.Array) -> pa.Array:
        out = []
        for text in as_bytes(texts):
            words = text.lower().split()
            found = segments(words, model.weights, model.other)
            evidence = _evidence(found, len(words), model.scale)
            at = max(-30.0, min(30.0, model.intercept + model.slope * min(evidence, 50.0)))
            chance = math.log(len(words) + 1)
            out.append({"evidence": evidence, "score": 1 / (1 + math.exp(-at)),
                        "passages": [{"start": a, "end": b, "score": s} for a, b, s in found if model.scale * s > chance]})
        return pa.array(out, pa.struct([("evidence", pa.float64()), ("score", pa.float64()), ("passages", pa.list_(
            pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])))]))
    return score(text)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """Documents whose score is below ``threshold``, with all their columns."""
    rows = docs.select(F.struct("*").alias("row"))
    return rows.where(toxicity(F.col("row.text"), model)["score"] < threshold).select("row.*")
