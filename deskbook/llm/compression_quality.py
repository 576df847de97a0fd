"""Score text quality by how well it compresses next to good and to bad text.

Two compression dictionaries are built, one from good and one from bad labelled texts. A
text that the good dictionary helps more is likely good. The difference of the two
compressed sizes, by length, becomes a probability through labelled texts that no
dictionary has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskbook.llm.text import read

SAMPLE_TEXTS = 1500        # labelled texts of each kind that build a dictionary, and as many that calibrate
SAMPLE_CHARS = 4000        # of each sampled text; scored texts are compressed whole
DICTIONARY_BYTES = 64_000
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def _sizes(texts: pd.Series, good: bytes, bad: bytes) -> np.ndarray:
    """For each text: its bytes, and its compressed bytes with each dictionary."""
    packers = []
    for content in (good, bad):
        d = zstandard.ZstdCompressionDict(content)
        d.precompute_compress(level=LEVEL)
        packers.append(zstandard.ZstdCompressor(dict_data=d, write_content_size=False, write_dict_id=False))
    out = np.zeros((len(texts), 3))
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        out[i] = len(raw), *(len(p.compress(raw)) for p in packers)
    return out


def _features(sizes: np.ndarray) -> np.ndarray:
    """A constant, the normalised size difference, and how far the text compresses at all."""
    raw, good, bad = sizes.T + 1
    difference = (bad - good) / (bad + good)
    ratio = np.minimum(good, bad) / raw
    return np.stack([np.ones_like(raw), 10 * difference, np.log(ratio), np.log(ratio) ** 2,
                     10 * difference * np.log(raw)], axis=1)


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton steps; both kinds weigh the same, with a small penalty."""
    weight = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        grad = x.T @ (weight * (p - y)) + 0.1 * w
        hess = (x.T * (weight * p * (1 - p) + 1e-9)) @ x + 0.1 * np.eye(len(w))
        w -= np.linalg.solve(hess, grad)
    return tuple(float(v) for v in w)


def sample_labels(labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """At most 2 * ``sample_texts`` of the labels (doc_id, quality) of each kind, in the order of a hash of
    the id. So few ids can go to where the texts are."""
    good, bad = (labels.where(F.col("quality") == kind).select("doc_id", "quality").distinct()
                 .orderBy(F.xxhash64("doc_id"), "doc_id").limit(2 * sample_texts) for kind in (1, 0))
    return good.unionAll(bad)


def fit(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> QualityModel | None:
    """Fit on a bounded sample of ``labelled`` (text, quality: 1 good, 0 bad).

    At most 2 * ``sample_texts`` texts of each kind are taken, in the order of a hash of the text,
    and half of them build the dictionaries. Returns None if either kind has fewer than 8.
    """
    texts = []
    for kind in (1, 0):
        rows = (labelled.where((F.col("quality") == kind) & (F.length("text") > 0))
                .select(F.substring("text", 1, SAMPLE_CHARS).alias("text"), F.xxhash64("text").alias("h"))
                .orderBy("h").limit(2 * sample_texts).collect())
        texts.append([r.text for r in rows])
    if min(map(len, texts)) < 8:
        return None
    dictionaries = [_dictionary(t[::2]) for t in texts]
    held = [t[1::2] for t in texts]
    x = _features(_sizes(pd.Series(held[0] + held[1]), *dictionaries))
    y = np.r_[np.ones(len(held[0])), np.zeros(len(held[1]))]
    return QualityModel(*dictionaries, _calibrate(x, y))


def _dictionary(texts: list[str]) -> bytes:
    samples = [t.encode() for t in texts]
    size = min(DICTIONARY_BYTES, max(1024, sum(map(len, samples)) // 8))
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        # too little text to train on: the text itself is a dictionary as well
        return b"\n".join(samples)[-size:]


def score(texts: Column, model: QualityModel | None) -> Column:
    """The probability that a text is good, for each whole text; 0.5 without a model. A null
    text counts as empty, and an empty one gets what its size says."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            z = _features(_sizes(batch, model.good, model.bad)) @ np.array(model.weights)
            yield pd.Series(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    return scored(texts)


def held_out(doc_id: Column) -> Column:
    """The documents that no model may learn from: one in three, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model that the held-out documents had no part in."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    labels = read(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "quality")
    model = fit(docs.join(F.broadcast(sample_labels(labels)), "doc_id"))
    out = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text"), model).alias("score"))
    return out.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
