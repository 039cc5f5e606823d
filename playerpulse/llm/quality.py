"""Text quality from how well known good and bad text helps to compress it.

Two zstandard dictionaries hold samples of good and bad labelled text.  A text
is compressed with either one; the difference of the sizes, relative to the text's
own size, tells which kind it resembles.  A logistic curve fitted on further
labelled text turns that into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Short pieces make the dictionary count more than what a text says before.
PIECE = 1024
DICTIONARY_BYTES = 1 << 18
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries and calibration; small enough to travel with every task."""

    good: bytes
    bad: bytes
    offset: float = 0.0
    slope: float = 0.0


@lru_cache(maxsize=2)
def _compressors(good: bytes, bad: bytes) -> list[zstandard.ZstdCompressor]:
    made = []
    for sample in (good, bad):
        words = zstandard.ZstdCompressionDict(sample)
        words.precompute_compress(level=LEVEL)
        made.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False))
    return made


def nearer_good(text: str | None, good: bytes, bad: bytes) -> float:
    """Bytes that good text saves more than bad text does, over all pieces of a text
    and as a share of its size; 0 for an empty text."""
    raw = (text or "").encode()
    if not (raw and good and bad):
        return 0.0
    with_good, with_bad = _compressors(good, bad)
    pieces = [raw[at : at + PIECE] for at in range(0, len(raw), PIECE)]
    return sum(len(with_bad.compress(p)) - len(with_good.compress(p)) for p in pieces) / len(raw)


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 100) -> np.ndarray:
    """Logistic regression by Newton's method, both labels weighing the same.
    Steps that would not lower the loss are halved, so it always settles."""
    share = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum())) * len(y)
    sign = np.where(y == 1, 1.0, -1.0)

    def loss(w: np.ndarray) -> float:
        return float((share * np.logaddexp(0, -sign * (x @ w))).sum() + ridge * (w @ w) / 2)

    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (share * (y - p)) - ridge * weights
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        step = np.linalg.solve(curve, gradient)
        while loss(weights + step) > loss(weights) and np.abs(step).max() > 1e-8:
            step /= 2
        if np.abs(step).max() < 1e-8:
            break
        weights += step
    return weights


def dictionary(texts: list[str]) -> bytes:
    """A dictionary trained on pieces of texts; the texts themselves where they are
    too few to train with."""
    pieces = [t.encode()[at : at + PIECE] for t in texts for at in range(0, len(t.encode()), PIECE)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(pieces)


def _differences(text: Column | str, good: bytes, bad: bytes) -> Column:
    @F.pandas_udf("double")
    def compare(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: nearer_good(t, good, bad)).astype(float)

    return compare(text)


def train(docs: DataFrame, labels: DataFrame, max_texts: int = 2000, samples: int = 1000, sample_chars: int = 2048) -> QualityModel:
    """Learn from ``docs(doc_id, text)`` and ``labels(doc_id, label)``, label 1
    being good text.

    At most ``max_texts`` documents of either label are used, picked by a hash
    of their id.  Every second one, up to ``samples``, gives ``sample_chars``
    characters from its middle to its label's dictionary; the whole texts of the
    others calibrate.  Labels other than 0 and 1 and empty texts are ignored;
    repeated rows count each.  With one label missing every text gets a score of
    one half.
    """
    labels = labels.select("doc_id", F.col("label").cast("int").alias("label"))
    place = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id"))
    good, bad = (labels.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts) for label in (1, 0))
    # Twice max_texts ids at most, so the texts need not be moved to find them.
    ids = F.broadcast(good.unionAll(bad).withColumn("place", place))
    picked = docs.select("doc_id", "text").where("length(text) > 0").join(ids, "doc_id")
    middle = F.expr(f"substring(text, greatest(1, cast((length(text) - {sample_chars}) / 2 as int) + 1), {sample_chars})")
    sampled = (F.col("place") % 2 == 1) & (F.col("place") < 2 * samples)
    rows = sorted(picked.where(sampled).select("label", "place", middle).collect())
    good, bad = (dictionary([r[2] for r in rows if r[0] == label]) for label in (1, 0))
    if not (good and bad):
        return QualityModel(b"", b"")
    # Where nothing is left to calibrate with, the samples have to do.
    rest = picked.where(~sampled)
    found = rest.select("label", _differences("text", good, bad)).collect()
    if len({r[0] for r in found}) < 2:
        found = picked.select("label", _differences("text", good, bad)).collect()
    found = sorted(map(tuple, found))
    x = np.array([[1.0, 100 * d] for _, d in found])
    offset, slope = _fit(x, np.array([label for label, _ in found])).tolist()
    return QualityModel(good, bad, offset, 100 * slope)


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Probability that a text is good; null counts as empty."""
    return 1 / (1 + F.exp(-(model.offset + model.slope * _differences(text, model.good, model.bad))))


def score_documents(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """All rows and columns of ``docs`` with their quality in ``score_col``, which
    replaces a column of that name."""
    return docs.withColumn(score_col, quality_score(F.col(text_col), model))
