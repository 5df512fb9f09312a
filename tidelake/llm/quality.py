"""Text quality from trusted good documents and unlabelled web text.

A logistic model over hashed pairs of character kinds is fitted by minimising the
non-negative unbiased risk of positive-unlabelled learning (Kiryo et al., 2017):
with class prior ``p``, the risk is ``p * R(good, 1) + max(0, R(web, 0) - p *
R(good, 0))``. The maximum keeps the model from driving the estimated risk of
bad text below zero, which is how such models overfit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.hashing import word_hashes

PAIRS = 512
FEATURES = PAIRS + 4

# Letters and digits count by kind; every other ASCII sign counts for itself.
_KINDS = np.arange(256, dtype=np.uint32)
_KINDS[97:123] = _KINDS[128:] = 97
_KINDS[65:91] = 65
_KINDS[48:58] = 48


def text_features(text: str | None) -> np.ndarray:
    """How a whole text is written: square roots of the shares of hashed character-kind
    pairs, then its length, the shares of distinct words and of words that repeat the one
    before, and the mean word length."""
    text = text or ""
    kinds = _KINDS[np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)]
    pairs = (kinds[:-1] * np.uint32(251) + kinds[1:]) * np.uint32(2654435761) >> np.uint32(23)
    words = word_hashes(text)
    count = max(1, len(words))
    return np.concatenate(
        [
            np.sqrt(np.bincount(pairs, minlength=PAIRS) / max(1, len(pairs))),
            [
                np.log1p(count) / 10,
                len(np.unique(words)) / count,
                np.count_nonzero(words[1:] == words[:-1]) / count,
                np.log1p(len(kinds) / count) / 4,
            ],
        ]
    ).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights + self.bias, -30, 30)))


def fit_positive_unlabelled(
    good: np.ndarray, web: np.ndarray, prior: float, steps: int = 300, rate: float = 0.05, decay: float = 1e-4
) -> QualityModel:
    """Minimises the non-negative risk by full-batch Adam steps from zero weights."""
    rows = np.vstack([good, web]).astype(np.float64)
    centre = rows.mean(axis=0)
    scale = rows.std(axis=0) + 1e-2
    good, web = (good - centre) / scale, (web - centre) / scale
    w, first, second = np.zeros((3, rows.shape[1] + 1))

    def slopes(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Gradients of the mean logistic loss for targets 1 and 0, and the loss for 0."""
        z = x @ w[:-1] + w[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        grad = lambda r: np.append(r @ x, r.sum()) / len(x)
        return grad(p - 1), grad(p), float(np.logaddexp(0, z).mean())

    for step in range(1, steps + 1):
        good_1, good_0, loss_good = slopes(good)
        _, web_0, loss_web = slopes(web)
        bad = web_0 - prior * good_0
        gradient = prior * good_1 + bad if loss_web >= prior * loss_good else -bad
        gradient[:-1] += decay * w[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        w = w - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8) / np.sqrt(step)
    weights = w[:-1] / scale
    return QualityModel(weights, float(w[-1] - centre @ weights))


def _sampled_features(texts: DataFrame, rows: int) -> np.ndarray:
    """Features of about ``rows`` texts, drawn by hash of the text; all, if there are fewer."""
    count = texts.count()
    if count > rows:
        texts = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int((1 << 20) * rows / count))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"features": [text_features(t).tobytes() for t in batch["text"]]})

    found = texts.select("text").mapInPandas(measure, "features binary").toPandas()["features"]
    return np.frombuffer(b"".join(found), dtype=np.float32).reshape(-1, FEATURES)


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000) -> QualityModel:
    """Fits on texts labelled 1 and on unlabelled text from ``docs``.

    ``docs`` holds the rows that may be learnt from and ``labels`` (doc_id, quality)
    their marks; the class prior is the share of 1 among those marks. At most about
    ``sample_rows`` texts of either kind are fitted, drawn by hash. Null texts and
    null marks teach nothing; without any good text every document scores 0.5.
    """
    marks = labels.where("quality is not null").select(F.col("doc_id").alias("_id"), "quality").distinct()
    known = docs.select("doc_id").join(marks, F.col("doc_id") == F.col("_id")).agg(F.avg("quality"), F.count("quality")).first()
    texts = docs.where("text is not null").select("doc_id", "text")
    if not known[1]:
        return QualityModel(np.zeros(FEATURES), 0.0)
    good_marks = marks.where("quality = 1")
    keep = min(1.0, 3 * sample_rows / max(1, good_marks.count()))
    drawn = good_marks.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 20)) <= int((1 << 20) * keep))
    good = _sampled_features(texts.join(F.broadcast(drawn), F.col("doc_id") == F.col("_id"), "left_semi"), sample_rows)
    if not len(good):
        return QualityModel(np.zeros(FEATURES), 0.0)
    return fit_positive_unlabelled(good, _sampled_features(texts, sample_rows), float(known[0]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1) from the whole text; a null text counts as empty.

    All columns and rows stay, repeated ones too. An input column of that name is replaced.
    """
    columns = [c for c in docs.columns if c != "quality_score"]
    schema = docs.select(*[F.col(f"`{c}`") for c in columns]).schema.add("quality_score", "double")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        import pyarrow as pa

        for batch in batches:
            texts = batch.column(columns.index("text"))
            features = np.stack([text_features(t.as_py()) for t in texts]) if len(texts) else np.zeros((0, FEATURES))
            scores = pa.array(shared.value.scores(features), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*columns, "quality_score"])

    return docs.select(*[F.col(f"`{c}`") for c in columns]).mapInArrow(score, schema)
