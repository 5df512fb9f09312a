"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training sums n-gram counts per language inside each partition, then over all
partitions; the driver holds one row of log probabilities per language. Scoring
multiplies the few buckets that a text fills with that matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
UNDETERMINED = "und"

# ASCII letters in lower case and all non-ASCII bytes count; every other byte is a blank.
_BYTES = np.full(256, 32, dtype=np.uint8)
_BYTES[97:123] = np.arange(97, 123)
_BYTES[65:91] = np.arange(97, 123)
_BYTES[128:] = np.arange(128, 256)


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the hashed 2-, 3- and 4-byte runs of ``text``; runs of blanks count once."""
    data = _BYTES[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), dtype=np.uint8)]
    data = data[(data != 32) | (np.append(0, data[:-1]) != 32)].astype(np.uint32)
    code, counts = data[:-1] * np.uint32(257) + data[1:], np.zeros(BUCKETS, dtype=np.int64)
    for width in (2, 3, 4):
        if len(code):
            counts += np.bincount((code * np.uint32(2654435761)) >> np.uint32(18), minlength=BUCKETS)
        code = code[:-1] * np.uint32(257) + data[width:] if len(data) > width else code[:0]
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """``log_likelihood[bucket, language]`` and the log share of each language."""

    languages: list[str]
    log_prior: np.ndarray
    log_likelihood: np.ndarray


def fit_language_model(docs: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Learns from every row with a text and a language; rows lacking either are left out."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                counts = sums.setdefault(lang, np.zeros(BUCKETS + 1, dtype=np.int64))
                counts[:-1] += ngram_counts(text)
                counts[-1] += 1
        for lang, counts in sums.items():
            at = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "bucket": at, "n": counts[at]})

    labelled = docs.where("text is not null and lang is not null").select("text", "lang")
    totals = labelled.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    rows = totals.toPandas()
    languages = sorted(rows["lang"].unique())
    table = np.zeros((BUCKETS + 1, len(languages)))
    table[rows["bucket"], np.searchsorted(languages, rows["lang"])] = rows["n"]
    ngrams = table[:-1] + smoothing
    return LanguageModel(languages, np.log(table[-1] / max(1, table[-1].sum())), np.log(ngrams / ngrams.sum(axis=0)))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` (doc_id, text and any others) as doc_id, lang_pred and score.

    ``score`` is the posterior probability of the predicted language. A null text, one
    without a letter, and any text under a model that learnt no language gives ``und``
    with score 0. Each row is scored on its own, so repeated rows get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m = shared.value
        for batch in batches:
            best, score = np.full(len(batch), UNDETERMINED, dtype=object), np.zeros(len(batch))
            for i, text in enumerate(batch["text"]):
                if text is None or not m.languages or not any(map(str.isalpha, text)):
                    continue
                counts = ngram_counts(text)
                filled = np.flatnonzero(counts)
                log_p = m.log_prior + counts[filled] @ m.log_likelihood[filled]
                k = int(np.argmax(log_p))
                best[i], score[i] = m.languages[k], 1 / np.exp(log_p - log_p[k]).sum()
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "lang_pred": best, "score": score})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        predict, "doc_id long, lang_pred string, score double"
    )
