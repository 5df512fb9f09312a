"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns a table with the
same columns; the last returns the pieces of packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelake.llm.line_dedup import remove_repeated_lines
from tidelake.llm.mixing import mix_sources
from tidelake.llm.near_duplicates import keep_one_per_class
from tidelake.llm.packing import pack_documents, vocabulary_file
from tidelake.llm.quality import fit_quality_model, score_quality
from tidelake.llm.storage import stored
from tidelake.session import read_table

# Documents that are more likely bad than good go.
LEAST_QUALITY = 0.5


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, model).where(f"quality_score >= {LEAST_QUALITY}").drop("quality_score")


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return remove_repeated_lines(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_per_class(docs)


def balanced_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mix_sources(docs).drop("mix_pass", "mix_position")


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, vocabulary_file())


STAGES = [
    ("quality", good_documents),
    ("lines", new_lines),
    ("near duplicates", distinct_documents),
    ("mixing", balanced_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is written, then read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
