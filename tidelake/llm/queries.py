"""Jobs over a folder of corpus tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.decontamination import contamination
from tidelake.llm.extraction import extract_main_text
from tidelake.llm.language import fit_language_model, identify_language
from tidelake.llm.line_dedup import remove_repeated_lines
from tidelake.llm.mixing import mix_sources
from tidelake.llm.near_duplicates import near_duplicate_classes
from tidelake.llm.packing import pack_documents, vocabulary_file
from tidelake.llm.personal_data import PATTERNS, example_spans, find_personal_data, fit_span_model
from tidelake.llm.quality import fit_quality_model, score_quality
from tidelake.llm.token_alignment import align_tokens, piece_model
from tidelake.llm.topk import top_inner_products
from tidelake.session import read_table

GOOD_SCORE = 0.7


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept out of training: by the CRC-32 of its id as text, so that
    the split stays the same when documents are added."""
    code = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(F.pmod(code, F.lit(parts)) == part, F.lit(False))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` without lines that an earlier document, or the same one, already has."""
    return remove_repeated_lines(read_table(spark, folder, "documents"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the class of near duplicates that it belongs to."""
    return near_duplicate_classes(read_table(spark, folder, "documents")).select("doc_id", "class_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` cut and packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), vocabulary_file())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from labels outside the held-out quarter."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality_model(docs.where(~held_out(4, 2)), read_table(spark, folder, "labels"))
    scored = score_quality(docs.select("doc_id", "text"), model)
    predicted = (F.col("quality_score") >= GOOD_SCORE).cast("int")
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), F.col("quality_score").alias("score"), predicted.alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from four fifths of them."""
    docs = read_table(spark, folder, "documents")
    found = identify_language(docs, fit_language_model(docs.where(~held_out(5, 0))))
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector, the five others with the largest inner product.

    Components are scaled by 256 and rounded down, so scores are exact whole numbers.
    """
    x = F.col("embedding")
    unusable = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    vectors = read_table(spark, folder, "embeddings").where(x.isNotNull() & ~unusable)
    vectors = vectors.select("vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * 256)).alias("vector"))
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` with small sources repeated, up to twice as often as the largest."""
    return mix_sources(read_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the pattern spans, all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit_span_model(example_spans(spark)))

    def listed(kind: str) -> Column:
        return F.transform(kind, lambda span: F.concat_ws(":", F.lit(kind), span["start"], span["end"]))

    base = F.concat(*[listed(kind) for kind in PATTERNS])
    return found.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(F.array_join(base, ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.concat(base, listed("other")), ",").alias("spans"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in ``benchmark`` passages, and a digest of the items."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("items", lambda item: item.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(ids.cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a sentencepiece vocabulary correspond in each document."""
    found = align_tokens(read_table(spark, folder, "documents"), vocabulary_file(), piece_model())
    groups = F.when(F.col("n_a") == 0, "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return found.withColumn("groups_sha256", groups).drop("groups")
