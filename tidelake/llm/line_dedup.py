"""Removal of repeated lines, also with one character changed, added or missing.

Two lines within one edit become equal when the edited character is deleted. Lines
that share such a variant are found by joining hashes of all variants, then checked
by their edit distance. Emitting every variant of every line would multiply the
corpus by its line length, so lines are narrowed down first, without loss: of two
lines within one edit, either the first or the last half is equal, and all but one
of ``BLOCKS`` blocks. Only lines that share these larger pieces emit variants.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.functions.joins import bounded_broadcast
from tidelake.llm.hashing import deletion_hashes
from tidelake.llm.storage import stored

BLOCKS = 16
LINE_END = "\n"


def _half_keys(line: Column) -> Column:
    """Hashes of the first and last half of a line, rounded so that a line with one
    character more has the same halves; a half has at most (length - 1) / 2 characters."""
    keys = []
    for longer in (0, 1):
        half = (F.floor((F.length(line) + longer - 1) / 16) * 8).cast("int")
        keys += [F.xxhash64(F.lit("first"), F.left(line, half)), F.xxhash64(F.lit("last"), F.right(line, half))]
    return F.array_distinct(F.array(*keys))


def _block_keys(line: Column) -> Column:
    """Hashes of a line without one block, for the blocks of its length and of one character more."""

    def without_each(longer: int) -> Column:
        size = F.length(line) + longer

        def without(block: Column) -> Column:
            before = F.floor(block * size / BLOCKS).cast("int")
            after = (size - F.floor((block + 1) * size / BLOCKS)).cast("int")
            return F.xxhash64(size, block, F.left(line, before), F.right(line, after))

        return F.transform(F.sequence(F.lit(0), F.lit(BLOCKS - 1)), without)

    return F.concat(without_each(0), without_each(1))


def _sharing(lines: DataFrame, keys: Column) -> DataFrame:
    """Ids (``line``) of distinct lines that have a key in common with another line."""
    keyed = lines.select("line", F.explode(keys).alias("key"))
    shared = keyed.groupBy("key").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a != b").select("key")
    return keyed.join(shared, "key", "left_semi").select("line").distinct()


def _variants(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every line without one character (``deleted`` says which), and whole (-1)."""
    for batch in batches:
        for line, text in zip(batch["line"], batch["text"], strict=True):
            hashes = deletion_hashes(text)
            deleted = np.append(np.arange(len(hashes) - 1), -1)
            yield pd.DataFrame({"line": line, "size": len(text), "deleted": deleted, "key": hashes.view(np.int64)})


def lines_near_earlier(lines: DataFrame) -> DataFrame:
    """Ids of lines that lie within one edit of an earlier line.

    ``lines`` holds distinct lines: ``line`` (id), ``text`` and ``first`` (its place, which
    sorts by age). Every line is compared with all earlier ones, whether these stay or not.
    """
    variants = lines.select("line", "text").mapInPandas(_variants, "line binary, size int, deleted int, key long")
    placed = stored(variants.join(lines.select("line", "first"), "line"), "line-variants")
    shortened, whole = placed.where("deleted >= 0"), placed.where("deleted < 0")

    # One character changed: all lines that agree without their character i are within one edit.
    same = ["key", "size", "deleted"]
    oldest = shortened.groupBy(*same).agg(F.min(F.struct("first", "line")).alias("oldest"))
    changed = shortened.join(oldest, same).select(F.col("line").alias("a"), F.col("oldest.line").alias("b"))
    # One character more: the longer line without it equals the shorter one.
    added = shortened.alias("l").join(whole.alias("s"), "key").select(F.col("l.line").alias("a"), F.col("s.line").alias("b"))

    pairs = changed.union(added).where("a != b").distinct()
    a, b = (lines.select(*[F.col(c).alias(f"{c}_{side}") for c in ("line", "text", "first")]) for side in "ab")
    checked = (
        pairs.join(a, F.col("a") == F.col("line_a"))
        .join(b, F.col("b") == F.col("line_b"))
        .where(F.levenshtein("text_a", "text_b", 1).between(0, 1))
    )
    return checked.select(F.when(F.col("first_a") > F.col("first_b"), F.col("a")).otherwise(F.col("b")).alias("line")).distinct()


def remove_repeated_lines(docs: DataFrame, min_chars: int = 16) -> DataFrame:
    """``docs`` (doc_id, text and any others) without lines that an earlier line repeats.

    The earliest line by (doc_id, text digest, place in the text) stays; later ones that
    equal it or differ by one edit go, within a document too. Lines under ``min_chars``
    characters go only if they are equal, as short lines are within one edit by chance;
    blank lines stay. A document that loses all its lines goes; one that had no text
    stays as it is. Rows with equal id and text count as one
    document and are treated alike; null ids sort first. Other columns stay unchanged,
    except ``n_chars``, which follows the text if it is there.
    """
    columns = docs.columns
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc")).select(
        "doc", F.col("doc.doc_id").alias("id"), F.unhex(F.md5("doc.text")).alias("digest")
    )
    placed = rows.select("id", "digest", F.posexplode(F.split("doc.text", LINE_END)).alias("at", "text")).where(F.col("text").rlike(r"(?U)\S"))
    halves = F.when(F.length("text") >= min_chars, _half_keys(F.col("text")))  # without them, a line is compared with no other
    lines = stored(
        placed.select("id", "digest", "at", F.unhex(F.md5("text")).alias("line"), halves.alias("halves")), "lines"
    )
    known = stored(
        lines.groupBy("line").agg(
            F.min(F.struct("id", "digest", "at")).alias("first"), F.count("*").alias("n"), F.first("halves").alias("halves")
        ),
        "distinct-lines",
    )

    # Texts are fetched only for lines that share a half with another one.
    alike = known.join(_sharing(known, F.col("halves")), "line", "left_semi").select("line", "first", "first.*")
    where = stored(alike.groupBy("id", "digest").agg(F.collect_list(F.struct("at", "line", "first")).alias("found")), "line-places")
    texts = (
        rows.alias("r")
        .join(bounded_broadcast(where).alias("w"), F.expr("r.id <=> w.id and r.digest = w.digest"))
        .select(F.split("doc.text", LINE_END).alias("all"), F.explode("found").alias("f"))
        .select("f.line", "f.first", F.element_at("all", F.col("f.at") + 1).alias("text"))
        .dropDuplicates(["line"])
    )
    texts = stored(texts, "similar-lines")
    near = lines_near_earlier(stored(texts.join(_sharing(texts, _block_keys(F.col("text"))), "line", "left_semi"), "near-lines"))

    repeated = known.join(near.withColumn("near", F.lit(True)), "line", "left").where("n > 1 or near").select("line", "first", "near")
    place = F.struct("id", "digest", "at")
    gone = lines.join(repeated, "line").where(F.col("near") | ~place.eqNullSafe(F.col("first")))
    gone = stored(gone.groupBy("id", "digest").agg(F.collect_set("at").alias("gone")), "repeated-lines")
    kept = F.filter(F.split("doc.text", LINE_END), lambda _, at: ~F.array_contains("gone", at))
    out = (
        rows.alias("r")
        .join(bounded_broadcast(gone).alias("g"), F.expr("r.id <=> g.id and r.digest = g.digest"), "left")
        .select("doc", "gone", F.when(F.col("gone").isNotNull(), kept).alias("kept"))
        .where("gone is null or size(kept) > 0")
        .withColumn("text", F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(F.array_join("kept", LINE_END)))
    )
    changed = {"text": F.col("text")}
    if "n_chars" in columns:
        changed["n_chars"] = F.when(F.col("gone").isNull(), F.col("doc.n_chars")).otherwise(F.length("text"))
    types = dict(docs.dtypes)
    return out.select(*[(changed[c].cast(types[c]) if c in changed else F.col(f"doc.`{c}`")).alias(c) for c in columns])
