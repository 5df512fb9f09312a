"""Packing of tokenized documents into fixed-length training sequences.

Only the histogram of piece lengths reaches the driver: at most one count per
possible length. Shortest-pack-first places the lengths, longest first, into the
packs with the most space left and keeps counts of packing patterns, never single
packs (Krell et al., "Efficient Sequence Packing without Cross-contamination",
2021). Each piece then finds its pack by its rank among the pieces of its length.
"""

from __future__ import annotations

import base64
import functools
import math
import os
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelake.llm.storage import stored

# How byte-level BPE splits a text before merging: contractions, letters, numbers, other
# signs (each with one leading blank) and white space. Possessive forms avoid backtracking.
PRE_TOKENS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
# Has an id of its own, also where it is written out in a text; the rank file does not list it.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
RANK_GROUP_ROWS = 200_000

PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def vocabulary_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the one $TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@functools.cache
def _encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file (base64 token and id per line), once per Python worker."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def token_pieces(docs: DataFrame, vocabulary: str, sequence_length: int = 2048, end_id: int = 1) -> DataFrame:
    """Documents as pieces of at most ``sequence_length`` tokens, each closed by ``end_id``.

    A null or empty text has the end token alone. Only the last piece of a document
    is shorter than a sequence.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    width = 4 * sequence_length

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = _encoding(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = array("I", encoding.encode(text or "", allowed_special="all")).tobytes() + end
                for at in range(0, len(ids), width):
                    part = ids[at : at + width]
                    rows.append((doc_id, at // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4))
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(pieces, PIECE_SCHEMA)


def shortest_pack_first(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Packing patterns and how often each is used: [(lengths in a pack, packs), ...].

    Lengths are placed longest first, each into the packs that hold least so far; a
    new pack is opened only when no pack has room.
    """
    packs: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)  # space left -> pattern -> packs
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            space = max((s for s, patterns in packs.items() if patterns), default=-1)
            if space < length:
                packs[capacity - length][(length,)] = left
                break
            pattern, count = packs[space].popitem()
            used = min(left, count)
            if count > used:
                packs[space][pattern] = count - used
            longer = (*pattern, length)
            packs[space - length][longer] = packs[space - length].get(longer, 0) + used
            left -= used
    return sorted((item for patterns in packs.values() for item in patterns.items()), reverse=True)


def _slots(patterns: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """Per length, the rows (first rank, first sequence, offset) of its places, by first rank."""
    slots: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    taken: dict[int, int] = defaultdict(int)
    sequence = 0
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            slots[length].append((taken[length], sequence, offset))
            taken[length] += count
            offset += length
        sequence += count
    return {length: np.array(rows, dtype=np.int64) for length, rows in slots.items()}


def even_step(sequences: int) -> int:
    """A step that visits each of ``sequences`` numbers once, in circles, and leaves neighbours far apart.

    It lies near the golden section, and lower where products of two numbers would pass 64 bits.
    """
    step = max(1, round(0.618034 * min(sequences, 2**62 // max(sequences, 1))))
    while math.gcd(step, sequences) > 1:
        step += 1
    return step


def ranked_by_length(pieces: DataFrame, total: int) -> DataFrame:
    """``pieces`` with ``rank`` 0..n-1 among those of equal length, without one task per length.

    Rows are dealt into groups by hash, ranked inside (group, length), and moved up by
    the number of such pieces in earlier groups; so a very common length is spread.
    """
    groups = total // RANK_GROUP_ROWS + 1
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)).cast("int"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        dealt.groupBy("length", "_group")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_earlier"))
    )
    inside = Window.partitionBy("_group", "length").orderBy("doc_id", "start", "ids_crc32")
    return (
        dealt.withColumn("_row", F.row_number().over(inside) - 1)
        .join(earlier, ["_group", "length"])
        .withColumn("rank", F.col("_row") + F.col("_earlier"))
        .drop("_group", "_row", "_earlier")
    )


def pack_documents(docs: DataFrame, vocabulary: str, sequence_length: int = 2048, end_id: int = 1) -> DataFrame:
    """Every token of ``docs`` (doc_id, text) placed in one training sequence.

    Returns one row per piece: doc_id, start (tokens of the document before it), length,
    ids_crc32 (over the ids as little-endian unsigned 32-bit integers), doc_tokens,
    sequence_id and offset (its place in the sequence; pieces leave no gap from 0).
    Sequences are numbered so that documents of every id and length recur throughout: each
    stretch of them has the table's mix, and repeats of a document lie far apart.
    Repeated rows are packed as often as they occur; null ids are kept; other columns
    are ignored; an empty table gives no rows.
    """
    pieces = stored(token_pieces(docs, vocabulary, sequence_length, end_id), "token-pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    patterns = shortest_pack_first(histogram, sequence_length)
    slots, sequences = _slots(patterns), sum(count for _, count in patterns)
    step = even_step(sequences)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence, offset = np.zeros((2, len(batch)), dtype=np.int64)
            ranks = batch.pop("rank").to_numpy()
            for length, at in batch.groupby("length").indices.items():
                table = slots[length]
                slot = np.searchsorted(table[:, 0], ranks[at], side="right") - 1
                sequence[at] = table[slot, 1] + ranks[at] - table[slot, 0]
                offset[at] = table[slot, 2]
            yield batch.assign(sequence_id=sequence * step % max(sequences, 1), offset=offset).astype({"doc_id": "Int64"})

    ranked = ranked_by_length(pieces, sum(histogram.values()))
    return ranked.mapInPandas(place, f"{PIECE_SCHEMA}, sequence_id long, offset long")
