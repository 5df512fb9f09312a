"""How the tokens of two tokenizers correspond, over a whole corpus.

Both tokenizers cut the same bytes. Two tokens are linked where their byte ranges overlap,
and the links of a document count for more if the corpus links the same two ids often.

The distinct pairs of ids are dealt into shards, and a minimal perfect hash gives each pair
of a shard a place of its own. Tasks add their counts into dense vectors by that place; the
vectors are summed in two steps. A second pass aligns the documents again and looks up the
counts, one slice of shards at a time, so what the tasks hold has a fixed size.
"""

from __future__ import annotations

import functools
import os
import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.hashing import mix
from tidelake.llm.packing import _encoding
from tidelake.llm.storage import stored

CHUNK_CHARS = 1 << 20  # aligned at a time
TASK_PAIRS = 1 << 22  # distinct pairs that a task collects before it passes them on
SHARD_PAIRS = 1 << 20
SLICE_PAIRS = 1 << 23  # pairs whose counts the tasks look up in one pass
BRANCHES = 8  # partial count vectors for each shard
PARTS = 12  # bits of a pair's hash that choose its shard


def piece_model(folder: str | None = None) -> str:
    """The sentencepiece model in ``folder``, by default the one $TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@dataclass
class PerfectHash:
    """Gives each of n different keys its own place from 0 to n-1.

    Every level deals its keys over twice as many bits. A key that is alone on its bit stays
    there, the others go on to the next level; the place is the number of set bits before.
    """

    levels: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)  # bits, set bits before each word

    @staticmethod
    def _bit(keys: np.ndarray, level: int, words: int) -> np.ndarray:
        return mix(keys ^ mix(np.uint64([level + 1]))) % np.uint64(64 * words)

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        made, before = cls(), 0
        while len(keys):
            words = len(keys) // 32 + 1
            at = cls._bit(keys, len(made.levels), words).astype(np.int64)
            alone = np.bincount(at, minlength=64 * words) == 1
            bits = np.packbits(alone, bitorder="little").view(np.uint64)
            counts = np.cumsum(np.bitwise_count(bits), dtype=np.int64)
            made.levels.append((bits, before + counts - np.bitwise_count(bits)))
            before += int(counts[-1])
            keys = keys[~alone[at]]
        return made

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key; a key that was not hashed gets any place, or -1."""
        out = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, (bits, before) in enumerate(self.levels):
            at = self._bit(keys[left], level, len(bits))
            word, bit = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            found = (bits[word] >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(bits[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[found]] = (before[word] + below)[found]
            left = left[~found]
        return out


class Aligner:
    """Both tokenizers, with the bytes and the decimal id of each token."""

    def __init__(self, vocabulary: str, model: str):
        self.a = _encoding(vocabulary)
        self.b = sentencepiece.SentencePieceProcessor(model_file=model)
        special = set(self.a._special_tokens.values())
        self.a_bytes = [b"" if i in special else self.a.decode_single_token_bytes(i) for i in range(self.a.n_vocab)]
        piece = lambda i: bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
        self.b_bytes = [piece(i) for i in range(self.b.get_piece_size())]
        self.sizes = [np.array([len(t) for t in tokens], dtype=np.int64) for tokens in (self.a_bytes, self.b_bytes)]
        most = max(self.a.n_vocab, len(self.b_bytes))
        self.followed_by = {sign: np.array([f"{i}{sign}" for i in range(most)], dtype=object) for sign in ",|;"}

    def tokens(self, texts: list[str | None]) -> list[tuple[list[int], list[int]]]:
        """Ids by A and B of each text after one blank; none where either does not give back its bytes."""
        by_b = self.b.encode([text or "" for text in texts], num_threads=1)
        found = []
        for text, b in zip(texts, by_b, strict=True):
            whole = f" {text}".encode("utf-8", "replace")
            a = self.a.encode_ordinary(f" {text}") if text and b"".join(map(self.b_bytes.__getitem__, b)) == whole else []
            found.append((a, b) if a and b"".join(map(self.a_bytes.__getitem__, a)) == whole else ([], []))
        return found

    def align(self, texts: list[str | None]) -> Alignment:
        found = self.tokens(texts)
        ids, counts, ends = [], [], []
        for side, sizes in enumerate(self.sizes):
            counts.append(np.array([len(tokens[side]) for tokens in found], dtype=np.int64))
            ids.append(np.fromiter(chain.from_iterable(tokens[side] for tokens in found), np.int64, counts[-1].sum()))
            ends.append(np.cumsum(sizes[ids[-1]]))
        # All texts in a row: as both sides have the same bytes, every text ends at a common end.
        ended = np.zeros((2, int(ends[0][-1]) + 1 if len(ends[0]) else 1), dtype=bool)
        for side in (0, 1):
            ended[side, ends[side]] = True
        cuts, common = np.flatnonzero(ended[0] | ended[1]), np.flatnonzero(ended[0] & ended[1])
        link = np.stack([ids[side][np.cumsum(ended[side])[cuts - 1]] for side in (0, 1)])
        return Alignment(ids, counts, ends, cuts, common, link)


@dataclass
class Alignment:
    """Tokens of some texts in a row. ``ids``, ``counts`` (of each text) and ``ends`` (in bytes) hold A
    and B; ``links`` has the two ids for each stretch of bytes that ends at one of ``cuts``, and
    tokens of both end at ``common``."""

    ids: list[np.ndarray]
    counts: list[np.ndarray]
    ends: list[np.ndarray]
    cuts: np.ndarray
    common: np.ndarray
    links: np.ndarray

    def keys(self) -> np.ndarray:
        return (self.links[0] << 32 | self.links[1]).view(np.uint64)

    def per_text(self, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sums over each text of values that stand at ``ends``."""
        last = np.append(0, self.ends[0])[np.cumsum(self.counts[0])]
        sums = np.append(0, np.cumsum(values, dtype=np.int64))[np.searchsorted(ends, last, side="right")]
        return np.diff(sums, prepend=0)

    def groups(self, followed_by: dict[str, np.ndarray]) -> tuple[np.ndarray, list[str]]:
        """Number of groups of each text, and the groups as ``a1,a2|b1;a3|b2,b3``."""
        common = self.common
        group = [np.searchsorted(common, ends) for ends in self.ends]
        before = [np.append(0, np.cumsum(np.bincount(g, minlength=len(common)))) for g in group]
        out = np.empty(sum(map(len, self.ids)), dtype=object)
        for side, (other, sign) in enumerate(((before[1][group[0]], "|"), (before[0][group[1] + 1], ";"))):
            last = common[group[side]] == self.ends[side]
            ids = self.ids[side]
            out[np.arange(len(ids)) + other] = np.where(last, followed_by[sign][ids], followed_by[","][ids])
        stops = np.cumsum(self.counts[0] + self.counts[1])
        texts = ["".join(out[start:stop])[:-1] for start, stop in zip(np.append(0, stops[:-1]), stops, strict=True)]
        return self.per_text(common, np.ones(len(common))), texts


@functools.cache
def _aligner(vocabulary: str, model: str) -> Aligner:
    """Loaded once per Python worker."""
    return Aligner(vocabulary, model)


def _chunks(texts: pd.Series) -> Iterator[slice]:
    """Runs of rows with about ``CHUNK_CHARS`` characters, or one longer text."""
    start = size = 0
    for row, text in enumerate(texts):
        if size and size + len(text or "") > CHUNK_CHARS:
            yield slice(start, row)
            start, size = row, 0
        size += len(text or "")
    yield slice(start, len(texts))


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((mix(keys) >> np.uint64(64 - PARTS)) * np.uint64(shards) >> np.uint64(PARTS)).astype(np.int64)


def linked_pairs(docs: DataFrame, vocabulary: str, model: str) -> DataFrame:
    """Linked id pairs as counted by each task: pair (A's id times 2**32 plus B's), part and n."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _aligner(vocabulary, model)
        found: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            keys, where = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
            sums = np.zeros(len(keys), dtype=np.int64)
            np.add.at(sums, where, np.concatenate([n for _, n in found]))
            return keys, sums

        def rows(keys: np.ndarray, sums: np.ndarray) -> pd.DataFrame:
            return pd.DataFrame({"pair": keys.view(np.int64), "part": _shard(keys, 1 << PARTS), "n": sums})

        for batch in batches:
            for rows_at in _chunks(batch["text"]):
                found.append(np.unique(aligner.align(batch["text"].iloc[rows_at].tolist()).keys(), return_counts=True))
                if sum(len(keys) for keys, _ in found) > TASK_PAIRS:
                    found[:] = [merged()]
                    if len(found[0][0]) > TASK_PAIRS // 2:
                        yield rows(*found.pop())
        if found:
            yield rows(*merged())

    return docs.select(F.col("text").cast("string")).mapInPandas(count, "pair long, part int, n long")


def pair_counts(pairs: DataFrame) -> DataFrame:
    """The sums of ``linked_pairs`` as one row per shard: shard, hash, keys and counts by place."""
    shards = pairs.select("pair").distinct().count() // SHARD_PAIRS + 1
    dealt = pairs.withColumn("shard", F.shiftright(F.col("part") * shards, PARTS))
    dealt = dealt.withColumn("branch", F.pmod(F.spark_partition_id(), F.lit(BRANCHES)))

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows["pair"].to_numpy().view(np.uint64)
        made = PerfectHash.of(keys)
        by_place = np.empty_like(keys)
        by_place[made.places(keys)] = keys
        return pd.DataFrame({"shard": [key[0]], "hash": [pickle.dumps(made)], "keys": [by_place.tobytes()]})

    distinct = dealt.select("shard", "pair").distinct()
    hashes = stored(distinct.groupBy("shard").applyInPandas(build, "shard int, hash binary, keys binary"), "pair-hashes")

    def add(rows: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
        if not len(rows):
            return pd.DataFrame({"shard": [], "counts": []})
        keys = rows["pair"].to_numpy().view(np.uint64)
        known = np.frombuffer(table["keys"][0], dtype=np.uint64)
        places = pickle.loads(table["hash"][0]).places(keys)
        if not np.array_equal(known[places], keys):
            raise ValueError("a pair of tokens has no place; the documents changed while they were read")
        sums = np.zeros(len(known), dtype=np.int64)
        np.add.at(sums, places, rows["n"].to_numpy())
        return pd.DataFrame({"shard": [table["shard"][0]], "counts": [sums.tobytes()]})

    def total(key: tuple, vectors: pd.DataFrame) -> pd.DataFrame:
        sums = sum(np.frombuffer(v, dtype=np.int64) for v in vectors["counts"])
        return pd.DataFrame({"shard": [key[0]], "counts": [sums.tobytes()]})

    tables = hashes.withColumn("branch", F.explode(F.sequence(F.lit(0), F.lit(BRANCHES - 1))))
    partial = dealt.groupBy("shard", "branch").cogroup(tables.groupBy("shard", "branch")).applyInPandas(add, "shard int, counts binary")
    counts = partial.groupBy("shard").applyInPandas(total, "shard int, counts binary")
    return stored(hashes.join(counts, "shard"), "pair-counts")


def _highest_by_b(counts: DataFrame) -> np.ndarray:
    """The highest count of each B id; the driver holds one number per id of the vocabulary."""

    def highest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for keys, sums in zip(batch["keys"], batch["counts"], strict=True):
                b = np.frombuffer(keys, dtype=np.int64) & 0xFFFFFFFF
                yield pd.DataFrame({"b": b, "n": np.frombuffer(sums, dtype=np.int64)}).groupby("b", as_index=False).max()

    found = counts.select("keys", "counts").mapInPandas(highest, "b long, n long").groupBy("b").agg(F.max("n").alias("n")).toPandas()
    out = np.zeros(int(found["b"].max()) + 1 if len(found) else 0, dtype=np.int64)
    out[found["b"]] = found["n"]
    return out


def align_tokens(docs: DataFrame, vocabulary: str, model: str) -> DataFrame:
    """Aligns the tokens of each text by a byte-level ``vocabulary`` (A) and a sentencepiece ``model`` (B).

    ``docs`` has doc_id and text; other columns are ignored. Returns one row per row of
    ``docs``: doc_id, n_a and n_b (tokens), n_groups (stretches between places where tokens of
    both end), n_links (overlapping pairs of tokens), n_best (links whose pair is the most
    common one of its B id in the corpus, ties included), count_sum (how often the corpus has
    the pair, summed over the links) and groups (``a1,a2|b1;a3|b2,b3``: A and B ids of each
    group). Both tokenizers read the text after one blank. A null or empty text, and one whose
    bytes a tokenizer does not give back, has zeros and an empty string.
    """
    counts = pair_counts(stored(linked_pairs(docs, vocabulary, model), "linked-pairs"))
    highest = _highest_by_b(counts)
    shards = (counts.agg(F.max("shard")).first()[0] or 0) + 1
    step = SLICE_PAIRS // SHARD_PAIRS
    sums = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *[F.lit(0).cast("long").alias(c) for c in sums], F.lit("").alias("groups"))
    for start in range(0, shards, step):
        held = counts.where(F.col("shard").between(start, start + step - 1)).collect()
        tables = docs.sparkSession.sparkContext.broadcast({r["shard"]: (r["hash"], r["keys"], r["counts"]) for r in held})
        if start:
            rows = stored(rows, "aligned-so-far")
        rows = _with_counts(rows, vocabulary, model, tables, shards, highest, first=start == 0)
    return rows.drop("text")


def _with_counts(rows: DataFrame, vocabulary: str, model: str, tables, shards: int, highest: np.ndarray, first: bool) -> DataFrame:
    """``rows`` with what the pairs in ``tables`` add to n_best and count_sum; the ``first`` pass fills the rest."""

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _aligner(vocabulary, model)
        held = {}
        for shard, (made, keys, sums) in tables.value.items():
            held[shard] = pickle.loads(made), np.frombuffer(keys, dtype=np.uint64), np.frombuffer(sums, dtype=np.int64)
        for batch in batches:
            for rows_at in _chunks(batch["text"]):
                part = batch.iloc[rows_at].copy()
                found = aligner.align(part["text"].tolist())
                keys = found.keys()
                n, shard_of = np.zeros(len(keys), dtype=np.int64), _shard(keys, shards)
                for shard, (made, known, sums) in held.items():
                    at = np.flatnonzero(shard_of == shard)
                    places = made.places(keys[at])
                    n[at] = np.where(known[places] == keys[at], sums[places], 0)
                part["n_best"] += found.per_text(found.cuts, (n > 0) & (n == highest[found.links[1]]))
                part["count_sum"] += found.per_text(found.cuts, n)
                if first:
                    part["n_a"], part["n_b"] = found.counts
                    part["n_links"] = found.per_text(found.cuts, np.ones(len(keys)))
                    part["n_groups"], part["groups"] = found.groups(aligner.followed_by)
                yield part.astype({"doc_id": "Int64"})

    return rows.mapInPandas(look_up, rows.schema)
