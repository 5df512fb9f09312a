"""Near-duplicate documents by ProbMinHash over weighted word shingles.

A shingle weighs as often as it occurs. It sends arrivals of a Poisson process with
that rate to random registers, and a register keeps the earliest; two documents agree
in a register with their probability Jaccard similarity (Ertl, "ProbMinHash", 2022).
Arrivals later than every register's current one are not drawn. Equal bands of
registers propose pairs, and the exact probability Jaccard similarity decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.functions.joins import bounded_broadcast
from tidelake.llm.columns import keeps_underscored
from tidelake.llm.hashing import mix, shingle_hashes
from tidelake.llm.storage import stored

WORDS = 5
SIMILARITY = 0.8
BANDS = 25
BAND_ROWS = 6
BLOCK_TEXTS = 256
BLOCK_SHINGLES = 8192


def weighted_shingles(text: str, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes, ascending, and how often each occurs."""
    return np.unique(shingle_hashes(text, words), return_counts=True)


def prob_min_hash(shingles: np.ndarray, weights: np.ndarray, registers: int) -> np.ndarray:
    """The shingle whose arrival came first, for every register; zeros without shingles."""
    first = np.full(registers, np.inf)
    owner = np.zeros(registers, dtype=np.uint64)
    if not len(shingles):
        return owner
    active = np.arange(len(shingles))
    clock = np.zeros(len(shingles))
    drawn = 0
    while len(active):
        # As many arrivals at once as are likely to fill all registers.
        steps = 1 + int(registers * np.log(registers) / len(shingles)) if not drawn else 4
        number = np.arange(drawn + 1, drawn + steps + 1, dtype=np.uint64)
        bits = mix(shingles[active, None] + number * np.uint64(0x9E3779B97F4A7C15))
        waits = -np.log(((bits >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / weights[active, None]
        times = clock[active, None] + np.cumsum(waits, axis=1)
        early = times < first.max()
        slots = (mix(bits) % np.uint64(registers)).astype(np.int64)[early]
        order = np.argsort(-times[early], kind="stable")  # the earliest is written last
        best, who = np.full(registers, np.inf), np.zeros(registers, dtype=np.uint64)
        best[slots[order]] = times[early][order]
        who[slots[order]] = np.broadcast_to(shingles[active, None], times.shape)[early][order]
        owner = np.where(best < first, who, owner)
        first = np.minimum(first, best)
        clock[active] = times[:, -1]
        active = active[times[:, -1] < first.max()]
        drawn += steps
    return owner


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact probability Jaccard similarity of two weighted shingle sets.

    Sum over common i of 1 / sum over j of max(a_j / a_i, b_j / b_i). Sorted by a / b,
    the maximum is a_j / a_i from i on and b_j / b_i before it. Equals the plain Jaccard
    similarity if all weights are 1.
    """
    if not len(a[0]) or not len(b[0]):
        return float(len(a[0]) == len(b[0]))
    everything = np.union1d(a[0], b[0])
    x, y = np.zeros((2, len(everything)))
    x[np.searchsorted(everything, a[0])] = a[1]
    y[np.searchsorted(everything, b[0])] = b[1]
    with np.errstate(divide="ignore"):
        order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    common = (x > 0) & (y > 0)
    later, earlier = np.cumsum(x[::-1])[::-1], np.cumsum(y) - y
    return float((1 / (later[common] / x[common] + earlier[common] / y[common])).sum())


def least_distances(a: list[tuple[np.ndarray, np.ndarray]], b: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``a`` with each of ``b``, a lower bound of 1 / probability Jaccard similarity.

    Let common shingles hold the share P of the weight of one text and Q of the other. Then
    1 / P + 1 / Q - 1 is never above the inverse similarity, and equals it if all weights are 1:
    with p and q the shares of a common shingle, its summand is at most 1 / (1 / p + (1 - Q) / q),
    which is concave in (p, q), so that the sum is at most its value at (P, Q).
    """
    common = np.intersect1d(np.concatenate([s for s, _ in a]), np.concatenate([s for s, _ in b]))
    sides = []
    for texts in (a, b):
        shingles = np.concatenate([s for s, _ in texts])
        shares = np.concatenate([w / w.sum() for _, w in texts])
        row = np.repeat(np.arange(len(texts)), [len(s) for s, _ in texts])
        column = np.searchsorted(common, shingles)
        found = np.flatnonzero(np.append(common, np.uint64(0))[column] == shingles)
        found = found[column[found] < len(common)]
        found = found[np.argsort(column[found], kind="stable")]
        sides.append((row[found], column[found], shares[found]))
    in_a, in_b = np.zeros((2, len(a), len(b)), dtype=np.float32)
    for at in range(0, len(common), BLOCK_SHINGLES):
        width = min(BLOCK_SHINGLES, len(common) - at)
        x, y = (np.zeros((len(texts), width), dtype=np.float32) for texts in (a, b))
        for dense, (row, column, shares) in zip((x, y), sides, strict=True):
            part = slice(*np.searchsorted(column, [at, at + width]))
            dense[row[part], column[part] - at] = shares[part]
        in_a += x @ (y > 0).astype(np.float32).T
        in_b += (x > 0).astype(np.float32) @ y.T
    with np.errstate(divide="ignore"):
        return 1 / in_a + 1 / in_b - 1


def _bands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    salt = np.arange(1, BANDS + 1, dtype=np.uint64)
    for batch in batches:
        rows = []
        for text in batch["text"]:
            registers = prob_min_hash(*weighted_shingles(text), BANDS * BAND_ROWS).reshape(BANDS, BAND_ROWS)
            band = salt
            for column in registers.T:
                band = mix(band * np.uint64(31) + column)
            rows.append(band.view(np.int64))
        yield batch[["id", "digest"]].assign(bands=rows).astype({"id": "Int64"})


def _verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (a, b: text digests) whose texts are similar enough."""

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = [
                probability_jaccard(weighted_shingles(a), weighted_shingles(b)) >= similarity
                for a, b in zip(batch["text_a"], batch["text_b"], strict=True)
            ]
            yield batch.loc[near, ["a", "b"]]

    named = [texts.select(F.col("digest").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab"]
    return pairs.join(named[0], "a").join(named[1], "b").select("a", "b", "text_a", "text_b").mapInPandas(check, "a binary, b binary")


def connected_classes(links: DataFrame) -> DataFrame:
    """``links`` (a, b) as node and label: the smallest node that links lead to.

    Every node takes the smallest label around it, then the label of that label, until
    nothing changes; each round is written, as its plan would grow with the rounds.
    """
    both = stored(links.union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")), "labels")
    while True:
        around = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        nearest = labels.join(around, F.col("node") == F.col("a")).select("node", F.col("label").alias("old"), F.least("label", "near").alias("new"))
        jump = labels.select(F.col("node").alias("new"), F.col("label").alias("next"))
        moved = stored(nearest.join(jump, "new").select("node", "old", F.least("new", "next").alias("label")), "labels")
        labels = moved.select("node", "label")
        if moved.where("old != label").isEmpty():
            return labels


def _labelled(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """``texts`` with the label of their digest; a text without links is its own label."""
    return texts.join(labels, F.col("digest") == F.col("node"), "left").withColumn("label", F.coalesce("label", "digest")).drop("node")


def _links_between_classes(met: DataFrame, labels: DataFrame, rows: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b: labels) between texts that share a band but no class yet.

    ``met`` holds band and digest. All texts of such a band are compared, in blocks of about
    ``BLOCK_TEXTS``: each pair of blocks is a group of its own, so a crowded band is spread
    over tasks. Bands with the same texts are compared once. Up to three texts have all been
    compared with each other when each has met the oldest and the newest.
    """
    members = stored(_labelled(met.select("band", "digest"), labels), "labelled-bands")
    divided = members.groupBy("band").agg(
        F.count("*").alias("n"), F.min("label").alias("low"), F.max("label").alias("high"), F.bit_xor(F.xxhash64("digest")).alias("texts")
    )
    divided = divided.where("n > 3 and low != high").dropDuplicates(["n", "texts"])
    blocks = divided.select("band", F.ceil(F.col("n") / BLOCK_TEXTS).cast("int").alias("blocks"))
    placed = members.join(blocks, "band").withColumn("own", F.pmod(F.xxhash64("digest"), "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = stored(
        placed.select("digest", "label", "band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own"), "text-blocks"
    )
    needed = bounded_broadcast(placed.select("digest").distinct())
    texts = rows.select("digest", "text").join(needed, "digest", "left_semi").dropDuplicates(["digest"])

    def compare(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        _, i, j = key
        nothing = (np.zeros(1, dtype=np.uint64), np.ones(1))
        sketches = [found if len(found[0]) else nothing for found in map(weighted_shingles, block["text"])]
        own, names = block["own"].to_numpy(), block["label"].to_numpy()
        codes, _ = pd.factorize(block["label"])
        left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
        links = []
        if len(left) and len(right) and codes.any():
            least = least_distances([sketches[k] for k in left], [sketches[k] for k in right])
            # Single precision: the exact similarity decides what lies close to the bound.
            near = (least <= 1 / similarity + 1e-3) & (codes[left][:, None] != codes[right])
            for x, y in zip(*(side[at] for side, at in zip((left, right), np.nonzero(near), strict=True)), strict=True):
                if codes[x] != codes[y] and probability_jaccard(sketches[x], sketches[y]) >= similarity:
                    links.append((names[x], names[y]))
                    codes[codes == codes[y]] = codes[x]
        return pd.DataFrame(links, columns=["a", "b"])

    return placed.join(texts, "digest").groupBy("band", "i", "j").applyInPandas(compare, "a binary, b binary")


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, class_id, and digests of the text
    and of the class (the smallest of its texts; unique even where doc_ids repeat).

    Documents share a class if a chain of links joins them: equal texts, or shingles of
    five words with a probability Jaccard similarity of ``similarity`` or more. class_id
    is the smallest doc_id in the class (null only if all are null). A text under five
    words is one shingle; null, empty and blank texts form one class.

    Copies are collapsed before texts are compared. Texts with an equal band are first compared
    with three of them, which joins most: the oldest, the newest and the hub, which meets most
    texts over all its bands and so lies amid its variants. Then all texts of a band that still
    lie in different classes are compared. Two texts at the least similarity meet in six of the
    bands on average.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("digest", F.unhex(F.md5("text")))
    sketches = stored(rows.mapInPandas(_bands, "id long, digest binary, bands array<long>"), "sketches")
    texts = sketches.groupBy("digest").agg(F.min("id").alias("id"), F.first("bands").alias("bands"))
    banded = texts.select("digest", "id", F.explode("bands").alias("band"))
    crowds = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    met = stored(banded.join(crowds, "band"), "shared-bands")
    company = met.groupBy("digest").agg(F.sum("n").alias("company"))
    age = F.struct("id", "digest")
    hub = F.max(F.struct("company", "digest")).alias("hub")
    hubs = met.join(company, "digest").groupBy("band").agg(F.min(age).alias("oldest"), F.max(age).alias("newest"), hub)
    centres = F.array("oldest.digest", "newest.digest", "hub.digest")
    members = met.select("band", "digest").join(hubs, "band").select("digest", F.explode(centres).alias("other"))
    pairs = members.where("digest != other").select(F.greatest("digest", "other").alias("a"), F.least("digest", "other").alias("b"))
    pairs = stored(pairs.distinct(), "pairs")
    needed = stored(pairs.select(F.explode(F.array("a", "b")).alias("digest")).distinct(), "compared-digests")
    # Not stored: both sides of the comparison then read one shuffle of the texts.
    compared = rows.select("digest", "text").join(bounded_broadcast(needed), "digest", "left_semi").dropDuplicates(["digest"])
    labels = connected_classes(_verified(pairs, compared, similarity))

    joined = connected_classes(_links_between_classes(met, labels, rows, similarity)).select(F.col("node").alias("label"), F.col("label").alias("joined"))
    classes = _labelled(sketches.select("id", "digest"), labels).join(joined, "label", "left").withColumn("label", F.coalesce("joined", "label"))
    oldest = classes.groupBy("label").agg(F.min("id").alias("class_id"))
    return classes.join(oldest, "label").select(
        F.col("id").alias("doc_id"), "class_id", "digest", F.col("label").alias("class_digest")
    )


@keeps_underscored
def keep_one_per_class(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each class of near duplicates: the one with the smallest
    doc_id, then text digest; of rows equal in both, any one. All columns stay."""
    classes = near_duplicate_classes(docs, similarity)
    kept = classes.groupBy("class_digest").agg(F.min(F.struct("doc_id", "digest")).alias("kept")).select("kept.*")
    kept = stored(kept.select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest")), "kept-documents")
    digest = F.unhex(F.md5(F.coalesce(F.col("text").cast("string"), F.lit(""))))
    found = docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (digest == F.col("_digest")))
    return found.dropDuplicates(["_id", "_digest"]).select(*[F.col(f"`{c}`") for c in docs.columns])
