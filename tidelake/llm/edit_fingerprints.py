"""Fingerprints of whole texts that follow their edit distance.

A pointer walks over the characters of a text; at every step, a random bit shared by
all texts and drawn for (step, character) says whether it moves on. Two walks that an
edit has parted soon meet again, so the characters under the pointers differ in few
steps: edit distance becomes Hamming distance (Chakraborty, Goldenberg and Koucky,
"Streaming algorithms for embedding and computing edit distance", 2016). A fingerprint
samples ``SAMPLES`` steps, the same ones for texts of about the same length.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.hashing import mix
from tidelake.llm.storage import stored

SAMPLES = 128
PAIRS = 1 << 18  # compared at a time
PERIOD = 256  # the shared bits repeat after so many steps
SYMBOLS = 251


def _shared_bits(*shape: int) -> np.ndarray:
    return mix(np.arange(1, np.prod(shape) + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)).reshape(shape)


def _waits() -> list[list[int]]:
    """[character][step]: steps until the pointer has moved on, from that step."""
    moves = (_shared_bits(SYMBOLS + 1, PERIOD) >> np.uint64(40)) & np.uint64(1)
    waits = np.zeros((SYMBOLS + 1, 2 * PERIOD + 1), dtype=np.int64)
    twice = np.hstack([moves, moves])
    for step in range(2 * PERIOD - 1, -1, -1):
        waits[:, step] = np.where(twice[:, step] == 1, 1, waits[:, step + 1] + 1)
    return waits[:, :PERIOD].tolist()


def _sampled_steps() -> np.ndarray:
    """[sample][k]: the k-th step that a sample would take as texts get longer.

    Each is uniform among the steps so far, and a text 1 % longer takes another one in
    about 1 % of the samples.
    """
    steps = np.zeros((SAMPLES, 64))
    shares = (_shared_bits(SAMPLES, 64) >> np.uint64(11)).astype(np.float64) / 2.0**53
    for k in range(1, 64):
        steps[:, k] = np.minimum(np.floor((steps[:, k - 1] + 1) / np.maximum(shares[:, k], 1e-9)), 2.0**60)
    return steps.astype(np.int64)


WAITS = _waits()
STEPS = _sampled_steps()


def fingerprint(text: str) -> str:
    """Two hexadecimal digits for each sampled step: the character under the pointer."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    symbols = (points % SYMBOLS + 1).astype(np.uint8)
    if not len(symbols):
        return "00" * SAMPLES
    left, step, last = [], 0, PERIOD - 1
    for wait in map(WAITS.__getitem__, symbols.tobytes()):
        step += wait[step & last]
        left.append(step)
    sampled = STEPS[np.arange(SAMPLES), (STEPS < step).sum(axis=1) - 1]
    return symbols[np.searchsorted(left, sampled, side="right")].tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Share of equal samples of two fingerprints."""
    x, y = (np.frombuffer(bytes.fromhex(f), dtype=np.uint8) for f in (a, b))
    return float((x == y).mean())


def fingerprint_texts(rows: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``rows`` without the text columns named in ``texts``, and with their fingerprints.

    ``texts`` maps text columns to the columns for their fingerprints, which replace input
    columns of these names. Null texts count as empty; equal texts get equal fingerprints.
    """
    kept = [c for c in rows.columns if c not in texts and c not in texts.values()]
    selected = rows.select(*[F.col(f"`{c}`") for c in kept], *[F.col(f"`{c}`").cast("string") for c in texts])
    schema = selected.select(*[F.col(f"`{c}`") for c in kept]).schema
    for name in texts.values():
        schema = schema.add(name, "string")

    def measure(batches):
        import pyarrow as pa

        known: dict[str, str] = {"": fingerprint("")}
        for batch in batches:
            columns = [batch.column(i) for i in range(len(kept))]
            found: dict[str, str] = {}
            for i in range(len(kept), len(kept) + len(texts)):
                values = [value or "" for value in batch.column(i).to_pylist()]
                for value in values:
                    if value not in found:
                        found[value] = known.get(value) or fingerprint(value)
                columns.append(pa.array([found[value] for value in values], pa.string()))
            known = {"": known[""]} | found
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return selected.mapInArrow(measure, schema)


def with_likeness(rows: DataFrame, a: str, b: str, name: str) -> DataFrame:
    """``rows`` with the share of equal samples of the fingerprint columns ``a`` and ``b``."""
    equal = F.aggregate(
        F.sequence(F.lit(0), F.lit(SAMPLES - 1)),
        F.lit(0),
        lambda n, i: n + (F.substring(a, i * 2 + 1, F.lit(2)) == F.substring(b, i * 2 + 1, F.lit(2))).cast("int"),
    )
    return rows.withColumn(name, equal / F.lit(float(SAMPLES)))


def first_alike(prints: np.ndarray, rows: np.ndarray, among: np.ndarray, least: float) -> np.ndarray:
    """For each of ``rows``, the first of ``among`` that comes before it, has an equal band and
    agrees in a share of ``least`` of its samples or more; the row itself if there is none.

    ``prints`` holds a fingerprint per row, ``rows`` and ``among`` ascending row numbers. The
    members of a band are tried in order until one is alike, or none is left that would come
    before the one found so far.
    """
    best = rows.astype(np.uint64)
    bands = np.ascontiguousarray(prints).view(np.uint32)  # of four samples each
    bands = bands.astype(np.uint64) << np.uint64(32)  # leaves room for the row number
    for band in bands.T:
        members = np.sort(band[among] | among.astype(np.uint64))
        at = np.searchsorted(members, band[rows])
        left, take = np.arange(len(rows)), 1
        while True:
            count = np.minimum(np.searchsorted(members, band[rows[left]] | best[left]) - at[left], take)
            left, count = left[count > 0], count[count > 0]
            if not len(left):
                break
            one = np.repeat(left, count)
            step = np.arange(len(one)) - np.repeat(np.cumsum(count) - count, count)
            other = members[at[one] + step] & np.uint64(0xFFFFFFFF)
            same = _equal_samples(prints[rows[one]], prints[other.astype(np.int64)])
            alike = same / SAMPLES >= least
            np.minimum.at(best, one[alike], other[alike])
            at[left] += count
            take = max(1, min(8 * take, PAIRS // len(left)))
    return best.astype(np.int64)


def _equal_samples(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many samples each row of ``a`` equals that of ``b``; eight counts are added in one word."""
    sums = (a == b).view(np.uint64).sum(axis=1, dtype=np.uint64)
    return (sums * np.uint64(0x0101010101010101)) >> np.uint64(56)


def oldest_alike(prints: DataFrame, least: float = 0.7) -> DataFrame:
    """For each distinct fingerprint that resembles an older one: fingerprint, alike_id and alike.

    ``prints`` holds doc_id and fingerprint. Older fingerprints with an equal band of samples
    are candidates, and those that agree in a share of ``least`` or more of all samples count;
    ``alike_id`` is the smallest such doc_id. Two that agree in 0.7 of their samples lack an
    equal band in about 2 of 10,000 cases. Blocks of fingerprints are compared pair by pair,
    so a band that many share is spread over tasks.
    """
    own = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("own_id")), "distinct-fingerprints")
    blocks = math.ceil(math.sqrt(own.count()) / 100) or 1
    placed = own.select("own_id", F.unhex("fingerprint").alias("print"), F.pmod(F.xxhash64("fingerprint"), F.lit(blocks)).cast("int").alias("own"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    placed = placed.select("own_id", "print", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def compare(key, table):
        import pyarrow as pa
        import pyarrow.compute as pc

        age = [("own_id", "ascending"), ("print", "ascending")]
        table = table.take(pc.sort_indices(table, sort_keys=age, null_placement="at_start"))
        samples = np.frombuffer(b"".join(table["print"].to_pylist()), dtype=np.uint8).reshape(-1, SAMPLES)
        i, j = (np.flatnonzero(table["own"].to_numpy() == side.as_py()) for side in key)
        sides = [(i, j)] if key[0] == key[1] else [(i, j), (j, i)]
        rows = np.concatenate([one for one, _ in sides])
        first = np.concatenate([first_alike(samples, *side, least) for side in sides])
        rows, first = rows[first != rows], first[first != rows]
        alike = _equal_samples(samples[rows], samples[first]) / SAMPLES
        found = [table["print"].take(pa.array(rows)), table["own_id"].take(pa.array(first)), pa.array(alike, pa.float64())]
        return pa.table(found, names=["print", "alike_id", "alike"])

    id_type = dict(own.dtypes)["own_id"]
    found = placed.groupBy("i", "j").applyInArrow(compare, f"print binary, alike_id {id_type}, alike double")
    best = F.min(F.struct("alike_id", "alike")).alias("best")
    return found.groupBy("print").agg(best).select(F.lower(F.hex("print")).alias("fingerprint"), "best.*")
