"""Profiles, multiset diffs, row indexes and running checks against brute force."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tidelake.functions.index import with_row_index
from tidelake.operators.diff import diff_versions, replicate_rows
from tidelake.operators.profiling import approx_distinct_keys, approx_quantiles, null_profile, running_checks


def test_null_profile_counts_nan_but_not_empty_containers(spark):
    df = spark.createDataFrame(
        [(None, float("nan"), [], (None,)), (1, 1.0, None, None), (2, None, ["x"], (1.0,))],
        "a BIGINT, b DOUBLE, t ARRAY<STRING>, s STRUCT<x: DOUBLE>",
    )
    got = {r["column_name"]: (r["n_rows"], r["n_null"]) for r in null_profile(df).collect()}
    assert got == {"a": (3, 1), "b": (3, 2), "t": (3, 1), "s": (3, 1)}


def test_approx_quantiles_are_input_values_near_the_exact_rank(spark):
    rnd = random.Random(1)
    values = [float(rnd.randint(0, 10_000)) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "x DOUBLE")
    row = approx_quantiles(df, ["x"], [0.25, 0.5, 0.99]).first()
    ordered = sorted(values)
    for p, name in [(0.25, "q25"), (0.5, "q50"), (0.99, "q99")]:
        got = row[name]
        assert got in set(values)
        target = -(-int(p * 5000 * 1000) // 1000)
        lo, hi = ordered.index(got) + 1, len(ordered) - ordered[::-1].index(got)
        assert lo - 50 <= target <= hi + 50


def test_approx_distinct_keys_is_close_per_group(spark):
    data = [(g, f"k{i % (100 * (g + 1))}", i % 3) for g in range(3) for i in range(2000)]
    df = spark.createDataFrame(data, "g INT, k STRING, d INT")
    for r in approx_distinct_keys(df, "g", ["k", "d"]).collect():
        exact = len({(k, d) for g, k, d in data if g == r["g"]})
        assert abs(r["approx_distinct_keys"] - exact) <= 0.05 * exact
        assert r["n_rows"] == 2000


def test_diff_matches_multiset_difference_with_nulls(spark):
    old = [(1, "a"), (1, "a"), (1, "a"), (2, None), (3, "c")]
    new = [(1, "a"), (2, None), (2, None), (4, "d")]
    schema = "k INT, v STRING"
    got = Counter(tuple(r) for r in diff_versions(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)).collect())
    removed = Counter(old) - Counter(new)
    added = Counter(new) - Counter(old)
    expected = Counter({("removed",) + k: n for k, n in removed.items()}) + Counter({("added",) + k: n for k, n in added.items()})
    assert got == expected


def test_replicate_rows_handles_counts_beyond_one_block(spark):
    df = spark.createDataFrame([("x", 250_001), ("y", 0), ("z", 3)], "v STRING, n BIGINT")
    got = Counter(r["v"] for r in replicate_rows(df, "n", block=100_000).collect())
    assert got == Counter({"x": 250_001, "z": 3})


def test_row_index_is_dense_and_unique(spark):
    df = spark.range(0, 1000, 1, 7).withColumn("v", F.col("id") * 3)
    idx = sorted(r["row_index"] for r in with_row_index(df).collect())
    assert idx == list(range(1000))


def test_running_checks_match_brute_force_across_blocks(spark):
    rnd = random.Random(4)
    data = []
    for ent in ("a", "b"):
        total = 0
        for day in range(60):
            new = rnd.randint(-2, 9)
            total += new
            reported = total if rnd.random() > 0.1 else total - 5
            data.append((ent, day, day // 7, new if rnd.random() > 0.05 else None, reported))
    df = spark.createDataFrame(data, "e STRING, day INT, blk INT, new BIGINT, total BIGINT")
    out = {(r["e"], r["day"]): (r["running_daily"], r["previous_max_total"]) for r in running_checks(df, "e", "day", "total", "new", "blk").collect()}
    for ent in ("a", "b"):
        run, prev_max = 0, None
        for e, day, _, new, total in sorted(x for x in data if x[0] == ent):
            run += new or 0
            assert out[(e, day)] == (run, prev_max)
            prev_max = total if prev_max is None else max(prev_max, total)


def test_running_checks_with_several_totals(spark):
    df = spark.createDataFrame(
        [("a", 1, 0, 5, 1), ("a", 2, 0, 4, 3), ("a", 3, 1, 6, 2), ("a", 4, 1, None, 9)],
        "e STRING, day INT, blk INT, t1 BIGINT, t2 BIGINT",
    )
    out = {r["day"]: (r["previous_max_t1"], r["previous_max_t2"]) for r in running_checks(df, "e", "day", ["t1", "t2"], None, "blk").collect()}
    assert out == {1: (None, None), 2: (5, 1), 3: (5, 3), 4: (6, 3)}
