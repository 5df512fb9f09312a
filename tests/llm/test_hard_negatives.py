"""Hard negatives against a search of all rows, over vectors made up for the test."""

import numpy as np
import pytest

from tidelake.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, vector array<long>, score string"


def expected(rows, anchors, positives, negatives, percent):
    out = []
    for own, label, vector in anchors:
        scored = sorted((-int(np.dot(vector, v)), i, other == label) for i, other, v in rows if i != own)
        for p, positive, _ in [s for s in scored if s[2]][:positives]:
            fit = [s for s in scored if not s[2] and percent * -p <= 100 * -s[0] <= 100 * -p]
            out += [(own, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(fit[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [3, 60])
def test_equals_a_search_of_all_rows(spark, monkeypatch, spread):
    from tidelake.llm import hard_negatives

    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK_ROWS", 7)
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 8)
    random = np.random.default_rng(spread)
    centres = random.integers(-100, 100, (6, 4))
    rows = [(i, int(i % 3 and random.integers(4)), (centres[i % 6] + random.integers(-spread, spread, 4)).tolist()) for i in range(400)]
    rows += [(400 + i, i % 2, rows[0][2]) for i in range(40)]  # copies and ties
    table = spark.createDataFrame([(*row, "clash") for row in rows + rows[:5]], SCHEMA)
    found = mine_hard_negatives(table.where("vec_id % 20 = 0"), table, 3, 4, 70).collect()
    assert sorted(map(tuple, found)) == expected(rows, [r for r in rows if r[0] % 20 == 0], 3, 4, 70)


def test_nulls_and_small_tables(spark):
    rows = spark.createDataFrame([(1, 0, [3, 1]), (2, 0, [2]), (3, 1, [1, 3]), (4, None, [3, 1]), (5, 1, None), (None, 1, [2, 0])], SCHEMA.rsplit(",", 1)[0])
    assert [tuple(r) for r in mine_hard_negatives(rows, rows).collect()] == [(1, 2, 1, 3, 6, 6)]
    assert mine_hard_negatives(rows.limit(0), rows.limit(0)).count() == 0
    assert mine_hard_negatives(rows.limit(1), rows.limit(1)).count() == 0
