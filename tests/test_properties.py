"""Property tests against brute-force Python on small generated inputs with nulls and repeats."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidelake.operators.diff import diff_versions
from tidelake.operators.upsert import merge_latest

ROW = st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-2, 2)))
ROWS = st.lists(ROW, max_size=12)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(old=ROWS, new=ROWS)
def test_diff_is_the_multiset_difference(spark, old, new):
    schema = "k STRING, v INT"
    got = Counter(tuple(r) for r in diff_versions(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)).collect())
    expected = Counter({("removed",) + r: n for r, n in (Counter(old) - Counter(new)).items()})
    expected += Counter({("added",) + r: n for r, n in (Counter(new) - Counter(old)).items()})
    assert got == expected


KEYED = st.lists(st.tuples(st.sampled_from(["x", "y", "z"]), st.integers(0, 3), st.integers(0, 9)), max_size=10)


@SETTINGS
@given(table=KEYED, batch=KEYED)
def test_merge_keeps_the_latest_and_prefers_the_batch_on_ties(spark, table, batch):
    # one row per key in the stored table, as a merge leaves it
    stored = {}
    for k, t, v in table:
        if k not in stored or (t, v) > stored[k]:
            stored[k] = (t, v)
    schema = "k STRING, t INT, v INT"
    current = spark.createDataFrame([(k, t, v) for k, (t, v) in stored.items()], schema)
    merged = {r["k"]: (r["t"], r["v"]) for r in merge_latest(current, spark.createDataFrame(batch, schema), ["k"], "t").collect()}
    expected = dict(stored)
    best_new = {}
    for k, t, v in batch:
        if k not in best_new or t > best_new[k][0]:
            best_new[k] = (t, v)
    for k, (t, _) in best_new.items():
        if k not in expected or t >= expected[k][0]:
            expected[k] = (t, None)
    assert set(merged) == set(expected)
    for k, (t, v) in expected.items():
        assert merged[k][0] == t
        if v is not None:
            assert merged[k][1] == v
        else:
            assert (k, t, merged[k][1]) in batch
