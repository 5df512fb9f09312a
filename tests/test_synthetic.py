"""Generated tables: reproducible across partitionings, value domains, variants."""

from collections import Counter

from pyspark.sql import functions as F

from tidelake.sources.synthetic import (
    ALPHANUMERIC,
    generate_table,
    generate_variant,
    sample_spec,
    sequence_value,
)
from tests.helpers import norm


def test_rows_do_not_depend_on_partition_count(spark):
    a = generate_table(spark, 500, partitions=1)
    b = generate_table(spark, 500, partitions=13)
    assert Counter(tuple(r) for r in a.collect()) == Counter(tuple(r) for r in b.collect())


def test_default_spec_shape_and_domains(spark):
    df = generate_table(spark, 2000)
    assert df.columns == [f"integer_col_{i}" for i in range(5)] + [f"enum_col_{i}" for i in range(11)] + [
        f"string_col_{i}" for i in range(5)
    ]
    r = df.agg(F.min("integer_col_0"), F.max("integer_col_0")).first()
    assert r[0] < -2**30 and r[1] > 2**30
    for i in range(11):
        letter = chr(ord("A") + i)
        bad = df.where(~F.col(f"enum_col_{i}").rlike(f"^{letter}[0-9]{{1,3}}$")).count()
        assert bad == 0
    chars = set("".join(r[0] for r in df.select("string_col_0").collect()))
    assert chars <= set(ALPHANUMERIC) and len(chars) > 50
    assert df.where(F.length("string_col_3") != 20).count() == 0


def test_variant_replaces_one_column_and_keeps_the_others(spark):
    base = generate_table(spark, 300)
    variant = generate_variant(spark, 300, {"integer_col_0": sequence_value})
    assert variant.columns == base.columns
    assert sorted(r[0] for r in variant.select("integer_col_0").collect()) == list(range(300))
    assert Counter(tuple(r) for r in base.drop("integer_col_0").collect()) == Counter(
        tuple(r) for r in variant.drop("integer_col_0").collect()
    )
    assert generate_variant(spark, 330).count() == 330
    assert len(sample_spec()) == 21


def test_hash_matches_duckdb(spark):
    df = generate_table(spark, 50, seed=9).select("integer_col_2", "enum_col_4")
    con = duck_for_range()
    expected = con.sql(
        "SELECT CAST(CAST('0x' || substr(md5('9:integer_col_2:' || CAST(id AS VARCHAR)), 1, 8) AS BIGINT) - 2147483648 AS INTEGER),"
        " 'E' || CAST(CAST('0x' || substr(md5('9:enum_col_4:' || CAST(id AS VARCHAR)), 1, 8) AS BIGINT) % 1000 AS VARCHAR)"
        " FROM range(50) t(id)"
    ).fetchall()
    assert Counter(tuple(norm(x) for x in r) for r in df.collect()) == Counter(tuple(r) for r in expected)


def duck_for_range():
    import duckdb

    return duckdb.connect()
