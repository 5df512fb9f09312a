"""The document pipeline from end to end, over rows made up for the test."""

import random

import corpus_pipeline
from tidelake.llm.storage import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _write(spark, folder, docs, labels):
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_every_stage_passes_documents_on(spark, work):
    random.seed(6)
    words = "river stone light morning harbour window garden letter winter music silver bridge story village".split()
    prose = lambda: " ".join(" ".join(random.choices(words, k=9)).capitalize() + "." for _ in range(6))
    junk = lambda: " ".join(random.choice("$#@!%&*=~^") * random.randint(3, 9) for _ in range(40))
    docs = [(i, prose() if i % 3 else junk(), "en", "abc"[i % 2], 0) for i in range(90)]
    docs += [(100 + i, docs[1][1], "en", "a", 0) for i in range(8)]  # copies
    docs += [docs[2], docs[2], (200, None, None, None, None), (201, "", "en", "a", 0), (None, prose(), "en", None, 0)]
    _write(spark, work, docs, [(i, int(i % 3 > 0), 0) for i in range(60)] + [(3, None, None)])

    table, kept = spark.read.parquet(f"{work}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        table = stored(stage(spark, table, work), name.replace(" ", "-"))
        kept[name] = table
        assert name == "packing" or table.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    good = {r["doc_id"] for r in kept["quality"].collect()}
    assert len(good & {i for i in range(90) if i % 3}) > 50 and len(good & set(range(0, 90, 3))) < 10
    texts = [r["text"] for r in kept["near duplicates"].collect()]
    assert len(texts) == len(set(texts)) > 50
    packed = table.collect()
    assert {r["doc_id"] for r in packed} == {r["doc_id"] for r in kept["near duplicates"].collect()}
    assert max(r["offset"] + r["length"] for r in packed) <= 2048


def test_empty_tables_give_no_sequences(spark, work):
    _write(spark, work, [], [])
    assert corpus_pipeline.run(spark, work).count() == 0
