"""Operators that remove, classify or mix documents, on small made-up tables."""

import random

import numpy as np

from tidelake.llm.edit_fingerprints import fingerprint, fingerprint_texts, likeness, oldest_alike, with_likeness
from tidelake.llm.language import fit_language_model, identify_language
from tidelake.llm.line_dedup import remove_repeated_lines
from tidelake.llm.mixing import entropy, find_exponent, mix_sources, most_repeated, temperature_weights
from tidelake.llm.near_duplicates import (
    keep_one_per_class,
    least_distances,
    near_duplicate_classes,
    prob_min_hash,
    probability_jaccard,
    weighted_shingles,
)
from tidelake.llm.quality import fit_quality_model, score_quality

LINE = "The harbour opens at nine in summer."


def words(seed, n, letters="abcdefghij"):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=5)) for _ in range(n)]


def texts(df):
    return {r["doc_id"]: r["text"] for r in df.collect()}


def within_one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    return any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def test_repeated_lines_go_and_the_earliest_stays(docs):
    table = docs(
        (1, f"{LINE}\nOk."),
        (2, f"First of the second text.\n{LINE}\nOk."),
        (3, LINE.replace("nine", "nime")),
        (4, f"Another text altogether, here.\n{LINE[:10]}{LINE[11:]}"),
        (5, None),
        (6, ""),
        (6, ""),
    )
    out = texts(remove_repeated_lines(table))
    assert out == {1: f"{LINE}\nOk.", 2: "First of the second text.", 4: "Another text altogether, here.", 5: None, 6: ""}
    assert remove_repeated_lines(table).columns == table.columns
    assert remove_repeated_lines(table.limit(0)).count() == 0


def test_short_lines_go_only_if_equal(docs):
    table = docs((1, "Yes.\n\nNo."), (2, "Yes!\n\n \nNo."), (3, "No."))
    assert texts(remove_repeated_lines(table)) == {1: "Yes.\n\nNo.", 2: "Yes!\n\n "}


def test_near_lines_match_brute_force(docs):
    rng = random.Random(5)
    lines = [" ".join(words(i, 6)) for i in range(30)]
    for line in list(lines):
        at = rng.randrange(len(line))
        lines.append(line[:at] + rng.choice(["", "x", line[at] + "y"]) + line[at + 1 :])
        lines.append(line[:at] + "zz" + line[at + 2 :])
    rng.shuffle(lines)
    expected = {i for i, line in enumerate(lines) if not any(within_one_edit(line, old) for old in lines[:i])}
    assert set(texts(remove_repeated_lines(docs(*enumerate(lines))))) == expected


def test_near_duplicates_share_a_class(docs):
    base = words(1, 200)
    near = [*base[:100], "changed", *base[101:]]
    table = docs(
        (1, " ".join(base)), (2, " ".join(near)), (3, " ".join(base)), (4, " ".join(words(2, 200))), (5, None), (6, ""), (7, "two words"), (None, "two words")
    )
    found = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(table).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, 7: 7, None: 7}
    kept = keep_one_per_class(table)
    assert kept.columns == table.columns and kept.count() == 4
    assert near_duplicate_classes(table.limit(0)).count() == 0


def test_links_between_any_texts_of_a_crowd_join_classes(docs, monkeypatch):
    monkeypatch.setattr("tidelake.llm.near_duplicates.BLOCK_TEXTS", 16)
    rng = random.Random(3)
    variants = []
    for i in range(60):
        text = words(1, 200)
        for at in rng.sample(range(200), 3):
            text[at] = f"changed{i}"
        variants.append(" ".join(text))
    sketches = [weighted_shingles(text) for text in variants]
    expected = list(range(60))
    for i in range(60):
        for j in range(i):
            if probability_jaccard(sketches[i], sketches[j]) >= 0.8:
                low, high = sorted((expected[i], expected[j]))
                expected = [low if c == high else c for c in expected]
    found = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(docs(*enumerate(variants))).collect()}
    assert [found[i] for i in range(60)] == expected


def test_least_distances_bound_the_similarity():
    rng = np.random.default_rng(2)
    ids = [np.unique(rng.integers(1, 60, 50, dtype=np.uint64)) for _ in range(20)]
    sketches = [(x, rng.integers(1, 2 + i % 3, len(x))) for i, x in enumerate(ids)]
    inverse = 1 / np.array([[probability_jaccard(a, b) for b in sketches] for a in sketches])
    least = least_distances(sketches, sketches)
    assert (least <= inverse + 1e-4).all()
    assert np.allclose(least[::3, ::3], inverse[::3, ::3], atol=1e-4)  # all weights are 1


def test_probability_jaccard_and_its_estimate():
    a = (np.arange(1, 61, dtype=np.uint64), np.arange(60) % 3 + 1)
    b = (np.arange(11, 71, dtype=np.uint64), np.arange(60) % 2 + 1)
    x, y = (dict(zip(ids.tolist(), n.tolist(), strict=True)) for ids, n in (a, b))
    every = set(x) | set(y)
    exact = sum(1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in every) for i in set(x) & set(y))
    assert abs(probability_jaccard(a, b) - exact) < 1e-9
    assert abs((prob_min_hash(*a, 4000) == prob_min_hash(*b, 4000)).mean() - exact) < 0.04


def test_quality_follows_the_labels(spark, docs):
    good = [(i, " ".join(words(i, 60)).capitalize() + ".") for i in range(120)]
    bad = [(i, " | ".join(w.upper() + "!!" for w in words(i, 60))) for i in range(120, 160)]
    table = docs(*good, *bad, (500, None), (501, ""))
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(0, 160, 2)] + [(1, None)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["quality_score"] for r in score_quality(table, fit_quality_model(table, labels)).collect()}
    assert min(scores[i] for i in range(1, 120, 2)) > max(scores[i] for i in range(121, 160, 2))
    assert scores[500] == scores[501] and all(0 <= s <= 1 for s in scores.values())
    assert {r[0] for r in score_quality(table, fit_quality_model(table, labels.limit(0))).select("quality_score").collect()} == {0.5}


def test_language_of_unseen_texts(spark):
    rows = [(i, " ".join(words(i, 20, "aeinrst")), "one") for i in range(60)] + [(i, " ".join(words(i, 20, "ößükmgh")), "two") for i in range(60, 120)]
    table = spark.createDataFrame([*rows, (200, None, "one"), (201, "12 !", None), (202, "nnn sss", None)], "doc_id long, text string, lang string")
    model = fit_language_model(table.where("doc_id % 2 = 0"))
    found = {r["doc_id"]: r["lang_pred"] for r in identify_language(table, model).collect()}
    assert all(found[i] == lang for i, _, lang in rows)
    assert (found[200], found[201], found[202]) == ("und", "und", "one")


def test_fingerprints_follow_edits(docs):
    long = " ".join(words(3, 2000))
    edited = long[:5000] + "inserted" + long[5000:]
    assert likeness(fingerprint(long), fingerprint(edited)) > 0.9
    assert likeness(fingerprint(long), fingerprint(" ".join(words(4, 2000)))) < 0.3
    prints = fingerprint_texts(docs((1, long), (2, edited), (3, None), (4, ""), (5, long)), {"text": "fingerprint"})
    rows = {r["doc_id"]: r["fingerprint"] for r in prints.collect()}
    assert rows[1] == rows[5] == fingerprint(long) and rows[3] == rows[4]
    alike = oldest_alike(prints).collect()
    assert [(r["fingerprint"], r["alike_id"]) for r in alike] == [(rows[2], 1)]
    assert with_likeness(prints, "fingerprint", "fingerprint", "same").where("same = 1").count() == 5


def test_oldest_alike_matches_brute_force(docs):
    rng = np.random.default_rng(4)
    base = rng.integers(1, 252, 128, dtype=np.uint8)
    prints = []
    for _ in range(300):
        changed = base.copy()
        at = rng.choice(128, rng.integers(10, 35), replace=False)
        changed[at] = rng.integers(1, 252, len(at))
        prints.append(changed)
    expected = {}
    for i, own in enumerate(prints):
        alike = [(j, float((own == old).mean())) for j, old in enumerate(prints[:i]) if (own == old).mean() >= 0.7]
        expected |= {own.tobytes().hex(): alike[0]} if alike else {}
    table = docs(*[(i, own.tobytes().hex()) for i, own in enumerate(prints)]).select("doc_id", "text").toDF("doc_id", "fingerprint")
    assert {r["fingerprint"]: (r["alike_id"], r["alike"]) for r in oldest_alike(table).collect()} == expected


def test_mixing_reaches_its_target(docs):
    shares = [0.7, 0.2, 0.1]
    weights = temperature_weights(shares, find_exponent(shares, max_passes=3))
    assert abs(most_repeated(shares, weights) - 3) < 1e-6
    assert abs(entropy(temperature_weights(shares, find_exponent(shares, target_entropy=1.0))) - 1.0) < 1e-6
    table = docs(*[(i, f"text {i} " * 5, "large" if i % 10 else None) for i in range(2000)])
    out = mix_sources(table, max_passes=2.0)
    counts = {r["source"]: (r["count"], r["n"]) for r in out.selectExpr("source", "doc_id").groupBy("source").agg({"*": "count", "doc_id": "max"}).toDF("source", "count", "n").collect()}
    assert counts["large"][0] == 1800 and abs(counts[None][0] - 400) <= 2
    assert out.select("doc_id").distinct().count() == 2000
    assert mix_sources(table.limit(0)).count() == 0
