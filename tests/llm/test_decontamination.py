"""Passages of tests in documents against plain Python, over rows made up for the test."""

import random
import re
from collections import Counter

from tidelake.llm.decontamination import contamination

WORD = re.compile("[0-9a-z\x80-\U0010ffff]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(texts, tests, window, slack):
    """Counts, items and near items of each document by trying every window at every place."""
    counts = Counter(word for text in texts for word in words(text))
    runs = [(item, test[i : i + window]) for item, text in tests if (test := words(text)) for i in range(max(1, len(test) - window + 1))]
    out = []
    for text in texts:
        doc, hit, items, near = words(text), set(), set(), set()
        for item, run in runs:
            first = min(range(len(run)), key=lambda i: (counts[run[i]], i))
            for place in (i for i, word in enumerate(doc) if word == run[first]):
                at = place - first
                if at >= 0 and doc[at : at + len(run)] == run:
                    items.add(item)
                    hit |= set(range(at, at + len(run)))
                elif all(word in doc[max(0, at + i - slack) : max(0, at + i + slack + 1)] for i, word in enumerate(run)):
                    near.add(item)
        out.append((len(doc), len(hit), sorted(items), sorted(near - items)))
    return out


def test_equals_a_search_at_every_place(spark, docs):
    random.seed(3)
    some = lambda n: [random.choice("a b c d É é ñ 7 über".split()) for _ in range(n)]
    tests = [(i, " ".join(some(random.randint(1, 9)))) for i in range(12)] + [(12, None), (13, "..!"), (3, "a b a B")]
    texts = [" ".join(some(random.randint(0, 25))) for _ in range(60)]
    texts += [f"{t[1]}!" for t in tests if t[1]] + [None, "", "?? ", "x" * 70_000, "A\x00B c-d " * 300, "É b c d a", "é B  c d a"]
    for window, slack in ((4, 1), (3, 0), (5, 3)):
        table = spark.createDataFrame([(*test, "clash") for test in tests], "item_id long, text string, document string")
        found = contamination(docs(*enumerate(texts)), table, window, slack).collect()
        rows = [(r["n_words"], r["n_hit"], r["items"], r["near_items"]) for r in sorted(found, key=lambda r: r["doc_id"])]
        assert rows == expected(texts, tests, window, slack)


def test_empty_tables_and_repeated_rows(spark, docs):
    tests = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    assert contamination(docs(), tests).count() == 0
    rows = docs((1, "one two three"), (1, "one two three"), (1, "other"), (None, "One two. Three four"))
    found = {(r["doc_id"], r["n_words"], r["n_hit"]) for r in contamination(rows, tests).collect()}
    assert found == {(1, 3, 3), (1, 1, 0), (None, 4, 3)}
    assert {r["n_hit"] for r in contamination(rows, tests.limit(0)).collect()} == {0}
