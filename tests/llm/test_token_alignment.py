"""Aligned tokens against plain Python, over rows made up for the test."""

from collections import Counter

import numpy as np
import pytest

from tidelake.llm import token_alignment
from tidelake.llm.packing import vocabulary_file
from tidelake.llm.token_alignment import PerfectHash, align_tokens, piece_model


def spans(tokens):
    at = 0
    for token in tokens:
        yield at, at + len(token)
        at += len(token)


def expected(texts):
    aligner = token_alignment.Aligner(vocabulary_file(), piece_model())
    rows, links = [], []
    for a, b in (aligner.tokens([text])[0] for text in texts):
        a_spans, b_spans = list(spans(aligner.a_bytes[i] for i in a)), list(spans(aligner.b_bytes[i] for i in b))
        links.append([(a[i], b[j]) for i, x in enumerate(a_spans) for j, y in enumerate(b_spans) if x[0] < y[1] and y[0] < x[1]])
        groups, i, j = [], 0, 0
        for end in sorted({e for _, e in a_spans} & {e for _, e in b_spans}):
            sides = []
            for tokens, found, at in ((a, a_spans, i), (b, b_spans, j)):
                stop = next(k for k, (_, e) in enumerate(found) if e == end) + 1
                sides.append((",".join(map(str, tokens[at:stop])), stop))
            (left, i), (right, j) = sides
            groups.append(f"{left}|{right}")
        rows.append([len(a), len(b), len(groups), len(links[-1]), ";".join(groups)])
    counts = Counter(pair for found in links for pair in found)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(*row[:4], sum(counts[p] == best[p[1]] for p in found), sum(counts[p] for p in found), row[4]) for row, found in zip(rows, links, strict=True)]


TEXTS = [
    "The quick brown fox", "the  quick\n\nbrown fox!", None, "", " ", "naïve Straße 東京 🙂 12,345", "<|endoftext|> and <s>",
    "a ▁ b", "The quick brown fox", "x" * 3000, "tab\tand\x00nul\r\n", "the quick " * 200, "é ﬁ 　",
]


@pytest.mark.parametrize("slice_pairs", [1 << 23, 64])
def test_equals_all_overlapping_pairs(docs, monkeypatch, slice_pairs):
    if slice_pairs == 64:  # many shards, looked up in several passes
        monkeypatch.setattr(token_alignment, "SHARD_PAIRS", 32)
        monkeypatch.setattr(token_alignment, "SLICE_PAIRS", 32 * 4)
    found = align_tokens(docs(*enumerate(TEXTS)), vocabulary_file(), piece_model()).collect()
    found = sorted(found, key=lambda r: r["doc_id"])
    assert [tuple(r)[1:] for r in found] == expected(TEXTS)


def test_empty_table_and_null_id(docs):
    assert align_tokens(docs(), vocabulary_file(), piece_model()).count() == 0
    rows = align_tokens(docs((None, "one two"), (None, "one two")), vocabulary_file(), piece_model()).collect()
    assert len(rows) == 2 and rows[0] == rows[1] and rows[0]["doc_id"] is None


def test_perfect_hash_has_one_place_for_each_key():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 50_000, dtype=np.uint64))
    assert np.array_equal(np.sort(PerfectHash.of(keys).places(keys)), np.arange(len(keys)))
    assert len(PerfectHash.of(keys[:0]).places(keys)) == len(keys)
