import random

import numpy as np
import pytest

from tally.llm import decontamination as d


def plain_score(a, b):
    """Smith-Waterman by the textbook table."""
    h = [[0.0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            same = d.MATCH if a[i - 1] == b[j - 1] else -d.MISMATCH
            h[i][j] = max(0, h[i - 1][j - 1] + same, h[i - 1][j] - d.GAP, h[i][j - 1] - d.GAP)
    return max(map(max, h))


def test_alignment_equals_the_plain_table():
    rng = np.random.default_rng(3)
    for _ in range(60):
        a, b = rng.integers(0, 5, rng.integers(1, 12)), rng.integers(0, 5, rng.integers(1, 30))
        assert d.align(a, b)[0] == pytest.approx(plain_score(a.tolist(), b.tolist()))


def test_finds_copies_and_edited_copies_only(spark, monkeypatch):
    rng = random.Random(4)
    text = lambda n: [f"w{rng.randrange(4000)}" for _ in range(n)]
    items = {i: text(30) for i in range(20)}
    docs = {i: text(rng.choice([5, 100, 2000])) for i in range(60)}
    planted = {}
    for i in range(0, 40, 2):
        copy = list(items[i // 2])
        if i % 4:  # an edited copy: a word in eight replaced, one left out
            for at in range(3, 30, 8):
                copy[at] = "edited"
            del copy[14]
        at = rng.randrange(len(docs[i]))
        docs[i][at:at] = copy
        planted[i] = (i // 2, at)
    rows = [(i, " ".join(w), 1.0) for i, w in docs.items()] + [(100, None, 1.0), (101, "", 1.0), (102, " ".join(items[3][:8]), 1.0)]
    tests = [(i, " ".join(w).upper()) for i, w in items.items()] + [(50, None), (51, "")]
    for limit in (d.BLOCK_BYTES, 1000):
        monkeypatch.setattr(d, "BLOCK_BYTES", limit)
        found = d.find_items(spark.createDataFrame(rows, "doc_id long, text string, score double").repartition(2), spark.createDataFrame(tests, "item_id long, text string")).collect()
        assert {r.doc_id: (r.item_id, r.first_word) for r in found} == planted and len(found) == len(planted)
        assert all((r.score == 1) == (r.doc_id % 4 == 0) for r in found)


def test_finds_edited_copies_that_are_far_more_common_than_the_item(spark):
    item = [f"w{i}" for i in range(15)]
    edited = " ".join("changed" if i % 5 == 4 else word for i, word in enumerate(item))
    docs = spark.createDataFrame([(i, f"before {edited if i > 1 else ' '.join(item)} after") for i in range(42)], "doc_id long, text string")
    found = d.find_items(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert {r.doc_id: round(r.score, 2) for r in found} == {i: 0.73 if i > 1 else 1.0 for i in range(42)}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b c d")], "doc_id long, text string"), spark.createDataFrame([(1, "a b c d")], "item_id long, text string")
    assert d.find_items(docs.limit(0), items).count() == 0 and d.find_items(docs, items.limit(0)).count() == 0
    assert d.find_items(docs, items).count() == 1
