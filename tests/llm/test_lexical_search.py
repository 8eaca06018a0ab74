import math
import random
import re
from collections import Counter

import pytest

from tally.llm import lexical_search


def plain_ranking(docs, items, limit):
    """Every item scored against every text, term by term."""
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counted = [(key, Counter(split(text))) for key, text in docs if split(text)]
    total, words = len(counted), sum(sum(own.values()) for _, own in counted)
    holders = Counter(term for _, own in counted for term in own)
    out = []
    for item, text in items:
        found = []
        for key, own in counted:
            m = 50 + 50 * sum(own.values()) * total // words
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * holders[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 20 * m)) for t in set(split(text)) if own[t]
            )
            found.append((-score, key))
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(f for f in found if f[0])[:limit], 1)]
    return out


@pytest.mark.parametrize("leaf, tree", [(64, 1 << 14), (4, 100), (1, 1 << 14)])
def test_ranks_like_the_plain_sum(spark, monkeypatch, leaf, tree):
    monkeypatch.setattr(lexical_search, "LEAF_DOCS", leaf)
    monkeypatch.setattr(lexical_search, "TREE_DOCS", tree)
    rng = random.Random(3)
    words = [f"{rng.choice(['w', 'É', 'W', '9'])}{i}" for i in range(300)]
    text = lambda n: rng.choice([" ", ", ", "_"]).join(words[min(299, int(rng.expovariate(0.02)))] for _ in range(n))
    docs = [(i, text(rng.choice([1, 5, 60, 900]))) for i in range(400)]
    copied = text(40)
    docs += [(1000 + i, docs[7][1]) for i in range(150)] + [(1200 + i, copied) for i in range(150)] + [(2000, None), (2001, ""), (2002, "!? ..."), (2003, "w1 " * 40000)]
    items = [(i, text(rng.choice([1, 8, 30]))) for i in range(25)] + [(50, None), (51, "--"), (52, copied), (53, "nowhere")]
    got = lexical_search.best_documents(
        spark.createDataFrame([(k, t, 1) for k, t in docs], "doc_id long, text string, score int").repartition(3), spark.createDataFrame(items, "item_id long, text string"), limit=20
    )
    assert sorted(map(tuple, got.collect())) == sorted(plain_ranking(docs, items, 20))


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(5, "a b"), (5, "a b"), (None, "a"), (6, "c")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "A"), ("x", "A"), (None, "a")], "item_id string, text string")
    assert [tuple(r)[:3] for r in lexical_search.best_documents(docs, items).orderBy("rank").collect()] == [("x", 1, 5), ("x", 2, 5)]
    assert lexical_search.best_documents(docs.limit(0), items).count() == 0 and lexical_search.best_documents(docs, items.limit(0)).count() == 0
