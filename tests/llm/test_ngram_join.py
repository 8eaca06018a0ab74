import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tally.llm import ngram_join
from tally.llm.components import connected_components

WORDS = "sun moon star sky rain wind leaf tree root seed hill lake".split()


def shingles(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(texts):
    sets, parent = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    keys = sorted(texts)
    for n, a in enumerate(keys):
        for b in keys[n + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    return {i: (len(sets[i]), root(i)) for i in texts}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + 1] = rng.choice([[], [rng.choice(WORDS) + "x"], [words[at], "new"]])
    return words


def made_up_texts(seed):
    """Copies, chains of edits, a passage in many texts, short and empty texts."""
    rng = random.Random(seed)
    text = lambda n: [rng.choice(WORDS) + str(rng.randrange(9)) for _ in range(n)]
    texts, passage = [], text(60)
    for _ in range(12):
        base = text(rng.choice([6, 20, 80, 300]))
        for _ in range(rng.randrange(1, 8)):
            texts.append(" ".join(base))
            base = edited(rng, base, rng.randrange(0, 4))
    texts += [" ".join(text(rng.choice([2, 15, 60])) + passage) for _ in range(30)]
    group = text(120)
    texts += [" ".join(edited(rng, group, rng.randrange(1, 5))) for _ in range(40)]
    texts += ["", None, " \n", "one", "ONE", "one two", "a a a a a a a a a", " "] + ["Same text here"] * 5
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("seed, block", [(1, 512), (2, 7)])
def test_groups_equal_brute_force(spark, monkeypatch, seed, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    texts = made_up_texts(seed)
    rows = [(i * 10, t, "x") for i, t in texts.items()] + [(0, texts[0], "x"), (None, "no key", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs).collect()}
    assert got == {i * 10: (n, c * 10) for i, (n, c) in brute_force(texts).items()}


def test_lists_of_near_copies_hold_only_their_differences():
    rng = np.random.default_rng(4)
    base = np.unique(rng.integers(1, 1 << 62, 400, dtype=np.uint64))
    sets = [base[rng.random(len(base)) < share] for share in np.linspace(0.6, 1, 200)]
    sizes = np.array([len(s) for s in sets])
    lists = ngram_join.InvertedLists(sets, sizes)
    assert len(lists.documents) <= sum(len(base) - sizes)
    for query in sets[::20]:
        overlap = np.array([len(np.intersect1d(query, s)) for s in sets])
        assert lists.search(query, len(query), 75) == np.flatnonzero(100 * overlap >= 75 * (len(query) + sizes - overlap)).tolist()


def test_queries_are_held_against_the_members_only(monkeypatch):
    indexed, lists = [], ngram_join.InvertedLists
    monkeypatch.setattr(ngram_join, "InvertedLists", lambda sets, sizes: indexed.append(len(sets)) or lists(sets, sizes))
    sets = [np.arange(i, i + 20, dtype=np.uint64) << np.uint64(16) for i in range(0, 60, 2)]
    table = pa.table({
        "hub": [0] * 30, "key": list(range(30)), "blocks": pa.array([2] * 30, pa.int32()), "n": [20] * 30,
        "shingles": [ngram_join._pack(s) for s in sets], "asks": [i >= 4 for i in range(30)],
    })
    found = ngram_join._search_block(75)(table).to_pylist()
    assert indexed == [4]
    assert [(r["key"], r["other"]) for r in found if r["other"] is not None] == [(4, 3)]
    assert ngram_join._search_block(75)(table.slice(4)).num_rows == 0


def test_empty_table(spark):
    assert ngram_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 90), (90, 100)], "a long, b long")
    assert {r.node: r.component for r in connected_components(links).collect()} == {**{i: 0 for i in range(41)}, 90: 90, 100: 90}
