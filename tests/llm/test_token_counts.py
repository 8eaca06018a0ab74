import random

import pytest

from tally.llm import token_counts as t
from tally.llm.byte_pairs import codec, read_ranks


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


def test_edits_keep_the_exact_count(ranks):
    tree, rng = codec(ranks), random.Random(6)
    words = ["the ", "ing", " ", "\n", "'s", "12", "ß", "!!", "\t", "🙂", " word", "x" * 30]
    text = lambda n: "".join(rng.choice(words) for _ in range(n))
    for _ in range(25):
        own = text(rng.choice([0, 1, 40, 400]))
        counts = t.CountTree.build(own, tree, run_chars=16)
        for _ in range(12):
            own, _ = counts.edit(own, rng.randrange(len(own) + 2), rng.choice([0, 1, 5, 90]), text(rng.randrange(4)), tree)
            assert (counts.chars[1], counts.tokens[1]) == (len(own), len(tree.encoding.encode_ordinary(own)))


def test_a_table_of_edits(spark, ranks):
    long = "some words of a long text " * 2000
    rows = [(1, long, [(100, 4, "new")]), (2, None, [(0, 0, "now a text")]), (3, "", None), (4, "gone", [(0, 99, None)]), (5, "as it is", [])]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, edits {t.EDIT_TYPE}").selectExpr("*", "1 AS n_tokens", "'x' AS encoded_chars")
    counted = t.count_tokens(docs, ranks)
    got = {r.doc_id: r for r in t.recount_tokens(counted, ranks).collect()}
    count = lambda x: len(codec(ranks).encoding.encode_ordinary(x))
    assert {r.doc_id: r.n_tokens for r in counted.collect()} == {i: count(x or "") for i, x, _ in rows}
    assert {i: r.text for i, r in got.items()} == {1: long[:100] + "new" + long[104:], 2: "now a text", 3: "", 4: "", 5: "as it is"}
    assert all(r.n_tokens == count(r.text) for r in got.values())
    assert got[1].encoded_chars < 3 * t.RUN_CHARS and got[5].encoded_chars == 0
