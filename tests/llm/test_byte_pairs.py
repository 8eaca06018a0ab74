import random

import numpy as np
import pytest

from tally.llm.byte_pairs import RANKS_FILE, TreeCodec, codec, decode_texts, encode_texts, read_ranks

# Texts made up to put seams into words, runs of spaces, digits, emoji and text without any space.
ODD = [
    "", " ", "a", "it's  they're\n\n\n we'll", "x" * 500, " " * 300 + "end", "\n \t" * 100, "1234567" * 40, "é漢字🙂" * 50,
    "<|endoftext|> plain", "a\u00a0b\u2003c\x1c d\x85 e" * 20, "'s 't" * 60,
]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


@pytest.mark.parametrize("leaf", [2, 7, 64])
def test_tree_equals_one_pass(ranks, leaf):
    whole = codec(ranks)
    tree = TreeCodec({token: rank for rank, token in whole.token_bytes.items()}, leaf_chars=leaf)
    rng = random.Random(leaf)
    mixed = ["".join(rng.choice(["the ", "ing", " ", "\n", "'s", "12", "ß", "!!", "\t", "🙂", "\u2003"]) for _ in range(200)) for _ in range(40)]
    for text in ODD + mixed:
        tokens = tree.encode(text)
        assert tokens == whole.encoding.encode_ordinary(text)
        assert tree.decode(tokens) == text.encode()


def test_round_trip_of_a_table(spark, ranks):
    rows = [(i, x, "extra") for i, x in enumerate([*ODD, None, "same", "same"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = decode_texts(encode_texts(docs, ranks), ranks).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in got} == {i: x or "" for i, x, _ in rows}
    assert all(r.n_tokens == len(np.frombuffer(r.ids, "<u4")) for r in got)
    assert encode_texts(docs.limit(0), ranks).count() == 0
    assert RANKS_FILE.endswith("tiktoken")
