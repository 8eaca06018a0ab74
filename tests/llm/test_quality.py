import random

import numpy as np
import pytest

from tally.llm import quality
from tally.llm.texts import slices, windows, word_bounds, word_hashes


def made_up_texts(n, seed):
    """Prose labelled 1, and shouting, symbols and repetition labelled 0."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9)))
    rows = []
    for i in range(n):
        words = [word() for _ in range(rng.randrange(20, 120))]
        label = int(rng.random() < 0.8)
        if not label:
            words = rng.choice([[w.upper() + "!!" for w in words], [w + "###" for w in words], words[:2] * 40])
        rows.append((i, " ".join(words), label, 1.5))
    return rows


def test_held_out_accuracy_and_odd_texts(spark):
    columns = "doc_id long, text string, quality int, score double"
    train, test = (spark.createDataFrame(made_up_texts(n, seed), columns).repartition(3) for n, seed in ((600, 1), (300, 2)))
    model = quality.fit(quality.text_statistics(train.union(spark.createDataFrame([(-1, "no label", None, 0.0)], columns))))
    scored = quality.score(quality.text_statistics(test), model)
    rows = scored.collect()
    assert scored.columns == ["doc_id", "text", "quality", "score"] and len(rows) == 300
    assert np.mean([(r.score >= 0.5) == bool(r.quality) for r in rows]) > 0.97
    assert {r.doc_id for r in quality.keep_good(test, model, 0.5).collect()} == {r.doc_id for r in rows if r.score >= 0.5}
    odd = spark.createDataFrame([(1, None, 1, 0.0), (2, "", 1, 0.0), (3, "\n \n", 1, 0.0), (4, "word " * 300000, 1, 0.0)], columns)
    assert all(0 <= r.score <= 1 for r in quality.score(quality.text_statistics(odd), model).collect())
    assert quality.score(quality.text_statistics(odd.limit(0)), quality.fit(quality.text_statistics(odd.limit(0)))).count() == 0


def test_isotonic_levels():
    places, levels = quality.isotonic([(0, 0.2, 1), (1, 0.6, 1), (2, 0.2, 3), (3, 0.9, 1), (4, 0.9, 2)])
    assert places.tolist() == [0, 1, 2, 3, 4] and levels == pytest.approx([0.2, 0.3, 0.3, 0.9, 0.9])


def test_word_hashes_do_not_depend_on_place_or_case():
    import pyarrow as pa

    texts = ["one two ONE", "", None, "é two\none", "x" * 600000 + " one", "two one"]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    words = []
    for _, data, bounds in slices(batch, "text", 20):
        starts, ends, edges = word_bounds(data, bounds)
        hashes = word_hashes(data, starts, ends)
        words += [hashes[a:b].tolist() for a, b in zip(edges, edges[1:])]
        assert len(windows(hashes, edges, 2)[0]) == sum(max(n - 1, min(n, 1)) for n in np.diff(edges))
    one, two = words[0][:2]
    assert words[0][2] == one and words[1] == words[2] == [] and words[3][1:] == [two, one] and words[4][1] == one and words[5] == [two, one]
    a, b = (windows(np.array(x, np.uint64), np.array([0, 2]), 2)[0] for x in ([one, two], [two, one]))
    assert a != b
