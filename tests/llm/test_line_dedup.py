import random

import pytest
from pyspark.sql import functions as F

from tally.llm import line_dedup


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def near_copy(a, b, edits):
    if abs(len(a) - len(b)) <= edits and distance(a, b) <= edits:
        return True
    a, b = a.split(), b.split()
    few = min(len(a), len(b))
    allowed = sum(few >= 8 * 4**i for i in range(9))
    return allowed > 0 and abs(len(a) - len(b)) <= allowed and distance(a, b) <= allowed


def brute_force(texts, least, edits):
    first = {}
    for key, text in sorted(texts.items()):
        for at, line in enumerate((text or "").split("\n")):
            if line.strip():
                first.setdefault(line, (key, at))
    long = [line for line in first if len(line) >= least]
    near = {a for a in long for b in long if first[b] < first[a] and near_copy(a, b, edits)}
    keep = lambda key, at, line: not line.strip() or (line not in near and first[line] == (key, at))
    return {k: None if t is None else "\n".join(x for at, x in enumerate(t.split("\n")) if keep(k, at, x)) for k, t in texts.items()}


@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_equals_brute_force(spark, edits):
    rng = random.Random(edits)
    pool = ["".join(rng.choice("abét ") for _ in range(rng.randrange(8, 30))) for _ in range(40)]

    def line():
        text = list(rng.choice(pool))
        for _ in range(rng.choice([0, 0, 1, 2, 3])):
            at = rng.randrange(len(text))
            text[at : at + 1] = rng.choice(["", "z", text[at] + "y"])
        return "".join(text)

    texts = {i: "\n".join(line() for _ in range(rng.randrange(1, 9))) for i in range(60)} | {90: None, 91: "", 92: "\n\n", 93: "short\nshort"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(None, pool[0], "x")], "doc_id long, text string, n_lines string").repartition(4)
    got = line_dedup.drop_repeated_lines(docs, min_chars=8, edits=edits)
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    found = {r.doc_id: r for r in got.collect()}
    assert found.pop(None).text == pool[0]
    assert {i: r.text for i, r in found.items()} == brute_force(texts, 8, edits)
    lost = lambda i: (texts[i] or "").count("\n") - (found[i].text or "").count("\n")
    assert all(r.n_dropped in (lost(i), lost(i) + 1) for i, r in found.items())


def test_lines_with_few_words_changed_equal_brute_force(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(1, 12)))
    pool = [[word() for _ in range(n)] for n in [6, 7, 8, 9, 10, 20, 31, 32, 33, 34, 60, 127, 128, 130, 140]]

    def line():
        words = list(rng.choice(pool))
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(words))
            words[at : at + 1] = rng.choice([[], [word()], [word()], [words[at], word()]])
        return " ".join(words)

    texts = {i: "\n".join(line() for _ in range(2)) for i in range(40)}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(4)
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()} == brute_force(texts, 30, 1)


def test_short_lines_go_if_repeated_exactly(spark):
    docs = spark.createDataFrame([(1, "All rights reserved.\n\nfirst"), (2, "second\n\nAll rights reserved."), (3, "All rights reserved!")], "doc_id long, text string")
    kept = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert kept == {1: "All rights reserved.\n\nfirst", 2: "second\n", 3: "All rights reserved!"}


def test_empty_table(spark):
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_plan_has_no_python(spark):
    docs = spark.range(5).select(F.col("id").alias("doc_id"), F.lit("a line that is long enough to be counted").alias("text"))
    assert "Python" not in line_dedup.drop_repeated_lines(docs)._jdf.queryExecution().toString()


def test_keys_written_out_equal_those_of_the_loop(spark):
    counts = [34, 127, 128, 129, 130, 300, 511]
    lines = spark.createDataFrame([(n, [f"w{i}" for i in range(n)]) for n in counts], "n int, words array<string>")
    rows = lines.select("n", line_dedup.some_word_keys(F.col("words"), F.col("n")).alias("some"), line_dedup.many_word_keys(F.col("words")).alias("many")).collect()
    for row in rows:
        assert set(row.some.segments) == set(row.many.segments)
        assert set(row.some.probes) == set(row.many.probes) - set(row.many.segments)
    assert len(rows) == len(counts)


@pytest.mark.parametrize("count, allowed", [(31, 1), (32, 2), (127, 2), (128, 3), (511, 3), (512, 4)])
def test_near_copies_where_one_more_word_may_differ(spark, count, allowed):
    words = [f"w{i}" for i in range(count)]
    changed = lambda places, new: " ".join(new if i in places else word for i, word in enumerate(words))
    spread = [i * (count - 1) // allowed for i in range(allowed + 1)]
    texts = [" ".join(words), changed(spread[:-1], "other"), " ".join(["more"] * allowed + words), changed(spread, "another")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    dropped = {row.doc_id: row.n_dropped for row in line_dedup.drop_repeated_lines(docs).collect()}
    assert dropped == {0: 0, 1: 1, 2: 1, 3: 0}
