import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tally.llm import quality_rules

NAMES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_brute_force(spark):
    rng = random.Random(8)
    texts = ["", None, " ", "a", "a b", "a a a", "a a a a", "x y z x y z", "\n\n", "a\na\n a\na", "é ü # $", "\x0b\x0c a\r\nb"]
    texts += ["".join(rng.choice(["a", "b", "c "]) + rng.choice([" ", "\n", "|", "  "]) for _ in range(rng.randrange(200))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    got = {r.doc_id: tuple(r[n] for n in NAMES) for r in quality_rules.text_counts(docs).collect()}
    assert got == {i: counts(t) for i, t in enumerate(texts)}


def test_different_windows_of_a_very_long_text_are_told_apart(spark):
    text = "array_join(transform(sequence(1, 4200000), i -> lower(hex(i))), ' ') || ' 1 2 3'"
    (row,) = quality_rules.text_counts(spark.range(1).selectExpr("id AS doc_id", f"{text} AS text")).select("n_words", "n_repeat_words").collect()
    assert tuple(row) == (4200003, 6)


def made_up_documents(rng):
    """Plain prose of two sources, one of them far larger, with a few texts full of symbols or capitals."""
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9)))
    rows = []
    for i in range(700):
        words = [word() for _ in range(rng.randrange(60, 200))]
        odd = i % 50 == 7
        if odd:
            words = [w.upper() + "!" for w in words] if i % 100 == 7 else [w + "##" for w in words]
        rows.append((i, " ".join(words), "en", "large" if i % 6 else ("small" if i % 12 else None), odd))
    return rows


def test_texts_of_rare_languages_are_judged(spark):
    rows = made_up_documents(random.Random(10))
    for n_rare in (20, 150):  # too few for an estimate of their own, alone and together
        rare = [(i, text, f"rare{i % 5}", source, odd) for i, text, _, source, odd in rows[:n_rare]]
        docs = spark.createDataFrame(rare + rows[n_rare:], "doc_id long, text string, lang string, source string, odd boolean").repartition(4)
        assert {r.doc_id: r.kept for r in quality_rules.apply_rules(docs).collect()} == {r[0]: not r[4] for r in rows}


def test_outliers_are_rejected_and_prose_is_kept(spark):
    rows = made_up_documents(random.Random(9))
    rows += [(1000, "too short", "en", "large", True), (1001, None, None, None, True), (1002, "same words here " * 40, "en", "large", True), (1003, rows[0][1] + " end", "xx", "rare", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, distance boolean").repartition(4)
    judged = quality_rules.apply_rules(docs)
    assert {r.doc_id: r.kept for r in judged.collect()} == {r[0]: not r[4] for r in rows}
    assert "Python" not in judged._jdf.queryExecution().toString()
    assert quality_rules.apply_rules(docs.limit(0)).count() == 0
    assert judged.filter("base_failed").agg(F.count("*")).first()[0] == 3
