import random

from tally.llm import language

# Made-up languages, each with its own syllables.
SYLLABLES = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "er"], "cc": ["é", "eau", "oi"]}


def rows(n, seed):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        name = rng.choice(sorted(SYLLABLES))
        words = ["".join(rng.choice(SYLLABLES[name]) for _ in range(rng.randrange(1, 4))) for _ in range(rng.randrange(3, 30))]
        text = " ".join(words)
        out.append((i, text.upper() if rng.random() < 0.2 else text, name, "x"))
    return out


def test_learns_languages(spark):
    columns = "doc_id long, text string, lang string, score string"
    train = spark.createDataFrame(rows(300, 1) + [(900, "ka ka", None, "x"), (901, None, "aa", "x")], columns).repartition(3)
    model = language.fit(train)
    assert model[0] == ["aa", "bb", "cc"]
    test = rows(200, 2)
    found = {r.doc_id: r for r in language.predict(spark.createDataFrame(test, columns), model).collect()}
    assert sum(found[i].lang_pred == name for i, _, name, _ in test) >= 198 and all(0 <= r.score <= 1 for r in found.values())


def test_odd_texts_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "123 !?"), (4, "漢字"), (5, "schung " * 100000)], "doc_id long, text string")
    model = language.fit(spark.createDataFrame([("ka to", "aa"), ("schung er", "bb")], "text string, lang string"))
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.predict(docs, model).collect()}
    assert found[1] == found[2] == found[3] == ("und", 0.0) and found[4][0] in ("aa", "bb") and found[5] == ("bb", 1.0)
    assert language.predict(docs.limit(0), model).count() == 0
    nothing = language.fit(docs.limit(0).selectExpr("text", "text AS lang"))
    assert {r.lang_pred for r in language.predict(docs, nothing).collect()} == {"und"}
