import random

from pyspark.sql import functions as F

import corpus_pipeline
from tally.llm.byte_pairs import codec, read_ranks


def test_every_step_takes_effect(spark, workdir):
    """Made-up documents: good prose, shouting, near copies, a repeated line and a benchmark item."""
    rng = random.Random(21)
    word = lambda: "".join(rng.choice("abcdefghilmnorst") for _ in range(rng.randrange(3, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    item, boilerplate = text(30), "this line stands at the end of many of the documents"
    docs = [(i, text(120)) for i in range(200)]
    shouting = {i for i in range(0, 200, 5)}
    docs = [(i, " ".join(w.upper() + "!!" for w in t.split()) if i in shouting else t) for i, t in docs]
    docs += [(300, docs[1][1] + " and more"), (301, docs[2][1]), (302, f"{text(60)} {item} {text(40)}"), (303, text(80) + "\n" + boilerplate), (304, text(80) + "\n" + boilerplate), (305, None)]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in docs], columns).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(i, int(i not in shouting)) for i in range(200)], "doc_id long, quality int").write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")

    got = {r.doc_id: r for r in corpus_pipeline.run(spark, workdir).collect()}
    assert set(range(200)) - shouting <= got.keys() and not shouting & got.keys()
    assert not {300, 301, 302} & got.keys() and {303, 304} <= got.keys()
    assert got[303].n_tokens == len(codec(read_ranks()).encode(docs[-3][1])) and got[304].n_tokens == len(codec(read_ranks()).encode(docs[-2][1].split("\n")[0]))


def test_steps_keep_the_columns_of_documents(spark, workdir):
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(1, "a few plain words", "en", None, None), (None, None, None, None, None)], columns)
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, workdir)
        assert kept.columns == docs.columns and kept.filter(F.col("doc_id") == 1).count() == 1
        assert stage(spark, docs.limit(0), workdir).count() == 0
