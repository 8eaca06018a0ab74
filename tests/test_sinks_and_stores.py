"""Written outputs: word index files, JSON lines, range files, idempotent stores and whole jobs."""

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from tally.config import scratch_path
from tally.jobs import readings, words
from tally.operators import store
from tally.sinks.text import write_range_files, write_sorted_single_file


def part_files(path):
    return sorted(f for f in os.listdir(path) if f.startswith("part-"))


def read_parts(path):
    lines = []
    for name in part_files(path):
        with open(os.path.join(path, name), encoding="utf-8") as handle:
            lines.append(handle.read().splitlines())
    return lines


def test_single_sorted_file_replaces_earlier_output(spark, workdir):
    out = os.path.join(workdir, "index")
    first = spark.createDataFrame([("zz", "zz\t <a, 1>")], "word string, line string")
    write_sorted_single_file(first, out, "word")
    rows = [(w, f"{w}\t <f, 1>") for w in ["b", "a", "é", "Z", "ab", "c"]]
    df = spark.createDataFrame(rows, "word string, line string").repartition(3)
    write_sorted_single_file(df, out, "word")
    (lines,) = read_parts(out)
    assert [line.split("\t")[0] for line in lines] == ["Z", "a", "ab", "b", "c", "é"]


def test_range_files_concatenate_in_order(spark, workdir):
    out = os.path.join(workdir, "ranges")
    rows = [(f"w{i:04d}", f"w{i:04d}\t <f, {i}>") for i in range(500)]
    df = spark.createDataFrame(rows, "word string, line string").repartition(5)
    write_range_files(df, out, "word", 4)
    parts = read_parts(out)
    assert len(parts) == 4
    flat = [line for part in parts for line in part]
    assert flat == sorted(flat) and len(flat) == 500


def test_word_index_lines_format(spark, tables_small):
    lines = [r.line for r in words.word_index_lines(spark, tables_small).collect()]
    top = {r.word: (r.file, r.n) for r in words.top_file_per_word(spark, tables_small).collect()}
    assert len(lines) == len(top)
    for line in lines[:200]:
        word, rest = line.split("\t")
        file, n = rest[2:-1].rsplit(", ", 1)
        assert rest.startswith(" <") and top[word] == (file, int(n))


def test_range_file_parts(spark, tables_small, workdir):
    got = words.word_index_range_files(spark, tables_small, os.path.join(workdir, "idx"), num_files=3)
    by_part = {}
    for r in got.collect():
        by_part.setdefault(r.part, []).append(r.line.split("\t")[0])
    assert sorted(by_part) == [0, 1, 2]
    assert max(by_part[0]) < min(by_part[1]) and max(by_part[1]) < min(by_part[2])


def test_json_lines_parse_back(spark, tables_small):
    stats = {r.month: r for r in readings.monthly_battery_stats(spark, tables_small).collect()}
    for row in readings.monthly_battery_json_lines(spark, tables_small).collect():
        key, record = row.line.split("\t")
        values = json.loads(record)
        assert json.loads(key) == row.month and list(values) == ["max", "avg", "min"]
        want = stats[row.month]
        for name in ("max", "avg", "min"):
            a, b = values[name], want[name]
            assert (a is None and b is None) or (math.isnan(a) and math.isnan(b)) or math.isclose(a, b)


def test_store_skips_a_batch_applied_twice(spark, workdir):
    path = os.path.join(workdir, "store")
    rows = lambda values: spark.createDataFrame(values, "k string, v long")

    def add(batch):
        def build(current):
            merged = batch if current is None else current["t"].unionByName(batch).groupBy("k").agg(F.sum("v").alias("v"))
            return {"t": merged}
        return build

    assert store.apply_batch(spark, path, "b0", add(rows([("a", 1)])), ("t",)) == 0
    assert store.apply_batch(spark, path, "b1", add(rows([("a", 2), ("b", 5)])), ("t",)) == 1
    assert store.apply_batch(spark, path, "b1", add(rows([("a", 2), ("b", 5)])), ("t",)) == 1
    got = {r.k: r.v for r in store.read_dataset(spark, path, "t").collect()}
    assert got == {"a": 3, "b": 5}


def test_monthly_upsert_equals_full_recompute(spark, tables_small, workdir):
    path = os.path.join(workdir, "monthly")
    lines = spark.read.parquet(os.path.join(tables_small, "sensor_lines.parquet"))
    early = F.col("received_at") < F.lit("2017-06-01").cast("timestamp")
    readings.upsert_monthly_summary(spark, path, lines.filter(early), "early")
    readings.upsert_monthly_summary(spark, path, lines.filter(~early), "late")
    readings.upsert_monthly_summary(spark, path, lines.filter(~early), "late")
    got = {r.month: (r.max, r.avg, r.min) for r in readings.read_monthly_summary(spark, path).collect()}
    want = {r.month: (r.max, r.avg, r.min) for r in readings.monthly_battery_stats(spark, tables_small).collect()}
    assert set(got) == set(want)
    for month, values in want.items():
        for a, b in zip(got[month], values):
            assert (a is None and b is None) or (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-12)


def test_whole_monthly_job_from_text_files(spark, workdir):
    logs = os.path.join(workdir, "logs")
    os.makedirs(logs)
    with open(os.path.join(logs, "device_1.csv"), "w") as handle:
        handle.write("date,a,b,c,d,e,f,g,battery\n2018-01-01 00:00,,,,,,,,3.0\n2018-01-02 00:00,,,,,,,,5.0\n#x\n\n2018-01-03,1\n")
    out = os.path.join(workdir, "out")
    readings.run_monthly_battery_job(spark, logs, out)
    (lines,) = read_parts(os.path.join(out, "stats")) or [[]]
    assert lines == ['"01/2018"\t{"max": 5.0, "avg": 4.0, "min": 3.0}']
    rejects = spark.read.parquet(os.path.join(out, "rejects")).collect()
    assert [(r.file_name, r.line_no, r.line, r.reason) for r in rejects] == [("device_1.csv", 6, "2018-01-03,1", "short_row")]
    readings.run_monthly_battery_job(spark, logs, out, header_rule="letter")
    rejects = spark.read.parquet(os.path.join(out, "rejects")).collect()
    assert sorted((r.line_no, r.line) for r in rejects) == [(4, "#x"), (6, "2018-01-03,1")]


def test_whole_word_job_from_folder(spark, workdir):
    corpus = os.path.join(workdir, "corpus")
    os.makedirs(os.path.join(corpus, "year=2019"))
    for name, text in {"a": "The moon, the MOON!\n", "b": "moon the the\n", "year=2019/c": "moon moon moon\n"}.items():
        with open(os.path.join(corpus, name), "w") as handle:
            handle.write(text)
    out = os.path.join(workdir, "index")
    words.run_word_index_job(spark, corpus, out)
    words.run_word_index_job(spark, corpus, out)
    (lines,) = read_parts(out)
    assert lines == ["moon\t <a, 2>", "the\t <a, 2>"]


def test_whole_episode_job_from_csv_exports(spark, workdir):
    # Tiny made-up exports in the positional layouts the job reads.
    files = {
        "episodes.csv": "id,,,,,,,,,imdb_rating\n1,,,,,,,,,8.0\n2,,,,,,,,,7.0\n3,,,,,,,,,6.0\n4,,,,,,,,,5.0\n",
        "characters.csv": "id,,,gender\n10,,,m\n11,,,f\n12,,,\n13,,,m\n",
        "lines.csv": (
            "id,episode_id,,,,,character_id,location_id,,,,text,word_count\n"
            "1,1,,,,,10,100,,,,love love sad,3\n2,1,,,,,10,100,,,,Love home!,2\n3,1,,,,,11,101,,,,home,1\n"
            "4,1,,,,,12,102,,,,,\n5,2,,,,,10,100,,,,sad day,2\n6,2,,,,,13,,,,,home,oops\n"
            "7,3,,,,,11,,,,,,\n8,3,,,,,99,,,,,,\n9,9,,,,,10,100,,,,love,1\n"
        ),
        "lexicon.tsv": "word\trank\tscore\nlove\t1\t8.5\nsad\t2\t9.0\nhome\t3\t7.0\nsad\t4\t2.25\n",
    }
    for name, text in files.items():
        with open(os.path.join(workdir, name), "w") as handle:
            handle.write(text)
    from tally.jobs.episodes import run_rating_correlations_job

    out = os.path.join(workdir, "out")
    p = lambda name: os.path.join(workdir, name)
    result = run_rating_correlations_job(
        spark, p("episodes.csv"), p("lines.csv"), p("characters.csv"), p("lexicon.tsv"), out, input_format="csv"
    )
    got = {r.feature: (r.pearson_r, r.n) for r in result.collect()}
    assert got["Happiness"][1] == 3 and abs(got["Happiness"][0] - 0.985782) < 1e-6
    assert got["count"] == (None, 1)
    happiness = {r.episode_id: r.Happiness for r in spark.read.parquet(os.path.join(out, "episode_happiness")).collect()}
    assert happiness == {"1": 26.25, "2": 9.25, "3": 0.0}


def test_incremental_word_index_equals_full_index(spark, workdir):
    store_path = os.path.join(workdir, "words")
    files = {
        "a": ["moon moon sun", "star"],
        "b": ["moon", "sun sun"],
        "c": ["moon moon moon", "star star"],
        "d": ["sun sun sun sun", "moon"],
    }
    rows = lambda names: spark.createDataFrame(
        [(f, line) for f in names for line in files[f]], "file string, line string"
    )
    words.update_word_index(spark, store_path, rows(["a", "b"]), "first")
    assert {r.word: (r.file, r.n) for r in words.read_word_index(spark, store_path).collect()} == {
        "moon": ("a", 2), "sun": ("b", 2), "star": ("a", 1)}
    words.update_word_index(spark, store_path, rows(["c"]), "second")
    words.update_word_index(spark, store_path, rows(["c"]), "second")
    words.update_word_index(spark, store_path, rows(["d"]), "third")
    expected = {"moon": ("c", 3), "sun": ("d", 4), "star": ("c", 2)}
    assert {r.word: (r.file, r.n) for r in words.read_word_index(spark, store_path).collect()} == expected
    counts = {(r.word, r.file): r.n for r in words.read_word_counts(spark, store_path).collect()}
    assert counts[("moon", "a")] == 2 and counts[("moon", "d")] == 1 and sum(counts.values()) == 17
    version = words.compact_word_index(spark, store_path)
    assert store.base_version(spark, store_path, version) == version
    assert {r.word: (r.file, r.n) for r in words.read_word_index(spark, store_path).collect()} == expected
    words.update_word_index(spark, store_path, rows(["a"]), "a-again")
    assert {r.word: r.n for r in words.read_word_index(spark, store_path).collect()}["moon"] == 4


def test_command_line_word_index(spark, workdir):
    from tally.__main__ import main

    corpus = os.path.join(workdir, "corpus")
    os.makedirs(corpus)
    for name, text in {"a": "Sun sun moon\n", "b": "moon moon\n"}.items():
        with open(os.path.join(corpus, name), "w") as handle:
            handle.write(text)
    out = os.path.join(workdir, "index")
    main(["word-index", corpus, out])
    (lines,) = read_parts(out)
    assert lines == ["moon\t <b, 2>", "sun\t <a, 2>"]


def test_a_damaged_commit_table_is_an_error(spark, workdir):
    folder = os.path.join(workdir, "store", "commits")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.parquet"), "w") as handle:
        handle.write("not a table")
    with pytest.raises(Exception):
        store.current_version(spark, os.path.join(workdir, "store"))
    assert store.current_version(spark, os.path.join(workdir, "nothing")) is None


def test_scratch_space_needs_a_shared_folder():
    class Session:  # stands for a session without any checkpoint folder
        conf = {}
        sparkContext = type("Context", (), {"getCheckpointDir": lambda self: None})()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(Session(), "x")


def test_a_small_batch_reads_only_its_buckets(spark, workdir):
    rows = store.with_bucket(spark.range(2000).select(F.col("id").cast("string").alias("word")), "word")
    path = os.path.join(workdir, "buckets")
    store.write_partitions(rows.withColumn("version", F.lit(0)), path, "version")
    kept = store.of_buckets(spark.read.parquet(path), rows.filter("word = '7'"))
    scan = kept._jdf.queryExecution().sparkPlan().toString()
    assert "bucket" in scan.split("PartitionFilters: [")[1].split("]")[0]
    assert kept.filter("word = '7'").count() == 1
