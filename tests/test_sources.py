"""File sources: lexicon order across splits and positional CSV with quoted fields."""

import os

import pytest
from pyspark.sql import functions as F

from tally.plans.lexicon import lexicon_entries
from tally.sources.csv import scan_csv_columns, scan_lexicon
from tally.sources.text import scan_corpus, scan_numbered_lines, scan_text_lines


def test_last_listing_wins_across_splits(spark, workdir):
    path = os.path.join(workdir, "lexicon.tsv")
    rows = [f"w{i}\t{i}\t{i % 9}.5" for i in range(20000)]
    rows += [f"w{i}\t0\t1.25" for i in range(0, 20000, 997)]  # later duplicates with another score
    rows.append("w5\t0\tn/a")
    with open(path, "w") as handle:
        handle.write("word\trank\tscore\n" + "\n".join(rows) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        raw = scan_lexicon(spark, path)
        assert raw.rdd.getNumPartitions() > 4
        got = {r.word: r.score for r in lexicon_entries(raw).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got["word"] is None and got["w5"] is None
    assert all(got[f"w{i}"] == 1.25 for i in range(0, 20000, 997) if i != 5)
    assert got["w1"] == 1.5 and got["w19999"] == float(f"{19999 % 9}.5")


def test_positional_csv_with_quoted_fields(spark, workdir):
    path = os.path.join(workdir, "lines.csv")
    with open(path, "w") as handle:
        handle.write('a,b,c\nx,"say ""hi"", ok",3\ny,"two\nlines",4\nb,,5\n')
    plain = scan_csv_columns(spark, path, [0, 2], ["k", "v"], header_value="a", width=3)
    assert ("x", "3") not in [tuple(r) for r in plain.collect()]
    fixed = scan_csv_columns(spark, path, [0, 1, 2], ["k", "t", "v"], header_value="a", escape='"', multiLine="true")
    assert sorted(tuple(r) for r in fixed.collect()) == [("b", None, "5"), ("x", 'say "hi", ok', "3"), ("y", "two\nlines", "4")]

def test_tokens_end_at_the_very_end(spark):
    # Made-up tokens and numbers followed by characters that count as line ends in patterns.
    from tally.functions.numbers import parse_reading
    from tally.functions.text import word_tokens

    rows = [(f"sun{c}", f"5{c}", f"nan{c}") for c in "\x85  "]
    df = spark.createDataFrame(rows, "line string, value string, nan string")
    got = df.select(word_tokens(F.col("line")), parse_reading(F.col("value")), parse_reading(F.col("nan"))).collect()
    assert [tuple(r) for r in got] == [([""], None, None)] * 3


def test_scans_keep_top_level_files_beside_partition_like_folders(spark, workdir):
    os.makedirs(os.path.join(workdir, "year=2019"))
    for name in ("top.csv", "_a=b", ".hidden", "year=2019/nested.csv"):
        with open(os.path.join(workdir, name), "w") as handle:
            handle.write(f"{name}\n\nlast\n")
    assert sorted(r.line for r in scan_text_lines(spark, workdir).collect()) == ["", "last", "top.csv"]
    assert {r.file for r in scan_corpus(spark, workdir).collect()} == {"top.csv"}
    with open(os.path.join(workdir, "more.csv._COPYING_"), "w") as handle:
        handle.write("x\n")
    with pytest.raises(ValueError, match="copied"):
        scan_corpus(spark, workdir)


def test_line_numbers_across_splits(spark, workdir):
    for name, n in (("a", 5000), ("b c", 3)):
        with open(os.path.join(workdir, name), "w") as handle:
            handle.writelines(f"{i}\n" if i % 7 else "\n" for i in range(1, n + 1))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        rows = scan_numbered_lines(spark, workdir).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(rows) == 5003 and all(r.line == (str(r.line_no) if r.line_no % 7 else "") for r in rows)
    assert sorted(r.line_no for r in rows if r.file_name == "b c") == [1, 2, 3]
