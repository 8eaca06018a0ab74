"""Small hand-built inputs with hand-worked results, one case per tricky rule."""

import math
import os

import pytest

from tally.plans import episodes as ep
from tally.plans import lexicon as lex
from tally.plans import readings as rd
from tally.plans import words as wd
from tally.sources.text import scan_corpus, scan_text_lines


def sensor(spark, lines, file_name="device_a.csv"):
    rows = [(file_name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def monthly(spark, lines):
    data = rd.parse_readings(rd.digit_lines(sensor(spark, lines)))
    return {r.month: (r.max, r.avg, r.min) for r in rd.monthly_stats(data).collect()}


def test_monthly_stats_basic(spark):
    lines = [
        "date,,,,,,,,battery",
        "2018-01-01 00:00,,,,,,,,3.0",
        "2018-01-15 12:00,,,,,,,,4.0",
        "2018-01-31 23:59,,,,,,,,3.5",
        "2018-02-01 00:00,,,,,,,,-1.5",
        "2019-01-02 08:00,,,,,,,,5.0",
        "2019-01-03 08:00,,,,,,,,4.0",
    ]
    assert monthly(spark, lines) == {
        "01/2018": (4.0, 3.5, 3.0),
        "02/2018": (-1.5, -1.5, -1.5),
        "01/2019": (5.0, 4.5, 4.0),
    }


def test_header_rules(spark):
    df = sensor(spark, ["", "#note", "date,x", "Date,x", "1,x", " 2,x"])
    assert sorted(r.line for r in rd.digit_lines(df).collect()) == ["1,x"]
    assert sorted(r.line for r in rd.non_header_lines(df).collect()) == [" 2,x", "#note", "1,x", "Date,x"]


def test_rejects_short_rows_and_bad_values(spark):
    df = sensor(spark, ["2018-01-01,a,b", "2018-01-02,,,,,,,,abc", "2018-01-03,,,,,,,,", "2018-01-04,,,,,,,, 7 "])
    rejects = {r.line_no: r.reason for r in rd.reading_rejects(df).collect()}
    assert rejects == {1: "short_row", 2: "bad_value", 3: "bad_value"}
    assert [r.value for r in rd.parse_readings(df).collect()] == [7.0]


def test_number_forms(spark):
    values = ["1", "-2.5", "+3.", ".5", "1e3", "2.5E-1", "nan", "NaN", "NA", "err", "1d", "0x10", "inf", "-nan"]
    lines = [f"2018-01-{i + 1:02d},,,,,,,,{v}" for i, v in enumerate(values)]
    got = {r.line_no: r.value for r in rd.parse_readings(rd.digit_lines(sensor(spark, lines))).collect()}
    expect = {1: 1.0, 2: -2.5, 3: 3.0, 4: 0.5, 5: 1000.0, 6: 0.25}
    assert {k: v for k, v in got.items() if not math.isnan(v)} == expect
    assert sorted(k for k, v in got.items() if math.isnan(v)) == [7, 8]
    assert len(got) == 8


def test_month_label_ignores_separator(spark):
    stats = monthly(spark, ["2018-01-05 10:00,,,,,,,,1.0", "2018/01/06 11:00,,,,,,,,3.0"])
    assert stats == {"01/2018": (3.0, 2.0, 1.0)}


def test_nan_reading(spark):
    stats = monthly(spark, ["2018-01-05,,,,,,,,1.0", "2018-01-06,,,,,,,,NaN"])
    mx, avg, mn = stats["01/2018"]
    assert (mx, mn) == (1.0, 1.0) and math.isnan(avg)
    only_nan = monthly(spark, ["2018-03-05,,,,,,,,NaN"])["03/2018"]
    assert only_nan[0] is None and only_nan[2] is None and math.isnan(only_nan[1])


def test_json_lines(spark):
    stats = spark.createDataFrame([("01/2018", 4.0, float("nan"), None)], "month string, max double, avg double, min double")
    (line,) = [r.line for r in rd.keyed_json_lines(stats).collect()]
    key, record = line.split("\t")
    assert key == '"01/2018"'
    assert record == '{"max": 4.0, "avg": NaN, "min": null}'


def corpus(spark, files):
    rows = [(name, line) for name, text in files.items() for line in text.split("\n")]
    return spark.createDataFrame(rows, "file string, line string")


def test_top_file_per_word(spark):
    lines = corpus(
        spark,
        {
            "a": "The moon, the MOON! ¡Orbit! don't x2 ---",
            "b": '(moon) orbit orbit "the" the\naño e-mail $rocket$',
        },
    )
    counts = wd.word_file_counts(wd.corpus_tokens(lines))
    top = {r.word: (r.file, r.n) for r in wd.top_file_per_word(counts).collect()}
    assert top == {"moon": ("a", 2), "orbit": ("b", 2), "rocket": ("b", 1), "the": ("a", 2)}


def test_tokenizer_keeps_vertical_tab_and_nbsp_inside_tokens(spark):
    lines = corpus(spark, {"a": "a\x0bb c\xa0d e\tf\x0cg"})
    words = sorted(r.word for r in wd.corpus_tokens(lines).collect())
    assert words == ["e", "f", "g"]


def test_top_level_files(spark):
    rows = [("corpus/a", 1, "x"), ("corpus/_m", 1, "y"), ("corpus/.d", 1, "z"), ("corpus/sub/b", 1, "w"), ("other/c", 1, "v")]
    df = spark.createDataFrame(rows, "path string, line_no bigint, line string")
    assert [(r.file, r.line) for r in wd.top_level_files(df).collect()] == [("a", "x")]


def test_scan_corpus_folder(spark, workdir):
    root = os.path.join(workdir, "corpus")
    os.makedirs(os.path.join(root, "p=1"))
    os.makedirs(os.path.join(root, "archive"))
    files = {"b c": "one\n\ntwo\n", "x+y": "three\n", "año": "four\n", "_skip": "no\n", ".skip": "no\n",
             "p=1/z": "nested\n", "archive/w": "nested\n"}
    for name, text in files.items():
        with open(os.path.join(root, name), "w", encoding="utf-8") as handle:
            handle.write(text)
    got = sorted((r.file, r.line) for r in scan_corpus(spark, root).collect())
    assert got == [("año", "four"), ("b c", ""), ("b c", "one"), ("b c", "two"), ("x+y", "three")]
    lines = sorted(r.line for r in scan_text_lines(spark, os.path.join(root, "b c")).collect())
    assert lines == ["", "one", "two"]


@pytest.fixture()
def show(spark):
    episodes = spark.createDataFrame([(1, 8.0), (2, 7.0), (3, 6.0), (4, 5.0)], "episode_id bigint, imdb_rating double")
    characters = spark.createDataFrame([(10, "m"), (11, "f"), (12, None), (13, "m")], "character_id bigint, gender string")
    lines = spark.createDataFrame(
        [
            (1, 1, 10, 100, "love love sad", "3"),
            (2, 1, 10, 100, "Love home!", "2"),
            (3, 1, 11, 101, "home", "1"),
            (4, 1, 12, 102, None, None),
            (5, 2, 10, 100, "sad day", "2"),
            (6, 2, 13, None, "home", "oops"),
            (7, 3, 11, None, None, None),
            (8, 3, 99, None, None, None),
            (9, 9, 10, 100, "love", "1"),
        ],
        "line_id bigint, episode_id bigint, character_id bigint, location_id bigint, text string, word_count string",
    )
    raw_lexicon = spark.createDataFrame(
        [("love", "8.5", 1), ("sad", "9.0", 2), ("home", "7.0", 3), ("sad", "2.25", 4)],
        "word string, happiness_average string, line_no bigint",
    )
    return episodes, lines, characters, lex.lexicon_entries(raw_lexicon)


def test_episode_features(show):
    episodes, lines, characters, lexicon = show
    loc = {r.episode_id: r.num_locations for r in ep.episode_locations(episodes, lines).collect()}
    assert loc == {1: 3, 2: 1}
    cast = {r.episode_id: (r["count"], r.male_characters, r.female_characters) for r in ep.episode_cast(episodes, lines, characters).collect()}
    assert cast == {1: (3, 1, 1)}
    dia = {r.episode_id: (r.Total_spoken_words, r.Total_lines) for r in ep.episode_dialogue(episodes, lines).collect()}
    assert dia == {1: (6.0, 4), 2: (2.0, 2), 3: (None, 2)}
    hap = {r.episode_id: r.Happiness for r in ep.episode_happiness(episodes, lines, lexicon).collect()}
    assert hap == {1: 26.25, 2: 9.25, 3: 0.0}


def test_rating_correlations(show):
    episodes, lines, characters, lexicon = show
    tables = ep.feature_tables(episodes, lines, characters, lexicon)
    got = {r.feature: (r.pearson_r, r.n) for r in ep.rating_correlations(tables).collect()}
    assert got["num_locations"] == (pytest.approx(1.0), 2)
    assert got["count"] == (None, 1) and got["female_characters"] == (None, 1) and got["male_characters"] == (None, 1)
    assert got["Total_spoken_words"] == (pytest.approx(1.0), 2)
    assert got["Total_lines"][0] == pytest.approx(0.866025, abs=1e-6) and got["Total_lines"][1] == 3
    assert got["Happiness"][0] == pytest.approx(0.985782, abs=1e-6) and got["Happiness"][1] == 3


def test_lexicon_last_listing_wins_even_when_null(spark):
    raw = spark.createDataFrame(
        [("word", "happiness_average", 1), ("clim", "5.0", 2), ("Clim", "4.0", 3), ("clim ", "3.0", 4),
         ("clim", "--", 5), ("ok", "2", 6), ("ok", "2.5", 7)],
        "word string, happiness_average string, line_no bigint",
    )
    got = {r.word: r.score for r in lex.lexicon_entries(raw).collect()}
    assert got == {"word": None, "clim": None, "Clim": 4.0, "clim ": 3.0, "ok": 2.5}
    dups = [tuple(r) for r in lex.lexicon_duplicate_words(raw).orderBy("word").collect()]
    assert dups == [("clim", 2, None, 2, 5), ("ok", 2, 2.5, 6, 7)]


def test_scorer_splits_on_all_unicode_whitespace(spark):
    lexicon = spark.createDataFrame([("love", 8.5), ("word", 1.0)], "word string, score double")
    texts = spark.createDataFrame(
        [(1, "word love"), (2, "love\x1clove　love"), (3, None), (4, ""), (5, "Love home! año")],
        "line_id bigint, text string",
    )
    got = {r.line_id: r.happiness for r in lex.text_scores(texts, ["line_id"], lexicon).collect()}
    assert got == {1: 9.5, 2: 25.5, 3: 0.0, 4: 0.0, 5: 0.0}


def test_string_keys_do_not_match_padded_ids(spark):
    episodes = spark.createDataFrame([("01", 8.0)], "episode_id string, imdb_rating double")
    lines = spark.createDataFrame(
        [(1, "1", 1, 1, "x", "1")],
        "line_id bigint, episode_id string, character_id bigint, location_id bigint, text string, word_count string",
    )
    assert ep.episode_dialogue(episodes, lines).count() == 0


def test_character_listed_twice_counts_twice(spark):
    episodes = spark.createDataFrame([(1, 8.0)], "episode_id bigint, imdb_rating double")
    characters = spark.createDataFrame([(10, "m"), (10, "m"), (11, "f"), (12, "F"), (13, "M ")], "character_id bigint, gender string")
    lines = spark.createDataFrame(
        [(i, 1, c, None, None, None) for i, c in enumerate([10, 10, 11, 12, 13])],
        "line_id bigint, episode_id bigint, character_id bigint, location_id bigint, text string, word_count string",
    )
    (row,) = ep.episode_cast(episodes, lines, characters).collect()
    assert (row["count"], row.male_characters, row.female_characters) == (5, 2, 1)


def test_strict_parsing_fails_on_a_bad_line(spark):
    df = sensor(spark, ["2018-01-01,,,,,,,,1.0", "2018-01-02,,,,,,,,err"])
    with pytest.raises(Exception, match="unparseable reading line"):
        rd.parse_readings(rd.digit_lines(df), strict=True).collect()
    good = sensor(spark, ["2018-01-01,,,,,,,,1.0", "2018-01-02,,,,,,,,NaN"])
    assert rd.parse_readings(good, strict=True).count() == 2


def test_small_relational_operators(spark):
    from tally.operators.relational import drop_header_rows, filter_category, pack_record, select_rename

    df = spark.createDataFrame([("id", "g"), ("1", "m"), (None, "f"), ("2", "M ")], "a string, b string")
    assert [r.a for r in drop_header_rows(df, "a", "id").collect()] == ["1", "2"]
    assert select_rename(df, {"b": "gender", "a": "key"}).columns == ["gender", "key"]
    assert [r.a for r in filter_category(df, "b", "m").collect()] == ["1"]
    (row,) = pack_record(df.filter("a = '1'"), "a", ["b"]).collect()
    assert row.record.b == "m"



def test_line_copies_score_once(spark):
    from tally.plans import characters as ch

    lexicon = spark.createDataFrame([("love", 8.5), ("sad", 2.0)], "word string, score double")
    lines = spark.createDataFrame(
        [(1, 1, 7, "love sad love"), (1, 1, 7, "love sad love"), (2, 1, 7, "nothing"), (3, None, 8, "sad"),
         (3, None, 8, "sad"), (4, 2, None, None)],
        "line_id bigint, episode_id bigint, character_id bigint, text string",
    )
    by_line = {r.line_id: (r.episode_id, r.happiness) for r in ch.line_happiness(lines, lexicon).collect()}
    assert by_line == {1: (1, 19.0), 2: (1, 0.0), 3: (None, 2.0), 4: (2, 0.0)}
    by_character = {r.character_id: r.Happiness for r in ch.happiness_per(lines, lexicon, "character_id").collect()}
    assert by_character == {7: 19.0, 8: 2.0}
