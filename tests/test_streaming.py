"""Streaming analyses over hand-built batches, stopped and restarted from their checkpoints."""

import datetime as dt
import math
import os


from tally.streaming import episodes as stream_episodes
from tally.streaming import readings as stream_readings
from tally.streaming import words as stream_words
from tally.streaming.episodes import LINE_SCHEMA


def land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_monthly_stream_counts_each_line_once_across_restarts(spark, workdir):
    landing, out, ckpt = (os.path.join(workdir, n) for n in ("landing", "out", "ckpt"))
    t0 = dt.datetime(2018, 3, 1, tzinfo=dt.timezone.utc)
    first = [
        ("d1", 1, "date,x", t0),
        ("d1", 2, "2018-01-05 10:00,,,,,,,,2.0", t0),
        ("d1", 3, "2018-02-05 10:00,,,,,,,,4.0", t0),
    ]
    late = [
        ("d1", 3, "2018-02-05 10:00,,,,,,,,4.0", t0),  # a copy delivered again in a later batch
        ("d2", 1, "2018-01-20 10:00,,,,,,,,6.0", t0 + dt.timedelta(days=1)),  # late: taken in January
        ("d2", 2, "2018-03-01 00:00,,,,,,,,NaN", t0 + dt.timedelta(days=1)),
    ]
    schema = stream_readings.SENSOR_SCHEMA
    land(spark, first, schema, landing)
    stream_readings.start_monthly_stats(spark, landing, out, ckpt).awaitTermination()
    land(spark, late, schema, landing)
    stream_readings.start_monthly_stats(spark, landing, out, ckpt).awaitTermination()
    got = {r.month: (r.max, r.avg, r.min) for r in stream_readings.read_monthly_stats(spark, out).collect()}
    assert got["01/2018"] == (6.0, 4.0, 2.0)
    assert got["02/2018"] == (4.0, 4.0, 4.0)
    mx, avg, mn = got["03/2018"]
    assert mx is None and mn is None and math.isnan(avg)


def test_word_stream_drops_a_leader_that_is_overtaken(spark, workdir):
    landing, out, ckpt = (os.path.join(workdir, n) for n in ("landing", "out", "ckpt"))
    schema = stream_words.CORPUS_SCHEMA
    land(spark, [("corpus/b", 1, "moon moon"), ("corpus/a", 1, "moon sun")], schema, landing)
    stream_words.start_word_index(spark, landing, out, ckpt).awaitTermination()
    first = {r.word: (r.file, r.n) for r in stream_words.read_top_file_per_word(spark, out).collect()}
    assert first == {"moon": ("b", 2), "sun": ("a", 1)}
    land(spark, [("corpus/a", 2, "Moon MOON!"), ("corpus/sub/c", 1, "moon moon moon moon")], schema, landing)
    stream_words.start_word_index(spark, landing, out, ckpt).awaitTermination()
    top = {r.word: (r.file, r.n) for r in stream_words.read_top_file_per_word(spark, out).collect()}
    assert top == {"moon": ("a", 3), "sun": ("a", 1)}
    counts = {(r.word, r.file): r.n for r in stream_words.read_word_file_counts(spark, out).collect()}
    assert counts == {("moon", "a"): 3, ("moon", "b"): 2, ("sun", "a"): 1}


def test_episode_streams_count_copies_once(spark, workdir):
    episodes = spark.createDataFrame([(1, 8.0), (2, None)], "episode_id bigint, imdb_rating double")
    lexicon = spark.createDataFrame([("love", 8.5), ("sad", 2.0)], "word string, score double")

    def line(line_id, episode, text, words):
        return (line_id, episode, line_id, text, None, True, 1, 1, None, None, text, text, words)

    batches = [
        [line(1, 1, "love love", "2"), line(2, 2, "sad", "1"), line(3, 7, "love", "1")],
        [line(1, 1, "love love", "2"), line(4, 1, None, "n/a"), line(5, 2, "Love", None)],
    ]
    for name in ("dialogue", "happiness"):
        landing, out, ckpt = (os.path.join(workdir, name, n) for n in ("landing", "out", "ckpt"))
        for batch in batches:
            land(spark, batch, LINE_SCHEMA, landing)
            if name == "dialogue":
                stream_episodes.start_episode_dialogue(spark, landing, episodes, out, ckpt).awaitTermination()
            else:
                stream_episodes.start_episode_happiness(spark, landing, episodes, lexicon, out, ckpt).awaitTermination()
        if name == "dialogue":
            got = {r.episode_id: (r.imdb_rating, r.Total_spoken_words, r.Total_lines)
                   for r in stream_episodes.read_episode_dialogue(spark, out, episodes).collect()}
            assert got == {1: (8.0, 2.0, 2), 2: (None, 1.0, 2)}
        else:
            got = {r.episode_id: r.Happiness for r in stream_episodes.read_episode_happiness(spark, out, episodes).collect()}
            assert got == {1: 17.0, 2: 2.0}


def test_late_lines_count_and_an_unwritten_stream_is_empty(spark, workdir):
    landing, out, ckpt = (os.path.join(workdir, name) for name in ("landing", "out", "checkpoint"))
    assert stream_readings.read_monthly_stats(spark, out).count() == 0
    assert stream_words.read_top_file_per_word(spark, out).count() == 0
    when = dt.datetime(2018, 5, 20, 12)
    for days, value in ((0, 1.0), (10, 7.0)):  # the second line arrives after newer ones, ten days behind
        row = (f"f{days}", 1, f"2018-01-01 00:00,,,,,,,,{value}", when - dt.timedelta(days=days))
        spark.createDataFrame([row, row], stream_readings.SENSOR_SCHEMA).write.mode("append").parquet(landing)
        stream_readings.start_monthly_stats(spark, landing, out, ckpt).awaitTermination()
    (row,) = stream_readings.read_monthly_stats(spark, out).collect()
    assert (row.max, row.avg, row.min) == (7.0, 4.0, 1.0)


def test_low_battery_alerts_do_not_depend_on_batches(spark, workdir):
    t0 = dt.datetime(2019, 1, 1, 23, 50, tzinfo=dt.timezone.utc)
    levels = [(0, 50), (1, 19), (1, 19), (2, 15), (1, 90), (3, 20), (4, 5), (4, "err"), (5, 4), (3, 80), (6, 60), (7, "NaN"), (8, 1)]  # (hour, level); some hours come late
    lines = [("f", i, f"2019-01-01 {hour:02d}:00,dev,,,,,,,{level}", t0 + dt.timedelta(minutes=3 * i)) for i, (hour, level) in enumerate(levels)]
    for cuts in ([], [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12], [3, 8]):
        landing, out, ckpt = (os.path.join(workdir, f"{len(cuts)}-{n}") for n in ("landing", "out", "ckpt"))
        for low, high in zip([0, *cuts], [*cuts, len(lines)]):
            land(spark, lines[low:high], stream_readings.SENSOR_SCHEMA, landing)
            stream_readings.start_low_battery_alerts(spark, landing, out, ckpt).awaitTermination()
        assert sorted((r.read_at.hour, r.level) for r in stream_readings.read_alerts(spark, out).collect()) == [(1, 19.0), (4, 5.0), (8, 1.0)]
