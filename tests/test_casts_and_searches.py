"""Cast changes, catchphrases, phrase search, silent devices and correlation intervals on small inputs."""

import os

import numpy as np
import pytest

from tally.jobs import episodes, words
from tally.operators import stats
from tally.operators.graph import comembership_circles
from tally.plans import casts, phrases
from tally.plans import readings as rd


def test_regular_cast_moves_with_the_season(spark):
    cast = [(1, 1), (1, 2), (2, 1), (2, 2), (3, 1), (3, 3), (4, 3), (5, 1), (5, 3), (9, 4), (1, 1)]
    seasons = [(1, 1), (2, 1), (3, 4), (4, 4), (5, 6), (9, None), (10, 5)]  # season 5 has no cast
    got = casts.season_cast_changes(spark.createDataFrame(cast, "episode_id long, character_id long"), spark.createDataFrame(seasons, "episode_id long, season long"))
    assert sorted(map(tuple, got.collect())) == [(4, 2, "left", 2, 0), (4, 3, "joined", 0, 2)]


def test_phrases_run_over_line_ends(spark, monkeypatch):
    monkeypatch.setattr(phrases, "LINES_IN_BLOCK", 2)
    lines = [("a", 1, "Don't"), ("a", 2, ""), ("a", 3, "PANIC! don't panic, don't"), ("a", 4, "do it do it do it"), ("b", 1, "panic don't"), ("c", 1, "--")]
    got = phrases.phrase_search(
        spark.createDataFrame(lines, "file string, line_no long, line string"), spark.createDataFrame([("Don't panic",), ("do it do",), ("  DON'T  panic?",), ("...",), (None,), ("panic it",), ("b",)], "p string")
    )
    assert sorted((r.phrase, r.file, r.occurrences) for r in got.collect()) == [("do it do", "a", 2), ("don't panic", "a", 2)]


def test_phrase_search_of_a_folder(spark, workdir):
    folder = os.path.join(workdir, "corpus")
    os.makedirs(folder)
    for name, text in (("one.txt", "the moon\nlanding\n"), ("two.txt", "moon the landing\n")):
        with open(os.path.join(folder, name), "w") as file:
            file.write(text)
    words.run_phrase_search_job(spark, folder, ["Moon landing"], os.path.join(workdir, "out"))
    assert [(r.phrase, r.file) for r in spark.read.parquet(os.path.join(workdir, "out")).collect()] == [("moon landing", "one.txt")]


def test_catchphrases_count_copied_lines_once(spark):
    rows = [(i, 1, "well hello there") for i in range(6)] + [(0, 1, "well hello there")] * 3 + [(100 + i, 2, f"word{i} other{i} thing{i}") for i in range(60)] + [(500, None, "well hello there")]
    got = casts.catchphrases(spark.createDataFrame(rows, "line_id long, character_id long, text string"))
    assert {(r.character_id, r.phrase, r.uses, r.all_uses) for r in got.collect()} == {(1, p, 6, 6) for p in ("well hello", "hello there", "well hello there")}


def test_silence_ends_with_the_next_line_or_never(spark):
    line = lambda n, device, time, level: ("f", n, f"2019-01-{time},{device},,,,,,,{level}")
    rows = [line(i, "a", f"01 0{i}:00", 50 - i) for i in range(5)] + [line(5, "a", "03 00:00", "err"), line(6, "a", "03 01:00:00", 30), line(7, "b", "09 00:00", 9), line(8, "c", "x", 9)]
    gaps = rd.reading_gaps(rd.device_times(spark.createDataFrame(rows + rows[:2], "file_name string, line_no long, line string"))).collect()
    assert sorted((r.device, str(r.silent_from), str(r.silent_until), r.usual_seconds, r.last_level) for r in gaps) == [
        ("a", "2019-01-01 04:00:00", "2019-01-03 00:00:00", 3600.0, 46.0), ("a", "2019-01-03 01:00:00", "None", 3600.0, 30.0)
    ]


@pytest.mark.parametrize("n, allowed", [(400, 0.1), (25, 0.33)])
def test_intervals_agree_with_resampling(spark, n, allowed):
    rng = np.random.default_rng(n)
    x = rng.normal(size=n)
    y = 1000 + 0.5 * x + rng.exponential(size=n)
    rows = [("f", i, float(a), float(b)) for i, (a, b) in enumerate(zip(y, x))] + [("f", -1, None, 1.0)] + [("flat", i, 2.0, float(i)) for i in range(9)]
    got = {r.k: r for r in stats.bootstrap_correlations(spark.createDataFrame(rows, "k string, i long, y double, x double"), "k", "i", "y", "x").collect()}
    draws = rng.integers(0, n, (20000, n))
    dy, dx = (v[draws] - v[draws].mean(axis=1, keepdims=True) for v in (y, x))
    low, high = np.quantile((dy * dx).sum(1) / np.sqrt((dy**2).sum(1) * (dx**2).sum(1)), [0.025, 0.975])
    assert got["f"].n == n and got["f"].pearson_r == pytest.approx(np.corrcoef(y, x)[0, 1])
    assert got["f"].low == pytest.approx(low, abs=allowed * (high - low)) and got["f"].high == pytest.approx(high, abs=allowed * (high - low))
    assert tuple(got["flat"]) == ("flat", None, None, None, 9)


def test_intervals_hold_the_seven_correlations(spark, tables_small):
    got = {r.feature: r for r in episodes.rating_correlation_intervals(spark, tables_small).collect()}
    for row in episodes.rating_correlations(spark, tables_small).collect():
        own = got.pop(row.feature)
        assert own.n == row.n and (own.pearson_r is None or own.pearson_r == pytest.approx(row.pearson_r) and -1 <= own.low <= own.high <= 1)
    assert not got


def test_the_cut_parts_two_levels(spark):
    values = {"a": [90, 92, 90, 40, 42, 41, 40], "b": [1, 2, 1], "same": [5, 5, 5], "one": [7], "steady": [3, 4, 3, 4, 3, 4]}
    rows = [("f", i, device, f"2019-01-{1 + i // 2:02d} {i:02d}:00", float(v)) for device, own in values.items() for i, v in enumerate(own)]
    got = {r.device: r for r in rd.level_shifts(spark.createDataFrame(rows, "file_name string, line_no long, device string, date_text string, value double")).collect()}
    assert got.keys() == {"a", "b", "steady"} and str(got["a"].changed_at) == "2019-01-02 03:00:00" and got["a"].explained > 0.99
    assert (got["a"].mean_before, got["a"].mean_after) == (pytest.approx(272 / 3), pytest.approx(163 / 4))
    assert str(got["b"].changed_at) == "2019-01-01 01:00:00" and got["b"].explained == pytest.approx(0.25)  # both cuts are equally good


def plain_combinations(casts, share):
    """All groups by growing them one character at a time."""
    wanted = share * len(casts)
    held = lambda group: sum(group <= cast for cast in casts)
    level = {frozenset([c]) for cast in casts for c in cast if held({c}) >= wanted}
    singles, found = set().union(*level) if level else set(), set()
    while level:
        found |= level
        level = {group | {c} for group in level for c in singles - group if held(group | {c}) >= wanted}
    return {(tuple(sorted(g)), held(g)) for g in found if len(g) > 1 and not any(g < other for other in found)}


def test_combinations_are_the_largest_regular_groups(spark, tables_small):
    appearances = episodes.episode_appearances(spark, tables_small).collect()
    made_up = [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (2, 2), (3, 1), (3, 3), (4, 4)]
    for rows, share in (([(r.episode_id, r.character_id) for r in appearances], 0.5), (made_up, 0.5), (made_up, 0.25), ([], 0.5)):
        by_episode = {}
        for episode, character in rows:
            by_episode.setdefault(episode, set()).add(character)
        got = casts.cast_combinations(spark.createDataFrame(rows, "episode_id long, character_id long"), share).collect()
        assert sorted((tuple(r.characters), r.num_episodes) for r in got) == sorted(plain_combinations(list(by_episode.values()), share))


def shared_groups(pairs):
    """Members and the matrix of how many groups each two of them share."""
    groups, members = (sorted({p[i] for p in pairs}) for i in (0, 1))
    table = np.zeros((len(groups), len(members)))
    for g, m in pairs:
        table[groups.index(g), members.index(m)] = 1
    shared = table.T @ table
    np.fill_diagonal(shared, 0)
    return members, shared


def modularity(shared, names):
    weight, twice = shared.sum(1), shared.sum()
    return sum(shared[np.ix_(names == c, names == c)].sum() / twice - (weight[names == c].sum() / twice) ** 2 for c in np.unique(names))


def best_by_single_moves(shared, circles=8, starts=5):
    """The highest modularity found by moving one member after another until none gains."""
    weight, twice, best = shared.sum(1), shared.sum(), 0.0
    for seed in range(starts):
        random = np.random.default_rng(seed)
        at, moved = random.integers(0, circles, len(shared)), True
        while moved:
            moved = False
            for i in random.permutation(len(shared)):
                held = np.bincount(at, weight, circles)
                held[at[i]] -= weight[i]
                gain = np.bincount(at, shared[i], circles) - weight[i] * held / twice
                if gain.max() > gain[at[i]] + 1e-9:
                    at[i], moved = gain.argmax(), True
        best = max(best, modularity(shared, at))
    return best


def test_circles_of_separate_casts(spark):
    pairs = [(10 * cast + part, 100 * cast + who) for cast in range(1, 5) for part in range(4) for who in range(6) if who != part]
    pairs += [(99, 1), (99, 1), (98, 999), (97, 999)]  # alone in their groups
    frame = spark.createDataFrame([*pairs, (None, 5), (10, None)], "g long, m long")
    got = {r.m: r.community for r in comembership_circles(frame, "g", "m").collect()}
    assert set(got) == {m for _, m in pairs} and got[1] == 1 and got[999] == 999
    assert all(got[c] == c and c <= m for m, c in got.items())
    members, shared = shared_groups(pairs)
    assert modularity(shared, np.array([got[m] for m in members])) >= 0.8 * 0.75
    assert comembership_circles(frame.filter("g = 99"), "g", "m").collect() == [(1, 1)]
    assert comembership_circles(frame.limit(0), "g", "m").collect() == []


def test_circles_are_nearly_as_good_as_single_moves_find(spark, tables_medium):
    pairs = [(r.episode_id, r.character_id) for r in episodes.episode_appearances(spark, tables_medium).collect()]
    members, shared = shared_groups(pairs)
    got = {r.character_id: r.community for r in episodes.character_communities(spark, tables_medium).collect()}
    assert sorted(got) == members
    assert modularity(shared, np.array([got[m] for m in members])) >= 0.85 * best_by_single_moves(shared)


@pytest.mark.parametrize("exact_up_to, error", [(4096, 1e-8), (0, 1e-4)])
def test_rating_effects_solve_the_normal_equations(spark, exact_up_to, error):
    random = np.random.default_rng(5)
    cast = [(e, c) for e in range(40) for c in range(25) if c == 0 or random.random() < 0.3] + [(3, 0), (77, 1), (78, 30)]
    cast += [(e, 26) for e, c in cast if c == 4]  # always together with another
    ratings = [(e, round(float(random.uniform(5, 9)), 1)) for e in range(40)] + [(77, None), (79, 1.0)]
    made = spark.createDataFrame(cast, "episode_id long, character_id long"), spark.createDataFrame(ratings, "episode_id long, imdb_rating double")
    got = {r.character_id: r for r in casts.rating_effects(*made, 2.0, exact_up_to).collect()}

    seen = np.zeros((40, 27))
    for e, c in cast:
        if e < 40:
            seen[e, c] = 1
    assert {c: r.num_episodes for c, r in got.items()} == {c: int(n) for c, n in enumerate(seen.sum(0)) if n}
    y, rest = np.array([r for _, r in ratings[:40]]), seen[:, 1:] - seen[:, 1:].mean(0)
    want = np.linalg.solve(rest.T @ rest + 2.0 * np.eye(26), rest.T @ (y - y.mean()))
    assert got[0].effect is None
    assert max(abs(got[c].effect - want[c - 1]) for c in got if c) < error


def test_rating_effects_without_differences(spark):
    cast = spark.createDataFrame([(1, 1), (2, 1), (2, 2)], "episode_id long, character_id long")
    of = lambda *ratings: spark.createDataFrame([*enumerate(ratings, 1)], "episode_id long, imdb_rating double")
    assert sorted(map(tuple, casts.rating_effects(cast, of(7.0, 7.0)).collect())) == [(1, 2, None), (2, 1, 0.0)]
    assert sorted(map(tuple, casts.rating_effects(cast, of(None, 7.0)).collect())) == [(1, 1, None), (2, 1, None)]
    assert casts.rating_effects(cast, of(None, None)).collect() == []
